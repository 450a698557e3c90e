"""Exact fixed-radius geospatial searches that avoid all-pairs comparisons in dense areas.

Positions are indexed as unit vectors in a hierarchical grid of cubes. Each cube stores the
bounding box and totals of its positions. For a query position, cubes outside the radius are
pruned and cubes fully inside it contribute one aggregated row. A partially covered cube is
compared point by point if it holds few positions, and is otherwise subdivided recursively. A
thousand stops at one interchange therefore produce a few rows each, rather than a million pairs.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from kerbtime.functions.geo import AXES, chord_length, unit_vector
from kerbtime.operators.graphs import connected_components
from kerbtime.sources.scratch import checkpoint, checkpoint_measuring

SITE_COUNT_THRESHOLD = 64
_SPLIT_PER_AXIS = 4
# At this level, the cube size approaches the limit of double precision.
_MAX_LEVEL = 17


def sum_within_radius(
    points: DataFrame,
    radius_m: float,
    sum_cols: Sequence[str],
    few_sites: int = SITE_COUNT_THRESHOLD,
) -> DataFrame:
    """For each distinct (`scope`, `lon`, `lat`), sum `sum_cols` over points within the radius.

    Only points in the same scope are counted, including the point itself.
    """
    totals = [F.sum(name).alias(name) for name in sum_cols]
    sites = points.groupBy("scope", "lon", "lat").agg(*totals)
    matches = _RadiusSearch(sites, radius_m, sum_cols, few_sites).run(links_only=False)
    return matches.groupBy("scope", "lon", "lat").agg(*totals)


def cluster_by_distance(
    points: DataFrame, radius_m: float, few_sites: int = SITE_COUNT_THRESHOLD
) -> DataFrame:
    """Assign points (`lon`, `lat`) a `group` by single-linkage clustering at `radius_m` metres.

    All points in a top-level cube are within the radius of each other, so only cubes need linking.
    """
    sites = points.select(lit(0).alias("scope"), "lon", "lat").distinct()
    search = _RadiusSearch(sites, radius_m, [], few_sites)
    edges = search.run(links_only=True).select(
        col("home").alias("a"), col("top").alias("b")
    )
    vector = unit_vector("lon", "lat")
    return (
        points.withColumn("node", search.cube_of([vector[axis] for axis in AXES], 0))
        .join(connected_components(edges), "node", "left")
        .select(*points.columns, coalesce("component", "node").alias("group"))
    )


class _RadiusSearch:
    """Fixed-radius neighbour search among sites (distinct positions) in the same scope."""

    def __init__(
        self, sites: DataFrame, radius_m: float, sum_cols: Sequence[str], few_sites: int
    ):
        self._reach = chord_length(radius_m)
        # The diagonal of a top-level cube is slightly shorter than the radius.
        self._top_side = 0.999 * self._reach / math.sqrt(3)
        self._sums = list(sum_cols)
        self._few_sites = few_sites
        self._position = [col(axis) for axis in AXES]
        self._sites = checkpoint(
            sites.withColumns(unit_vector("lon", "lat")).withColumn(
                "home", self._cube(0)
            )
        )

    def cube_of(self, position: Sequence[Column], level: int) -> Column:
        """Return the three integer grid indices of the cube containing `position`."""
        return struct(
            *(self._index(coord, level).alias(n) for coord, n in zip(position, "ijk"))
        )

    def run(self, links_only: bool) -> DataFrame:
        """Return each site's neighbours as disjoint sets, one row per set with its `top` and sums.

        With `links_only`, matches may be skipped once a pair of top-level cubes is linked.
        """
        query_cols = ["scope", "lon", "lat", "home"]
        output_cols = [*query_cols, "top", *self._sums]
        matches = []
        frontier = self._starting_cubes(self._sites.select(*query_cols, *AXES))
        for level in range(_MAX_LEVEL + 1):
            pairs = frontier.join(self._cubes(level), ["scope", "parent"]).filter(
                self._touches_box()
            )
            if links_only:
                pairs = pairs.filter(col("top") > col("home"))
            is_leaf = (col("sites") <= self._few_sites) | lit(level == _MAX_LEVEL)
            action = (
                when(self._covers_box(), "take")
                .when(is_leaf, "compare")
                .otherwise("split")
            )
            pairs, metrics = checkpoint_measuring(
                pairs.select(*output_cols, *AXES, "cube", action.alias("verdict")),
                to_split=count_if(col("verdict") == "split"),
            )
            covered = pairs.filter("verdict = 'take'").select(*output_cols)
            compared = self._compare(pairs.filter("verdict = 'compare'"), level).select(
                *output_cols
            )
            matches += [covered, compared]
            if not metrics["to_split"]:
                break
            to_split = pairs.filter("verdict = 'split'")
            if links_only:
                linked = covered.select("home", "top").distinct()
                to_split = to_split.join(linked, ["home", "top"], "left_anti")
            frontier = to_split.select(*query_cols, *AXES, col("cube").alias("parent"))
        return reduce(DataFrame.union, matches)

    def _index(self, coord: Column, level: int) -> Column:
        return floor(coord / (self._top_side / _SPLIT_PER_AXIS**level))

    def _cube(self, level: int) -> Column:
        return self.cube_of(self._position, level)

    def _starting_cubes(self, sites: DataFrame) -> DataFrame:
        """Pair each site with the level -1 cubes that its radius overlaps (at most eight)."""
        for coord, name in zip(self._position, "ijk"):
            bounds = self._index(coord - self._reach, -1), self._index(
                coord + self._reach, -1
            )
            sites = sites.withColumn(name, explode(sequence(*bounds)))
        return sites.withColumn("parent", struct(*"ijk")).drop(*"ijk")

    def _cubes(self, level: int) -> DataFrame:
        return self._sites.groupBy(
            "scope",
            col("home").alias("top"),
            self._cube(level - 1).alias("parent"),
            self._cube(level).alias("cube"),
        ).agg(
            count("*").alias("sites"),
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
            *(F.sum(name).alias(name) for name in self._sums),
        )

    def _compare(self, pairs: DataFrame, level: int) -> DataFrame:
        members = self._sites.select(
            "scope",
            self._cube(level).alias("cube"),
            struct(*AXES).alias("other"),
            *self._sums,
        )
        within_radius = self._in_reach(
            [col(axis) - col(f"other.{axis}") for axis in AXES]
        )
        return (
            pairs.drop(*self._sums)
            .join(members, ["scope", "cube"])
            .filter(within_radius)
        )

    def _touches_box(self) -> Column:
        return self._in_reach(
            [expr(f"greatest(low_{a} - {a}, {a} - high_{a}, 0)") for a in AXES]
        )

    def _covers_box(self) -> Column:
        return self._in_reach(
            [expr(f"greatest({a} - low_{a}, high_{a} - {a})") for a in AXES]
        )

    def _in_reach(self, offsets: Sequence[Column]) -> Column:
        return reduce(add, (offset * offset for offset in offsets)) <= self._reach**2
