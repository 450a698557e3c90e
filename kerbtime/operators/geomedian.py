"""Geometric median per group: the point that minimizes the mean distance to its positions.

Groups of any size stay distributed across the cluster. Positions are binned into cells that widen
with distance from the current estimate, and a task solves for the median of the cell centroids.
Binning can only lower a mean distance, so the binned optimum is a lower bound on the true one.
Cells are refined until the estimate is close enough to that bound.

Both steps rely on convexity, which holds for positions within a quarter of the globe.
"""

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    lit,
    log,
    struct,
    xxhash64,
)

from kerbtime.functions.geo import (
    AXES,
    EARTH_RADIUS_METRES,
    bearing_degrees,
    vector_to_lon_lat,
    distance_metres,
    unit_vector,
)
from kerbtime.sources.scratch import materialize

# The result's mean distance exceeds the true minimum by at most the greater of these tolerances.
TOLERANCE_METRES = 0.5
TOLERANCE_SHARE = 0.001

# Polar grid with each ring 10% wider than the last: at most 48,000 cells around an estimate.
_RING_GROWTH = 1.1
_SECTOR_DEGREES = 1.5
# Fractions of the tolerance allocated to solver error and binning error.
_SOLVER_SHARE = 0.25
_POOLING_SHARE = 0.7
# Each ellipsoid cut retains 77% of the search area, so convergence takes fewer than 100 cuts.
_MOST_CUTS = 200
_MOST_PASSES = 20
# The solver works in a tangent plane, which cannot represent a full hemisphere.
_WIDEST_SEARCH_RADIANS = 1.5

# Pickle the solver by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Compute the geometric median of weighted points (`lon`, `lat`, `weight`) per `key`.

    Returns the total `weight`, the median's `lon` and `lat`, and the `mean_distance` from it in
    metres. The key must not be null. The job fails if a median cannot be verified to be within
    the tolerance.
    """
    points = materialize(points.select(key, "lon", "lat", "weight"))
    centroids = materialize(points.groupBy(key).agg(*_centroid()))
    return reduce(DataFrame.union, _solve_pooled(points, centroids, key))


def _centroid() -> list[Column]:
    vector = unit_vector("lon", "lat")
    lon, lat = vector_to_lon_lat(
        *(F.sum(vector[axis] * col("weight")) for axis in AXES)
    )
    return [lon.alias("lon"), lat.alias("lat")]


def _solve_pooled(
    points: DataFrame, estimates: DataFrame, key: str
) -> Iterator[DataFrame]:
    """Subdivide the cells by ring and sector on each pass, yielding the groups that converge."""
    endpoints = [col(name) for name in ("estimate.lon", "estimate.lat", "lon", "lat")]
    ring = floor(log(_RING_GROWTH, 1 + 10 * col("metres")))
    sector = floor(bearing_degrees(*endpoints) / _SECTOR_DEGREES)
    actual_mean_distance = col("distance_sum") / col("weight")
    tolerance = greatest(lit(TOLERANCE_METRES), col("mean_distance") * TOLERANCE_SHARE)
    is_converged = (
        actual_mean_distance - col("mean_distance") <= _POOLING_SHARE * tolerance
    )

    points = points.withColumn("cell", lit(0))
    for _ in range(_MOST_PASSES):
        centres = estimates.select(key, struct("lon", "lat").alias("estimate"))
        points = materialize(
            points.join(centres, key)
            .withColumn("metres", distance_metres(*endpoints))
            .withColumn("cell", xxhash64("cell", ring, sector))
            .drop("estimate")
        )
        cells = points.groupBy(key, "cell").agg(
            *_centroid(),
            F.sum("weight").alias("weight"),
            F.sum(col("weight") * col("metres")).alias("distance_sum"),
        )
        lower_bounds = materialize(_solve_packed(cells, key, "distance_sum"))
        yield (
            lower_bounds.filter(is_converged)
            .select(key, "weight", actual_mean_distance.alias("mean_distance"))
            .join(centres.select(key, "estimate.*"), key)
            .select(key, "weight", "lon", "lat", "mean_distance")
        )
        estimates = lower_bounds.filter(~is_converged)
        if estimates.isEmpty():
            return
    raise ArithmeticError(f"some medians did not settle in {_MOST_PASSES} passes")


def _solve_packed(points: DataFrame, key: str, *sum_columns: str) -> DataFrame:
    """Collect each group into one row and compute its median. Group sizes must be bounded."""
    grouped = points.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in ("weight", *sum_columns)),
        collect_list(struct("lon", "lat", "weight")).alias("points"),
    )
    result_columns = dict.fromkeys(
        ("lon", "lat", "mean_distance"), lit(None).cast("double")
    )
    return grouped.mapInArrow(
        _solve_batches, grouped.drop("points").withColumns(result_columns).schema
    )


def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lon, lat, weights = (
            field.to_numpy() for field in batch["points"].flatten().flatten()
        )
        lon, lat = np.radians(lon), np.radians(lat)
        vectors = np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        (x, y, z), mean_distance = _compute_medians(
            vectors, weights, batch["points"].value_lengths().to_numpy()
        )
        yield (
            batch.drop_columns("points")
            .append_column("lon", pa.array(np.degrees(np.arctan2(y, x))))
            .append_column("lat", pa.array(np.degrees(np.arctan2(z, np.hypot(x, y)))))
            .append_column("mean_distance", pa.array(mean_distance))
        )


def _compute_medians(
    vectors: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute medians and mean distances, vectorized over contiguous groups of unit vectors.

    Uses the ellipsoid method in the tangent plane at the centroid: the subgradient at an ellipse's
    centre rules out half of it, and a smaller ellipse encloses the other half. Unlike Weiszfeld's
    algorithm, it does not slow down when the median coincides with an input point.
    """
    x, y, z = np.add.reduceat(vectors * weights, np.cumsum(sizes) - sizes, axis=1)
    lon = np.arctan2(y, x)
    lat = np.arctan2(z, np.hypot(x, y))
    east = np.array([-np.sin(lon), np.cos(lon), np.zeros_like(lon)])
    north = np.array(
        [-np.sin(lat) * np.cos(lon), -np.sin(lat) * np.sin(lon), np.cos(lat)]
    )
    centre = np.cross(east, north, axis=0)

    best_point, (
        best_distance,
        _,
    ) = centre.copy(), _compute_mean_distance_and_direction(
        centre, vectors, weights, sizes
    )
    # The median is at most twice the mean distance from any point.
    radius = np.tan(
        np.minimum(2 * best_distance / EARTH_RADIUS_METRES, _WIDEST_SEARCH_RADIANS)
    )
    axes = np.array([east, north]) * radius
    groups = np.arange(len(sizes))
    centroid = centre
    for _ in range(_MOST_CUTS):
        candidates = centre / np.linalg.norm(centre, axis=0)
        mean_distance, mean_direction = _compute_mean_distance_and_direction(
            candidates, vectors, weights, sizes
        )
        improved = mean_distance < best_distance[groups]
        best_point[:, groups[improved]], best_distance[groups[improved]] = (
            candidates[:, improved],
            mean_distance[improved],
        )

        projection = np.einsum("akg,kg->ag", axes, mean_direction)
        max_improvement = np.linalg.norm(projection, axis=0)
        tolerance = np.maximum(
            TOLERANCE_METRES, best_distance[groups] * TOLERANCE_SHARE
        )
        unconverged = max_improvement * EARTH_RADIUS_METRES > _SOLVER_SHARE * tolerance
        if not unconverged.any():
            break
        point_mask = np.repeat(unconverged, sizes)
        vectors = vectors.compress(point_mask, axis=1)
        weights = weights[point_mask]
        sizes = sizes[unconverged]
        groups = groups[unconverged]
        centre = centre[..., unconverged]
        axes = axes[..., unconverged]

        descent_direction = projection[:, unconverged] / max_improvement[unconverged]
        step = np.einsum("akg,ag->kg", axes, descent_direction)
        centre = centre + step / 3
        axes = (
            2 / np.sqrt(3) * axes
            + (2 / 3 - 2 / np.sqrt(3)) * descent_direction[:, None] * step
        )
    else:
        raise ArithmeticError(f"a median was not found in {_MOST_CUTS} cuts")
    if (
        np.einsum("kg,kg->g", best_point, centroid)
        < np.cos(0.99 * _WIDEST_SEARCH_RADIANS)
    ).any():
        raise ArithmeticError("some positions are spread too widely to have a median")
    return best_point, best_distance


def _compute_mean_distance_and_direction(
    candidates: np.ndarray, vectors: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean distance and direction from each group's candidate to its points."""
    origins = np.repeat(candidates, sizes, axis=1)
    cosine = np.einsum("kp,kp->p", vectors, origins)
    tangents = vectors - cosine * origins
    sine = np.sqrt(np.einsum("kp,kp->p", tangents, tangents))

    offsets = np.cumsum(sizes) - sizes
    total_weight = np.add.reduceat(weights, offsets)
    mean_angle = (
        np.add.reduceat(weights * np.arctan2(sine, cosine), offsets) / total_weight
    )
    mean_direction = (
        np.add.reduceat(tangents * (weights / np.maximum(sine, 1e-12)), offsets, axis=1)
        / total_weight
    )
    return mean_angle * EARTH_RADIUS_METRES, mean_direction
