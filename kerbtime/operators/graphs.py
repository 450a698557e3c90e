"""Connected components and shortest paths over edge tables.

Both algorithms iterate over joins and aggregations and checkpoint each iteration to the shared
scratch directory, so losing an executor only recomputes part of one iteration. High-degree nodes
are aggregated before every shuffle.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from kerbtime.operators.planning import broadcast_if_small
from kerbtime.sources.scratch import (
    checkpoint_measuring,
    materialize,
    materialize_with_count,
)

STEPS_PER_PASS = 8
# After this many passes, add shortcut edges that double in length with each further pass.
PASSES_WITHOUT_SHORTCUTS = 4
_SHORTCUT_DOUBLINGS = 12


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`.

    A component is identified by one of its nodes. Each iteration merges every node into whichever
    of itself and its neighbours has the lowest hash. Rehashing on each iteration shrinks any graph
    by a roughly constant fraction, so even a long chain takes O(log n) iterations.
    """
    mappings = []
    edges = materialize(_symmetrize_edges(edges))
    for iteration in count():
        hashed = [struct(xxhash64(c, lit(iteration)), col(c).alias("id")) for c in "ab"]
        component = F.min(least(*hashed))["id"].alias("component")
        mapping = materialize(edges.groupBy(col("a").alias("node")).agg(component))
        mappings.append(mapping)
        for endpoint in "ab":
            relabelled = edges.join(mapping.toDF(endpoint, "component"), endpoint).drop(
                endpoint
            )
            edges = relabelled.withColumnRenamed("component", endpoint)
        edges, edge_count = materialize_with_count(edges.filter("a <> b").distinct())
        if not edge_count:
            break

    # Compose the mappings in reverse order, starting with the last and smallest.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "_final"), "component", "left"
        ).select("node", coalesce("_final", "component").alias("component"))
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reverse_edge))).distinct()


def shortest_path_costs(links: DataFrame, start: str | int) -> DataFrame:
    """Return the minimum `cost` from `start` to each `node` of a directed graph.

    `links` holds the edges (`source`, `target`, `cost`), with non-negative integer costs.
    Unreachable nodes get a null cost. Each step relaxes only the edges of nodes whose cost just
    decreased, and the search ends when this frontier is empty. Shortcut edges represent real
    walks, so they speed up convergence along long chains without changing any cost.
    """
    # Zero-cost self-loops carry each node's cost forward, so each step reads the previous result
    # only once and several steps fit in one query plan.
    nodes = links.select(explode(array("source", "target")).alias("node")).distinct()
    self_loops = nodes.select(
        "node", col("node").alias("target"), lit(0).alias("step_cost")
    )
    non_loops = links.filter(col("source") != col("target")).select(
        "source", "target", "cost"
    )
    edges = broadcast_if_small(self_loops.union(non_loops))

    is_self_loop = col("node") == col("target")
    costs = edges.filter(is_self_loop & (col("node") == start)).select(
        "node", lit(0).cast("bigint").alias("cost"), lit(True).alias("fell")
    )
    min_cost = F.min(col("cost") + col("step_cost"))
    cost_decreased = ~min_cost.eqNullSafe(F.min(when(is_self_loop, col("cost"))))
    shortcuts = _generate_doubling_walks(non_loops)
    for iteration in count():
        if (
            iteration >= PASSES_WITHOUT_SHORTCUTS
            and (walks := next(shortcuts, None)) is not None
        ):
            edges = broadcast_if_small(edges.union(walks))
        for _ in range(STEPS_PER_PASS):
            costs = (
                costs.join(edges, "node")
                .filter(is_self_loop | col("fell"))
                .groupBy("target")
                .agg(min_cost.alias("cost"), cost_decreased.alias("fell"))
                .withColumnRenamed("target", "node")
            )
        costs, frontier = checkpoint_measuring(costs, size=count_if("fell"))
        if frontier["size"] == 0:
            break
    return (
        edges.filter(is_self_loop)
        .select("node")
        .join(costs.drop("fell"), "node", "left")
    )


def _generate_doubling_walks(links: DataFrame) -> Iterator[DataFrame]:
    """Yield walks of 2, 4, 8, ... edges, at most one of each length per starting edge.

    Walks reverse only at dead ends. `via` is the first hop after `source`, and `onward` is the hop
    that would follow `target`.
    """
    by_cost = struct("cost", "target")
    neighbours = links.groupBy("source").agg(
        F.min(by_cost)["target"], F.max(by_cost)["target"]
    )
    next_hop = "if(nearest = source, farthest, nearest) AS onward"
    walks = links.join(
        neighbours.toDF("target", "nearest", "farthest"), "target"
    ).selectExpr("source", "target AS via", "cost", "target", next_hop)
    for _ in range(_SHORTCUT_DOUBLINGS):
        extensions = walks.toDF("target", "onward", "rest_cost", "end", "beyond")
        walks = materialize(
            walks.join(extensions, ["target", "onward"]).selectExpr(
                "source",
                "via",
                "cost + rest_cost AS cost",
                "end AS target",
                "beyond AS onward",
            )
        )
        yield walks.filter("source <> target").select("source", "target", "cost")
