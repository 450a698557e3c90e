"""Lloyd's k-means algorithm, initialised from caller-supplied cluster assignments.

MLlib's k-means uses random initialisation. Starting from given assignments makes the result
reproducible and never worse than the initial clustering.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from kerbtime.sources.scratch import checkpoint

MIN_IMPROVEMENT = 0.005


def refine_clusters(
    df: DataFrame,
    features: Sequence[str],
    cluster_col: str,
    tolerance: float = MIN_IMPROVEMENT,
) -> DataFrame:
    """Reassign `cluster_col` to each row's nearest centroid until convergence.

    Stops when reassignment would reduce the cost by a fraction of at most `tolerance`. The cost is
    the sum of squared distances to the centroids. Each iteration runs one aggregation that
    returns a row per cluster.
    """
    df = checkpoint(df)
    assignment = col(cluster_col)
    clusters = _compute_cluster_stats(df, features, assignment, lit(0.0))
    while (cost := sum(row.scatter for row in clusters)) > 0:
        nearest = _nearest_centroid(features, clusters)
        clusters = _compute_cluster_stats(
            df, features, nearest["number"], nearest["distance"]
        )
        if sum(row.distance for row in clusters) >= (1 - tolerance) * cost:
            break
        assignment = nearest["number"]
    return df.withColumn(cluster_col, assignment)


def _compute_cluster_stats(
    df: DataFrame, features: Sequence[str], assignment: Column, distance: Column
) -> list[Row]:
    means = ", ".join(f"avg({feature})" for feature in features)
    variance = " + ".join(f"var_pop({feature})" for feature in features)
    return (
        df.withColumns({"number": assignment, "distance": distance})
        .groupBy("number")
        .agg(
            expr(f"array({means}) AS mean"),
            expr(f"count(*) * ({variance}) AS scatter"),
            expr("sum(distance) AS distance"),
        )
        .collect()
    )


def _nearest_centroid(features: Sequence[str], clusters: Sequence[Row]) -> Column:
    def build_candidate_sql(cluster: Row) -> str:
        squares = (
            f"pow({name} - ({mean!r}D), 2)"
            for name, mean in zip(features, cluster.mean)
        )
        return f"struct({' + '.join(squares)} AS distance, {cluster.number} AS number)"

    return expr(f"array_min(array({', '.join(map(build_candidate_sql, clusters))}))")
