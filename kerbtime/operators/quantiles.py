"""Exact order statistics that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, row_number, spark_partition_id, when

from kerbtime.sources.literals import create_local_df
from kerbtime.sources.scratch import checkpoint


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count_col: str,
) -> DataFrame:
    """Return the value count and the named nearest-rank percentiles for each key.

    Percentile p of n values is the value at rank ceil(n * p / 100). There is no interpolation, so
    p50 is the lower median. Equal values are counted before the shuffle, so each key's task sorts
    a histogram. For whole seconds, its size depends on the value range rather than the row count.
    Values must be non-null.
    """
    window = Window.partitionBy(*keys)
    histogram = df.groupBy(*keys, value_col).count()
    ranked = histogram.withColumns(
        {
            "_rank": F.sum("count").over(window.orderBy(value_col)),
            "_all": F.sum("count").over(window),
        }
    )
    percentile_exprs = [
        F.min(when(col("_rank") * 100 >= col("_all") * percent, col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(F.sum("count").alias(count_col), *percentile_exprs)


def with_quantile_buckets(
    df: DataFrame, order: Sequence[str], num_buckets: int, output_col: str
) -> DataFrame:
    """Assign row i of n, zero-indexed by `order`, to bucket floor(num_buckets * i / n).

    Rows are ranked within range partitions. Only the partition sizes are collected to the driver.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    sizes = sorted(partitioned.groupBy("_range").count().collect())
    starts = list(accumulate((size for _, size in sizes), initial=0))
    offsets = create_local_df(
        df.sparkSession,
        zip((part_id for part_id, _ in sizes), starts),
        "_range int, _start bigint",
    )
    rank = (
        col("_start")
        + row_number().over(Window.partitionBy("_range").orderBy(*order))
        - 1
    )
    bucket = floor(rank * num_buckets / max(starts[-1], 1)).cast("int")
    return partitioned.join(offsets, "_range").select(
        *df.columns, bucket.alias(output_col)
    )
