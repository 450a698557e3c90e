"""Upserts into a stored table that rewrite only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, xxhash64

from kerbtime.operators.planning import broadcast_if_few_rows
from kerbtime.sources.scratch import materialize_with_metrics
from kerbtime.sources.table import CommitMetadata, PartitionValue, Table


def get_partition_values(
    df: DataFrame, partition_expr: Column | str
) -> list[PartitionValue]:
    """Collect the distinct partition values: one per directory, regardless of the row count."""
    return [row[0] for row in df.select(partition_expr).distinct().collect()]


def merge_by_key(
    table: Table,
    incoming: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    metadata: CommitMetadata | None = None,
) -> None:
    """Upsert `incoming` by key, combining it with the matching stored rows using `merge_fn`.

    `merge_fn` must return one row per key, and a key must always map to the same partition.
    Only affected partitions are read. Their unmatched rows are copied without a shuffle, provided
    that the incoming key hashes are few enough to broadcast.
    """
    layout, columns = table.layout, incoming.columns
    incoming, metrics = materialize_with_metrics(
        layout.with_partition(incoming),
        count=count("*"),
        partitions=collect_set(array(col(layout.partition_by).cast("string"))),
    )
    affected = [partition for (partition,) in metrics["partitions"]]
    changed = incoming.select(*columns)
    unchanged = incoming.limit(0)
    if table.folders(affected):
        key_hashes = incoming.select(xxhash64(*keys).alias("_key"))
        key_hashes = broadcast_if_few_rows(key_hashes, metrics["count"])
        existing = table.read(affected)
        key_matches = xxhash64(*keys) == col("_key")
        changed = (
            existing.join(key_hashes, key_matches, "semi")
            .select(*columns)
            .union(changed)
        )
        unchanged = existing.join(key_hashes, key_matches, "anti")
    merged = layout.with_partition(merge_fn(changed)).hint(
        "rebalance", layout.partition_by
    )
    table.commit(
        table.write_arranged(layout.sort(merged.unionByName(unchanged))),
        affected,
        metadata,
    )


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def add_totals(
    table: Table,
    incoming: DataFrame,
    keys: Sequence[str],
    metadata: CommitMetadata | None = None,
) -> None:
    """Upsert `incoming`, adding its non-key columns to the stored totals for the same key."""
    merge_by_key(table, incoming, keys, lambda df: sum_by_key(df, keys), metadata)
