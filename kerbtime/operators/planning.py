"""Helpers that control how Spark executes a query plan without changing its result."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    inline,
    lit,
    octet_length,
    raise_error,
    struct,
    when,
)

from kerbtime.sources.scratch import checkpoint_measuring

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_VALUE = 16


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Checkpoint a flat DataFrame and broadcast it if its estimated size is within `limit_bytes`.

    Spark cannot predict the size of a join or aggregate, and would shuffle the large side of the
    join before finding out. Inputs over the limit fall back to a regular shuffle join.
    """
    row_bytes = lit(_BYTES_PER_VALUE * len(rows.columns))
    for name, data_type in rows.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
    checkpointed, metrics = checkpoint_measuring(rows, size=F.sum(row_bytes))
    return (
        broadcast(checkpointed)
        if (metrics["size"] or 0) <= limit_bytes
        else checkpointed
    )


def broadcast_if_few_rows(rows: DataFrame, row_count: int) -> DataFrame:
    """Like `broadcast_if_small`, for `count` rows of numbers that have been counted already."""
    can_broadcast = (
        row_count * _BYTES_PER_VALUE * len(rows.columns) <= BROADCAST_LIMIT_BYTES
    )
    return broadcast(rows) if can_broadcast else rows


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but evaluate expensive expressions once despite later filters or joins.

    Catalyst inlines an expression into every filter it pushes down, so it would run two or more
    times per row. Wrapping it in a generator that yields exactly one row per input row blocks
    predicate pushdown. Filters on other columns are still pushed down to the scan.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    replaced = [rows[name] for name in rows.columns if name in columns]
    return rows.select("*", inline(array(computed))).drop(*replaced)


def fail_where(rows: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Pass rows through unchanged, failing the job on the first row that matches `condition`."""
    return rows.filter(when(condition, raise_error(message).isNull()).otherwise(True))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
