"""Skew-resistant window operations over time-ordered rows.

If one vehicle has a third of the rows, a window partitioned only by vehicle sends them all to one
task. These operators partition by key *and* time slice, then correct for the slice boundaries.
A hot key gets one task per slice, so reduce `slice_seconds` if a single slice is still too large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    isnull,
    lag,
    lead,
    sequence,
    struct,
    when,
)

from kerbtime.functions.times import (
    HOUR_SECONDS,
    add_seconds,
    seconds_between,
    time_bucket_index,
)

SLICE = "time_slice"
SLICE_SECONDS = 6 * HOUR_SECONDS


def _apply_sliced_window(
    df: DataFrame,
    time_col: str,
    overlap_seconds: int,
    output_col: str,
    expr: Column,
    slice_seconds: int,
) -> DataFrame:
    """Add a window expression evaluated per `SLICE`, with slices overlapping by `overlap_seconds`.

    Rows near a boundary are replicated into the next slice (or the previous one, for a negative
    overlap), and the copies are dropped after the window is evaluated. Requires one shuffle and
    leaves the rows partitioned by slice.
    """
    source_slice = time_bucket_index(time_col, slice_seconds)
    overlap_slice = time_bucket_index(
        add_seconds(time_col, overlap_seconds), slice_seconds
    )
    return (
        df.withColumn(SLICE, explode(sequence(source_slice, overlap_slice)))
        .withColumn(output_col, expr)
        .filter(col(SLICE) == source_slice)
    )


def with_previous_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    within_seconds: int,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Add the key's preceding row as a `previous` struct, if it is at most `within_seconds` older.

    The first `order` column must be a non-null timestamp. The struct contains `order` and
    `columns`. `SLICE` is retained so that a running total can follow without another shuffle.
    """
    time_col = order[0]
    window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    lag_expr = lag(struct(*order, *columns)).over(window)
    within_limit = seconds_between(f"previous.{time_col}", time_col) <= within_seconds
    lagged = _apply_sliced_window(
        df, time_col, within_seconds, "previous", lag_expr, slice_seconds
    )
    return lagged.withColumn("previous", when(within_limit, col("previous")))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Like `with_previous_within`, but with unbounded lookback.

    Only the first and last rows of each slice go through a window over the whole key. `order` must
    uniquely identify the rows within a key.
    """
    row = struct(*order, *columns)
    window = Window.partitionBy(
        *keys, time_bucket_index(order[0], slice_seconds)
    ).orderBy(*order)
    sliced = df.withColumns(
        {
            "previous": lag(row).over(window),
            "_last": lead(order[0]).over(window).isNull(),
        }
    ).withColumn("_first", isnull("previous"))
    first_rows = (
        sliced.filter(col("_first") | col("_last"))
        .withColumn(
            "previous", lag(row).over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter("_first")
    )
    return sliced.filter(~col("_first")).union(first_rows).drop("_first", "_last")


def with_next_event(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_flag_col: str,
    within_seconds: int,
    output_col: str,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Add the timestamp of the key's next event, from 0 to `within_seconds` after each row.

    This is a forward as-of join implemented by sorting, so it never builds row-event pairs.
    """
    window = Window.partitionBy(*keys, SLICE).orderBy(desc(time_col))
    next_time = F.min(when(col(event_flag_col), col(time_col))).over(window)
    within_limit = seconds_between(time_col, output_col) <= within_seconds
    return (
        _apply_sliced_window(
            df, time_col, -within_seconds, output_col, next_time, slice_seconds
        )
        .withColumn(output_col, when(within_limit, col(output_col)))
        .drop(SLICE)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
    slice_col: str = SLICE,
) -> DataFrame:
    """Add the cumulative sum of `value_col` per key, including the current row.

    `slice_col` must divide the ordered rows into consecutive slices. Each slice is summed
    independently, then offset by the total of earlier slices. Keys and slices must be non-null.
    """
    slice_keys = [*keys, slice_col]
    window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy(slice_col)
    )
    offsets = (
        df.groupBy(*slice_keys)
        .agg(F.sum(value_col).alias("_total"))
        .select(*slice_keys, (cumulative_total - col("_total")).alias("_carried"))
    )
    return (
        df.withColumn(output_col, F.sum(value_col).over(window))
        .join(offsets, slice_keys)
        .withColumn(output_col, col(output_col) + col("_carried"))
        .drop("_carried")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap_seconds` apart.

    Other columns are summed. All intervals for a key are sorted in one task, so pre-aggregate raw
    rows into buckets of `gap_seconds`. This gives the same result and bounds the intervals per key
    by the number of time buckets.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = [
        F.sum(c).alias(c)
        for c in intervals.columns
        if c not in (*keys, start_col, end_col)
    ]
    return (
        intervals.withColumn(
            "_after_gap", seconds_between(prev_max_end, start_col) > gap_seconds
        )
        .withColumn("_gaps", count_if("_after_gap").over(window))
        .groupBy(*keys, "_gaps")
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *sums)
        .drop("_gaps")
    )
