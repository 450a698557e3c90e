"""Averages of a measure by calendar period and dimensions.

Averages are represented as a `row_count` and a `total`, so they roll up exactly to coarser grains
without taking an average of averages.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_date,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from kerbtime.sources.scratch import checkpoint_measuring

# Supported time grains and their intervals. Weeks start on Monday.
GRAINS = {
    "day": "1 day",
    "week": "7 days",
    "month": "1 month",
    "quarter": "3 months",
    "year": "1 year",
}


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate a timestamp to the first date of its period."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {list(GRAINS)}")
    return to_date(timestamp) if grain == "day" else trunc(timestamp, grain)


def totals(rows: DataFrame, measure: str, *dimensions: Column | str) -> DataFrame:
    """Return the `row_count` and `total` of non-null `measure` values, grouped by `dimensions`."""
    return rows.groupBy(*dimensions).agg(
        count(measure).alias("row_count"), F.sum(measure).alias("total")
    )


def combined_count() -> Column:
    """Roll up `totals` rows into the count of their underlying values."""
    return F.sum("row_count")


def combined_count_if(condition: Column) -> Column:
    """Like `combined_count`, but only for rows that match `condition`."""
    return F.sum(when(condition, col("row_count")).otherwise(0))


def combined_average() -> Column:
    """Roll up `totals` rows into the mean of their underlying values, or null if there are none."""
    return try_divide(F.sum("total"), F.sum("row_count"))


def average_by_period(
    rows: DataFrame,
    measure: str,
    time_col: str,
    grains: Sequence[str],
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Return `row_count` and `average` by `grain`, `period_start` and dimensions.

    Empty periods are omitted. Every grain is rolled up from daily totals, so the input is read
    only once.
    """
    daily = totals(rows, measure, to_date(time_col).alias("_day"), *dimensions)
    periods = [
        struct(
            lit(grain).alias("grain"), period_start("_day", grain).alias("period_start")
        )
        for grain in dict.fromkeys(grains)
    ]
    return (
        daily.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", *dimensions)
        .agg(combined_count().alias("row_count"), combined_average().alias("average"))
    )


class PeriodTotals:
    """A measure's `totals` by `period_start` and dimensions, checkpointed in `cells` for reuse."""

    def __init__(
        self,
        rows: DataFrame,
        measure: str,
        time_col: str,
        grain: str,
        dimensions: Sequence[str],
    ):
        period = period_start(time_col, grain).alias("period_start")
        self.cells, date_range = checkpoint_measuring(
            totals(rows.dropna(subset=[time_col]), measure, period, *dimensions),
            first=F.min("period_start"),
            last=F.max("period_start"),
        )
        self.grain = grain
        self.first: date | None = date_range["first"]
        self.last: date | None = date_range["last"]

    def series(self, dimensions: Sequence[str]) -> DataFrame:
        """Group by some or all of the dimensions and return each group's `series` of averages.

        The series is a map keyed by period, so its size is bounded by the number of periods.
        """
        totals_df = self.cells.repartition(*dimensions) if dimensions else self.cells
        averages = totals_df.groupBy("period_start", *dimensions).agg(
            struct("period_start", combined_average()).alias("entry")
        )
        return averages.groupBy(*dimensions).agg(
            map_from_entries(collect_list("entry")).alias("series")
        )

    def every_period(self, series: DataFrame, fill_value: float = 0.0) -> DataFrame:
        """Explode `series` into one `average` row per `period_start`, from `first` to `last`.

        Missing periods get `fill_value`. Join labels to the series first, while it has fewer rows.
        """
        first, last = (lit(day).cast("date") for day in (self.first, self.last))
        periods = sequence(first, last, expr(f"interval {GRAINS[self.grain]}"))
        average = coalesce(try_element_at("series", "period_start"), lit(fill_value))
        return (
            series.withColumn("period_start", explode(periods))
            .withColumn("average", average)
            .drop("series")
        )
