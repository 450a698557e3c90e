"""Dashboard aggregations. All delay facts are weighted equally.

Stop-level reports take delays enriched with hourly weather and join the stop dimension only after
aggregating, because that dimension grows with the network.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    grouping_id,
    isnotnull,
    row_number,
)

from kerbtime.functions.times import hour_start, month_start, weekday_name
from kerbtime.operators.metrics import (
    average_by_period,
    combined_average,
    combined_count,
    totals,
)


@dataclass(frozen=True)
class Selection:
    """The dashboard's four filters. None disables a filter; nulls never match an active one."""

    month: date | None = None
    lines: Sequence[str] | None = None
    directions: Sequence[int] | None = None
    weekdays: Sequence[int] | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter the facts or a mart. On stored tables, the month filter prunes partitions."""
        if self.month is not None:
            has_month_column = "date_month" in df.columns
            month = (
                col("date_month")
                if has_month_column
                else month_start("record_date_time")
            )
            df = df.filter(month == self.month.replace(day=1))
        column_filters = {
            "bus_line_name": self.lines,
            "bus_line_direction": self.directions,
            "day_of_week": self.weekdays,
        }
        for column, values in column_filters.items():
            if values is not None:
                df = df.filter(col(column).isin(list(values)))
        return df


def average_delay(facts: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Compute the row count (`facts`) and `average_delay`, grouped by `dimensions`."""
    return facts.groupBy(*dimensions).agg(
        count("*").alias("facts"), avg("delay_seconds").alias("average_delay")
    )


def delay_by_line(facts: DataFrame) -> DataFrame:
    """Compute the average delay per line, across all its routes."""
    return average_delay(facts, "bus_line_name")


def delay_by_weekday(facts: DataFrame) -> DataFrame:
    """Compute the average delay per day of the week."""
    name = weekday_name(col("day_of_week")).alias("day_of_week_name")
    return average_delay(facts, "day_of_week").select(
        "day_of_week", name, "facts", "average_delay"
    )


def delay_by_stop(delays_with_weather: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute the average delay per route and stop."""
    route_keys = ["bus_line_name", "bus_line_direction", "bus_line_id"]
    return _average_by_stop(
        delays_with_weather, route_keys, stops.select("bus_stop_id", "bus_stop_name")
    )


def delay_by_weather(facts: DataFrame) -> DataFrame:
    """Compute the average delay and number of observed hours per weather condition."""
    hourly_totals = totals(
        facts, "delay_seconds", "weather", hour_start("record_date_time")
    )
    return hourly_totals.groupBy("weather").agg(
        combined_count().alias("facts"),
        count("*").alias("hours_seen"),
        combined_average().alias("average_delay"),
    )


def worst_lines_by_month(facts: DataFrame, top: int = 10) -> DataFrame:
    """Return the `top` lines with the highest average delay per month, breaking ties by name."""
    monthly_delays = average_delay(facts, _month(), "bus_line_name")
    rank_window = Window.partitionBy("date_month").orderBy(
        desc("average_delay"), asc_nulls_last("bus_line_name")
    )
    rank = row_number().over(rank_window).alias("delay_rank")
    ranked = monthly_delays.select(
        "date_month", rank, "bus_line_name", "facts", "average_delay"
    )
    return ranked.filter(col("delay_rank") <= top)


def delay_hotspots(delays_with_weather: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute the average delay at each stop that has coordinates, for the map."""
    stops_with_coords = stops.filter(isnotnull("stop_lon")).drop("bus_line_id")
    return _average_by_stop(delays_with_weather, ["bus_line_name"], stops_with_coords)


def delay_by_grain(
    facts: DataFrame, grains: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Compute the average delay at each time grain, grouped by period and `dimensions`."""
    averages = average_by_period(
        facts, "delay_seconds", "record_date_time", grains, dimensions
    )
    return averages.withColumnsRenamed(
        {"row_count": "facts", "average": "average_delay"}
    )


def filter_totals(facts: DataFrame) -> DataFrame:
    """Compute a cube of average delay over the four filter dimensions.

    `all_mask` is the grouping ID: bits 8, 4, 2 and 1 are set when month, line, direction and
    weekday, respectively, are rolled up. Facts are pre-aggregated so the cube's 16x row expansion
    applies only to the finest-grain totals.
    """
    filter_columns = ["bus_line_name", "bus_line_direction", "day_of_week"]
    return (
        totals(facts, "delay_seconds", _month(), *filter_columns)
        .cube("date_month", *filter_columns)
        .agg(
            grouping_id().cast("int").alias("all_mask"),
            combined_count().alias("facts"),
            combined_average().alias("average_delay"),
        )
        .select("all_mask", "date_month", *filter_columns, "facts", "average_delay")
    )


def _average_by_stop(
    delays: DataFrame, dimensions: Sequence[str], stops: DataFrame
) -> DataFrame:
    return (
        average_delay(delays, *dimensions, "bus_stop_id")
        .join(stops, "bus_stop_id")
        .select(*dimensions, *stops.columns, "facts", "average_delay")
    )


def _month() -> Column:
    return month_start("record_date_time").alias("date_month")
