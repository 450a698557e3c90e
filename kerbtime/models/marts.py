"""The production delay fact table and the two monthly marts that feed the dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kerbtime.functions.times import hour_start, month_name, weekday_name
from kerbtime.models.intermediate import DELAY_FIELDS, may_share_stop_id
from kerbtime.operators.metrics import PeriodTotals

STOP_FIELDS = {"bus_stop_name": "string", "stop_lon": "double", "stop_lat": "double"}
FACT_FIELDS = {
    **{
        name: data_type
        for name, data_type in DELAY_FIELDS.items()
        if name != "delay_seconds"
    },
    **STOP_FIELDS,
    "delay_seconds": "bigint",
    "weather": "string",
    "humidity": "double",
    "temperature": "double",
}
_LINE_LABELS = ("bus_line_name", "bus_line_direction")


def join_hourly_weather(
    delays: DataFrame, weather: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each delay to all weather rows matching its timestamp truncated to the hour."""
    hourly_weather = weather.withColumnRenamed("record_date_time", "weather_hour")
    join_condition = hour_start("record_date_time") == col("weather_hour")
    return delays.join(hourly_weather, join_condition, how).drop("weather_hour")


def delay_facts(
    delays: DataFrame, weather: DataFrame, stops: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join delays to hourly weather and stops, selecting the delay columns in `keep` first.

    Both joins are inner: `audits.facts` accounts for the rows that they drop or duplicate. Neither
    has a broadcast hint here, so a side is broadcast only if Spark or the caller has measured it.
    """
    return (
        join_hourly_weather(delays, weather)
        .join(stops.drop("bus_line_id"), "bus_stop_id")
        .select(*keep, *FACT_FIELDS)
    )


def unplaced_facts(
    arrivals: DataFrame, weather: DataFrame, duplicate_ids: DataFrame
) -> DataFrame:
    """Return the `delay_facts` rows without stop name or location, skipping the stop dimension.

    Every arrival's stop is in that dimension, so the join never drops rows and only fans out on
    duplicate stop ids. Joining to those few ids avoids a table that grows with the network.
    """
    duplicates = duplicate_ids.toDF("shared_id")
    join_condition = when(may_share_stop_id(), col("bus_stop_id")) == col("shared_id")
    return (
        join_hourly_weather(arrivals, weather)
        .join(duplicates, join_condition, "left")
        .select(*DELAY_FIELDS, "weather", "humidity", "temperature")
    )


def mart_line_stop_weekday(facts: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute the monthly mean delay per route, stop and weekday, with names and stop location.

    The output of `join_hourly_weather` can be passed as `facts`: a duplicate stop id repeats all
    facts in a group equally, so the mean is unchanged.
    """
    group_keys = ["bus_line_id", "bus_stop_id", "day_of_week"]
    totals = _aggregate_monthly_totals(facts, group_keys)
    locations = stops.select("bus_stop_id", "stop_lon", "stop_lat")
    return _fill_missing_months(
        totals, totals.series(group_keys).join(locations, "bus_stop_id")
    ).select(
        "date_month",
        "month_name",
        "day_of_week",
        weekday_name(col("day_of_week")).alias("day_of_week_name"),
        "bus_line_id",
        *_LINE_LABELS,
        "bus_stop_id",
        "stop_lon",
        "stop_lat",
        "average_delay",
    )


def mart_line_weather(facts: DataFrame) -> DataFrame:
    """Compute the monthly mean delay per route and weather condition, including null weather."""
    group_keys = ["bus_line_id", "weather"]
    totals = _aggregate_monthly_totals(facts, group_keys)
    return _fill_missing_months(totals, totals.series(group_keys)).select(
        "date_month",
        "month_name",
        "bus_line_id",
        "bus_line_name",
        "weather",
        "average_delay",
    )


def _aggregate_monthly_totals(
    facts: DataFrame, group_keys: Sequence[str]
) -> PeriodTotals:
    """Aggregate delays by month, also grouping by route labels so the facts are read only once."""
    return PeriodTotals(
        facts,
        "delay_seconds",
        "record_date_time",
        "month",
        [*group_keys, *_LINE_LABELS],
    )


def _fill_missing_months(totals: PeriodTotals, series: DataFrame) -> DataFrame:
    """Return labelled rows for every month the facts span. A filled 0 is no data, not on time."""
    labels = totals.cells.select("bus_line_id", *_LINE_LABELS).distinct()
    return (
        totals.every_period(series.join(labels, "bus_line_id"))
        .withColumnsRenamed({"period_start": "date_month", "average": "average_delay"})
        .withColumn("month_name", month_name("date_month"))
    )
