"""Gaps and conflicts in the hourly weather series."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from kerbtime.functions.times import HOUR_SECONDS, hour_start, time_bucket_index
from kerbtime.models.staging import get_city_columns, unpivot_cities
from kerbtime.schemas import WEATHER_VARIABLES
from kerbtime.sources.literals import create_local_df

_SERIES_KEYS = ["weather_variable", "city"]


def weather_coverage(wide_weather: Mapping[str, DataFrame]) -> DataFrame:
    """Report spanned, covered, duplicate and conflicting hours and the longest gap per series.

    A series is keyed by variable and city. Readings are aggregated to one row per hour before
    sorting, regardless of the number of duplicates.
    """
    hourly = reduce(
        DataFrame.union,
        (_aggregate_hourly_readings(*item) for item in wide_weather.items()),
    )
    # Add a null-hour placeholder so each series is reported even if its table has no usable rows.
    all_series = create_local_df(
        hourly.sparkSession,
        [
            (variable, city)
            for variable, wide in wide_weather.items()
            for city in get_city_columns(wide)
        ],
        "weather_variable string, city string",
    )
    hour = col("hour")
    is_covered = col("readings") > 0
    running_window = Window.partitionBy(*_SERIES_KEYS).orderBy("hour")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    last_covered = F.max(when(is_covered, hour)).over(preceding_window)
    gap_start = coalesce(last_covered + 1, F.min(hour).over(running_window))
    gap_end = when(is_covered, hour).otherwise(hour + 1)
    return (
        hourly.unionByName(all_series, allowMissingColumns=True)
        .withColumn("gap", gap_end - gap_start)
        .groupBy(*_SERIES_KEYS)
        .agg(
            (F.max(hour) - F.min(hour) + 1).alias("span_hours"),
            count_if(is_covered).alias("covered_hours"),
            count_if(col("readings") > 1).alias("repeated_hours"),
            count_if("conflicting").alias("conflicting_hours"),
            F.max("gap").alias("longest_gap_hours"),
        )
        .fillna(0)
    )


def _aggregate_hourly_readings(variable: str, wide: DataFrame) -> DataFrame:
    return (
        unpivot_cities(wide, WEATHER_VARIABLES[variable])
        .filter(col("record_date_time") == hour_start("record_date_time"))
        .groupBy(
            lit(variable).alias("weather_variable"),
            "city",
            time_bucket_index("record_date_time", HOUR_SECONDS).alias("hour"),
        )
        .agg(
            count("reading").alias("readings"),
            (F.min("reading") != F.max("reading")).alias("conflicting"),
        )
    )
