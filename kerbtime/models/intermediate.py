"""Intermediate models: arrival delays, stop locations and one city's hourly weather."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofweek, isnotnull, when

from kerbtime.functions.geo import AXES, vector_to_lon_lat, unit_vector
from kerbtime.functions.keys import may_have_key_collision
from kerbtime.functions.times import seconds_between
from kerbtime.models.staging import (
    READING_COLUMNS,
    ROUTE_COLUMNS,
    filter_by_city,
    route_and_stop_ids,
)
from kerbtime.operators.planning import with_columns_once

# The weather column of the city that the buses run in.
DEFAULT_CITY = "NewYork"

# Vehicle statuses, matched exactly.
AT_STOP = "at stop"
APPROACHING = "approaching"

# An arrival is on time from one minute early to five minutes late, inclusive.
EARLY_BELOW_SECONDS = -60
LATE_ABOVE_SECONDS = 300

ROUTE_STOP = ["bus_line_id", "bus_stop_id"]
STOP_KEY = ("bus_stop_id", "bus_line_id", "bus_stop_name")
DELAY_FIELDS = {
    "record_id": "string",
    "record_date_time": "timestamp",
    "day_of_week": "int",
    "bus_line_id": "string",
    "bus_line_name": "string",
    "bus_line_direction": "bigint",
    "bus_line_origin": "string",
    "bus_line_destination": "string",
    "bus_stop_id": "string",
    "delay_seconds": "bigint",
}


@cache
def is_at_stop() -> Column:
    """Return whether a staged row was reported while the vehicle was at its stop."""
    return col("bus_status") == AT_STOP


@cache
def arrival_delay() -> Column:
    """Return expected minus scheduled arrival in seconds for staged rows at a stop, else null."""
    delay = seconds_between("scheduled_arrival_date_time", "expected_arrival_date_time")
    return when(is_at_stop(), delay)


@cache
def is_late() -> Column:
    """Return whether `delay_seconds` exceeds the on-time threshold."""
    return col("delay_seconds") > LATE_ABOVE_SECONDS


def arrivals(staged_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null delay, adding `delay_seconds` and `day_of_week` (Sunday is 1)."""
    at_stop_df = with_columns_once(
        staged_df.filter(is_at_stop()),
        record_date_time=col("record_date_time"),
        delay_seconds=arrival_delay(),
    )
    return at_stop_df.filter(isnotnull("delay_seconds")).withColumn(
        "day_of_week", dayofweek("record_date_time")
    )


def arrival_delays(staged_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the delays model: one row per arrival, with the staged columns in `keep` appended."""
    return arrivals(staged_df).selectExpr(*DELAY_FIELDS, *keep)


def filter_with_record_time(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `record_date_time`."""
    return df.filter(isnotnull("record_date_time"))


def sum_stop_positions(staged_df: DataFrame) -> DataFrame:
    """Count the `positions` reported at each stop and sum their unit vectors.

    Reports are pre-aggregated by raw names, so ids are hashed once per stop, not per report.
    """
    vector = unit_vector("vehicle_lon", "vehicle_lat")
    sums_by_name = (
        staged_df.filter(is_at_stop())
        .groupBy(*ROUTE_COLUMNS, "bus_stop_name")
        .agg(
            count("vehicle_lon").alias("positions"),
            *(F.sum(vector[axis]).alias(axis) for axis in AXES),
        )
    )
    sums_with_ids = sums_by_name.withColumns(route_and_stop_ids()).repartition(
        "bus_stop_id"
    )
    return sums_with_ids.groupBy(*STOP_KEY).agg(*merge_position_sums())


def merge_position_sums() -> list[Column]:
    """Return aggregate expressions that merge rows from `sum_stop_positions`."""
    return [F.sum(name).alias(name) for name in ("positions", *AXES)]


def stop_centroid() -> list[Column]:
    """Return `stop_lon` and `stop_lat` for a `sum_stop_positions` row; null without positions."""
    lon, lat = vector_to_lon_lat(*AXES)
    return [lon.alias("stop_lon"), lat.alias("stop_lat")]


def stop_locations(staged_df: DataFrame) -> DataFrame:
    """Build the stop dimension from the spherical centroid of each stop's reported positions."""
    return sum_stop_positions(staged_df).select(*STOP_KEY, *stop_centroid())


def may_share_stop_id() -> Column:
    """Return whether a staged row's names could cause a `bus_stop_id` collision between stops."""
    return may_have_key_collision(*ROUTE_COLUMNS, "bus_stop_name")


def find_duplicate_stop_ids(staged_df: DataFrame) -> DataFrame:
    """Return the `bus_stop_id` of each `stop_locations` row whose id is not unique."""
    stops = sum_stop_positions(staged_df.filter(may_share_stop_id()))
    stops_per_id = count("*").over(Window.partitionBy("bus_stop_id")).alias("stops")
    return (
        stops.select("bus_stop_id", stops_per_id).filter(col("stops") > 1).drop("stops")
    )


def city_weather_hourly(
    staged_weather: Mapping[str, DataFrame], city: str
) -> DataFrame:
    """Inner join one city's readings on timestamp, given staged weather keyed by variable.

    Timestamps missing from any variable are dropped, and duplicate timestamps cause join fan-out.
    """

    def select_readings(variable: str) -> DataFrame:
        city_df = filter_by_city(staged_weather[variable], city)
        return city_df.select("record_date_time", READING_COLUMNS[variable])

    return (
        select_readings("humidity")
        .join(select_readings("temperature"), "record_date_time")
        .join(select_readings("weather_description"), "record_date_time")
    )
