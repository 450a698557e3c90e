"""Vehicle movement inferred from position reports: stop visits, hops between stops, and trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    min_by,
    unix_seconds,
)

from kerbtime.functions.numbers import sort_key
from kerbtime.functions.times import HOUR_SECONDS, seconds_between
from kerbtime.operators.planning import with_columns_once
from kerbtime.operators.sequences import with_previous_within, with_running_total

# A gap between reports longer than this counts as a service break.
SERVICE_BREAK_SECONDS = HOUR_SECONDS

TRIP_KEY = ("vehicle_ref", "trip_no")


def filter_with_vehicle_and_time(staged: DataFrame) -> DataFrame:
    """Keep rows with a non-null vehicle reference and record timestamp."""
    df = with_columns_once(staged, record_date_time=col("record_date_time"))
    return df.filter(isnotnull("vehicle_ref") & isnotnull("record_date_time"))


def stop_visits(arrivals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate arrival reports into one row per vehicle visit to a stop.

    The delay comes from the first report, so a long dwell counts once. `extra_aggs` are
    additional aggregates over each visit's arrivals.
    """
    scheduled_at = col("scheduled_arrival_date_time").alias("scheduled_at")
    first_at = F.min("record_date_time")
    last_at = F.max("record_date_time")
    order_key = sort_key(unix_seconds("record_date_time"), col("delay_seconds"))
    return (
        arrivals.dropna(subset=["vehicle_ref", "record_date_time"])
        .groupBy(
            "vehicle_ref", "bus_line_id", "bus_stop_id", "bus_stop_name", scheduled_at
        )
        .agg(
            first_at.alias("arrived_at"),
            seconds_between(first_at, last_at).alias("dwell_seconds"),
            count_distinct("record_date_time").alias("reports"),
            min_by("delay_seconds", order_key).alias("delay_seconds"),
            *extra_aggs,
        )
    )


def with_previous_visit(visits: DataFrame) -> DataFrame:
    """Add the vehicle's preceding visit as `previous`, unless a service break separates them."""
    return with_previous_within(
        visits,
        keys=["vehicle_ref"],
        order=[
            "arrived_at",
            "scheduled_at",
            "bus_stop_id",
            "bus_line_id",
            "bus_stop_name",
        ],
        columns=["delay_seconds"],
        within_seconds=SERVICE_BREAK_SECONDS,
    )


def hops(visits: DataFrame) -> DataFrame:
    """Return segments between a vehicle's consecutive visits on one route with no service break."""
    segments = with_previous_visit(visits).filter(
        "previous.bus_line_id = bus_line_id AND previous.bus_stop_id <> bus_stop_id "
        "AND previous.arrived_at < arrived_at"
    )
    return segments.select(
        "vehicle_ref",
        "bus_line_id",
        col("previous.arrived_at").alias("from_arrived_at"),
        col("previous.bus_stop_id").alias("from_stop_id"),
        col("previous.bus_stop_name").alias("from_stop_name"),
        col("previous.delay_seconds").alias("from_delay"),
        col("bus_stop_id").alias("to_stop_id"),
        col("bus_stop_name").alias("to_stop_name"),
        col("delay_seconds").alias("to_delay"),
        seconds_between("previous.arrived_at", "arrived_at").alias("travel_seconds"),
        seconds_between("previous.scheduled_at", "scheduled_at").alias(
            "scheduled_seconds"
        ),
        (col("delay_seconds") - col("previous.delay_seconds")).alias("delay_gain"),
    )


def trip_stops(staged: DataFrame) -> DataFrame:
    """Return one row per trip and reported stop, with `first_at`, `last_at` and a `reports` count.

    A trip is a vehicle's consecutive reports on one route with no service break; `trip_no` starts
    at 1.
    """
    order_by = ["record_date_time", "bus_line_id", "bus_stop_id"]
    reports = (
        filter_with_vehicle_and_time(staged).select("vehicle_ref", *order_by).distinct()
    )
    lagged = with_previous_within(
        reports, ["vehicle_ref"], order_by, [], SERVICE_BREAK_SECONDS
    )
    is_same_trip = col("previous.bus_line_id").eqNullSafe(col("bus_line_id"))
    flagged = lagged.withColumn("starts_trip", (~is_same_trip).cast("int")).drop(
        "previous"
    )
    sessionized = with_running_total(
        flagged, ["vehicle_ref"], order_by, "starts_trip", "trip_no"
    )
    return sessionized.groupBy(*TRIP_KEY, "bus_line_id", "bus_stop_id").agg(
        F.min("record_date_time").alias("first_at"),
        F.max("record_date_time").alias("last_at"),
        count("*").alias("reports"),
    )


def vehicle_trips(staged: DataFrame) -> DataFrame:
    """Return one row per trip, with its route, start and end times, and report and stop counts."""
    return (
        trip_stops(staged)
        .groupBy(*TRIP_KEY, "bus_line_id")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("reports").alias("reports"),
            count("*").alias("stops"),
        )
    )


def stop_offsets(staged: DataFrame) -> DataFrame:
    """Compute the `offset` in seconds from each trip's start to its first report for each stop."""
    started_at = F.min("first_at").over(Window.partitionBy(*TRIP_KEY))
    offset = seconds_between(started_at, "first_at").alias("offset")
    return trip_stops(staged).select(*TRIP_KEY, "bus_line_id", "bus_stop_id", offset)
