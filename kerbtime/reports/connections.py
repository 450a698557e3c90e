"""Impact of delays on riders transferring between lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    sequence,
    struct,
    unix_seconds,
)

from kerbtime.functions.times import seconds_between
from kerbtime.models.movement import stop_visits
from kerbtime.operators.sequences import with_previous_within
from kerbtime.sources.scratch import materialize

MIN_TRANSFER_SECONDS = 120
MAX_TRANSFER_SECONDS = 900

_SERVICE_KEY = ["bus_stop_name", "bus_line_id", "bus_line_name"]


def missed_connections(
    arrivals: DataFrame,
    min_seconds: int = MIN_TRANSFER_SECONDS,
    max_seconds: int = MAX_TRANSFER_SECONDS,
) -> DataFrame:
    """Count scheduled and missed connections per stop name and route pair.

    For each route of another line, a visit connects to the first bus scheduled between
    `min_seconds` and `max_seconds` after it, with ties broken by latest departure. The margin is
    the time from the visit's arrival to that departure; a negative margin is a missed connection.

    Implemented as a binned range join. Each departure gets the interval of scheduled arrival times
    for which it is the first connection, and visits join to those intervals on stop and time
    bucket. This avoids skew at hubs, and the cost scales with the number of connections rather
    than with all pairs of visits within the transfer window.
    """
    if not 0 <= min_seconds <= max_seconds:
        raise ValueError("needs 0 <= least_seconds <= most_seconds")
    visits = materialize(
        stop_visits(arrivals, F.min("bus_line_name").alias("bus_line_name"))
        .dropna(subset=_SERVICE_KEY)
        .groupBy(*_SERVICE_KEY, "scheduled_at", "arrived_at")
        .agg(count("*").alias("visits"), F.max("dwell_seconds").alias("dwell_seconds"))
    )
    width = (max_seconds - min_seconds) // 3 + 1
    scheduled_epoch = unix_seconds("scheduled_at")
    buckets = sequence(
        floor(col("serves_from") / width), floor(col("serves_to") / width)
    )
    departures = _get_connecting_departures(
        visits, min_seconds, max_seconds
    ).withColumn("slot", explode(buckets))

    # Multiple line names can share a route id, so deduplicate to the earliest bus per route.
    planned_seconds = seconds_between("scheduled_at", "onward_at").alias("planned")
    shortfall_seconds = (unix_seconds("arrived_at") - col("leaves")).alias("shortfall")
    connections = (
        visits.withColumn("slot", floor(scheduled_epoch / width))
        .join(departures, ["bus_stop_name", "slot"])
        .filter(scheduled_epoch.between(col("serves_from"), col("serves_to")))
        .filter("bus_line_name <> to_line_name")
        .groupBy(
            *_SERVICE_KEY, "slot", "scheduled_at", "arrived_at", "visits", "to_line_id"
        )
        .agg(F.min(struct(planned_seconds, shortfall_seconds)).alias("taken"))
    )

    def weighted_sum(expr: str) -> Column:
        return F.sum(col("visits") * F.expr(expr))

    group_keys = "bus_stop_name", col("bus_line_id").alias("from_line_id"), "to_line_id"
    return connections.groupBy(*group_keys).agg(
        F.sum("visits").alias("connections"),
        weighted_sum("int(taken.shortfall > 0)").alias("missed"),
        (weighted_sum("taken.planned") / F.sum("visits")).alias(
            "average_planned_seconds"
        ),
        (weighted_sum("-taken.shortfall") / F.sum("visits")).alias(
            "average_margin_seconds"
        ),
    )


def _get_connecting_departures(
    visits: DataFrame, min_seconds: int, max_seconds: int
) -> DataFrame:
    departure_epoch = F.max(unix_seconds("arrived_at") + col("dwell_seconds")).alias(
        "leaves"
    )
    departures = visits.groupBy(*_SERVICE_KEY, "scheduled_at").agg(departure_epoch)
    lookback = max_seconds - min_seconds
    scheduled_epoch = unix_seconds("scheduled_at")
    previous_epoch = unix_seconds("previous.scheduled_at")
    return with_previous_within(
        departures, _SERVICE_KEY, ["scheduled_at"], [], lookback
    ).select(
        "bus_stop_name",
        col("bus_line_id").alias("to_line_id"),
        col("bus_line_name").alias("to_line_name"),
        col("scheduled_at").alias("onward_at"),
        "leaves",
        greatest(scheduled_epoch - max_seconds, previous_epoch - min_seconds + 1).alias(
            "serves_from"
        ),
        (scheduled_epoch - min_seconds).alias("serves_to"),
    )
