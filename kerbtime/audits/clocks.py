"""Timestamp audits for the live feed: scheduled date inference and message latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hour,
    isnotnull,
    isnull,
    to_date,
)

from kerbtime.functions.clock import DEFAULT_TOLERANCE_HOURS, infer_day_offset
from kerbtime.functions.times import DAY_SECONDS, HOUR_SECONDS, seconds_between
from kerbtime.models.cleaning import with_parsed_times, with_scheduled_times
from kerbtime.operators.quantiles import exact_percentiles

LATENCY_PERCENTS = {"p50_seconds": 50, "p99_seconds": 99, "max_seconds": 100}


def clock_repair_audit(raw: DataFrame) -> DataFrame:
    """Count invalid, past-midnight, shifted and tolerance-sensitive times by recording hour."""
    day_offset = infer_day_offset(
        col("recorded_at"), col("clock"), DEFAULT_TOLERANCE_HOURS
    )
    gap_seconds = F.abs(seconds_between("scheduled_at", "recorded_at"))
    return (
        with_scheduled_times(raw)
        .filter(isnotnull("recorded_at"))
        .groupBy(hour("recorded_at").alias("hour_of_day"))
        .agg(
            count("*").alias("messages"),
            count_if(isnull("scheduled_at")).alias("no_clock"),
            count_if(col("clock.seconds") >= DAY_SECONDS).alias("past_midnight"),
            count_if(day_offset > 0).alias("moved_forward"),
            count_if(day_offset < 0).alias("moved_back"),
            count_if(gap_seconds > DEFAULT_TOLERANCE_HOURS * HOUR_SECONDS).alias(
                "still_far"
            ),
            count_if(expr("scheduled_at <> scheduled_at_7h")).alias(
                "tolerance_sensitive"
            ),
        )
    )


def feed_latency(feed: DataFrame) -> DataFrame:
    """Compute vehicle-to-feed latency percentiles by recording date."""
    latencies = with_parsed_times(feed).select(
        to_date("recorded_at").alias("record_date"),
        seconds_between("recorded_at", "received_at").alias("latency"),
    )
    return exact_percentiles(
        latencies.dropna(), ["record_date"], "latency", LATENCY_PERCENTS, "messages"
    )
