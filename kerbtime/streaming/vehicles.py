"""Streaming jobs that track each vehicle's status, service sessions and approaches to stops."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_diff,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from kerbtime.functions.times import add_seconds, seconds_between, time_bucket_index
from kerbtime.models.intermediate import APPROACHING, AT_STOP, arrival_delay, is_at_stop
from kerbtime.models.movement import filter_with_vehicle_and_time
from kerbtime.operators.merges import get_partition_values
from kerbtime.operators.planning import cached
from kerbtime.operators.sequences import merge_intervals, with_next_event
from kerbtime.sources.layout import TableLayout, WriteDistribution
from kerbtime.sources.table import CommitMetadata, Table
from kerbtime.streaming.feed import stage_messages
from kerbtime.streaming.job import StreamJob, is_batch_committed

SESSION_GAP_SECONDS = 1800
MAX_APPROACH_SECONDS = 600


class VehicleStatus(StreamJob):
    """Track each vehicle's latest report and last known delay, with one state row per vehicle."""

    schema = (
        "vehicle_ref string, feed_id bigint, record_date_time timestamp, bus_line_name string, "
        "bus_stop_name string, bus_status string, vehicle_lon double, vehicle_lat double, "
        "last_delay_seconds bigint"
    )
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        order_cols = ["record_date_time", "feed_id"]
        status_cols = [
            "bus_line_name",
            "bus_stop_name",
            "bus_status",
            "vehicle_lon",
            "vehicle_lat",
        ]
        arrival = when(
            isnotnull("last_delay_seconds"), struct(*order_cols, "last_delay_seconds")
        )
        return (
            filter_with_vehicle_and_time(stage_messages(stream_df))
            .withColumn("last_delay_seconds", arrival_delay())
            .groupBy("vehicle_ref")
            .agg(
                F.max(struct(*order_cols, *status_cols)).alias("newest"),
                F.max(arrival).alias("arrival"),
            )
            .select("vehicle_ref", "newest.*", "arrival.last_delay_seconds")
            .select(
                "vehicle_ref",
                "feed_id",
                "record_date_time",
                *status_cols,
                "last_delay_seconds",
            )
        )

    def merge(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with cached(batch_df) as updates:
            unchanged = self.table.read().join(updates, "vehicle_ref", "left_anti")
            self.table.replace(updates.union(unchanged), metadata)


class VehicleSpells(StreamJob):
    """Sessionize each vehicle's messages. A late message can extend a session or merge two.

    Spark's session windows require a watermark and would drop such messages. Instead, sessions are
    partitioned by end date, and each micro-batch rewrites only the partitions containing a session
    that its messages merge into.
    """

    schema = (
        "vehicle_ref string, started_at timestamp, ended_at timestamp, messages bigint, "
        "arrivals bigint, delay_sum bigint"
    )
    layout = TableLayout(
        "ended_on",
        "to_date(ended_at)",
        ("vehicle_ref",),
        WriteDistribution.AS_THEY_COME,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay = arrival_delay().alias("delay_seconds")
        return filter_with_vehicle_and_time(stage_messages(stream_df)).select(
            "vehicle_ref", "record_date_time", delay
        )

    def merge(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        time_bucket = time_bucket_index("record_date_time", SESSION_GAP_SECONDS).alias(
            "slot"
        )
        partial_sessions = batch_df.groupBy("vehicle_ref", time_bucket).agg(
            F.min("record_date_time").alias("started_at"),
            F.max("record_date_time").alias("ended_at"),
            count("*").alias("messages"),
            count("delay_seconds").alias("arrivals"),
            F.sum("delay_seconds").alias("delay_sum"),
        )
        with cached(partial_sessions.drop("slot")) as new_intervals:
            affected_dates = self._days_joined_by(new_intervals)
            all_intervals = new_intervals.union(
                self.table.read(affected_dates).select(*new_intervals.columns)
            )
            sessions = merge_intervals(
                all_intervals,
                ["vehicle_ref"],
                "started_at",
                "ended_at",
                SESSION_GAP_SECONDS,
            )
            observation = Observation()
            span_days = date_diff("ended_at", "started_at")
            staged_write = self.table.write(
                sessions.observe(observation, F.max(span_days).alias("longest"))
            )
        max_span_days = max(
            observation.get["longest"] if staged_write.folders else 0,
            self._longest_days(),
        )
        self.table.commit(
            staged_write, affected_dates, {**metadata, "longest_days": max_span_days}
        )

    def _days_joined_by(self, intervals: DataFrame) -> list[date]:
        """Return the end dates of stored sessions within the session gap of a new interval."""
        candidate_dates = {
            day + timedelta(days=offset)
            for day in get_partition_values(intervals, to_date("started_at"))
            for offset in range(-1, self._longest_days() + 2)
        }
        if not self.table.folders(candidate_dates):
            return []
        padded_intervals = intervals.select(
            col("vehicle_ref").alias("vehicle"),
            add_seconds("started_at", -SESSION_GAP_SECONDS).alias("earliest"),
            add_seconds("ended_at", SESSION_GAP_SECONDS).alias("latest"),
        )
        join_condition = expr(
            "vehicle_ref = vehicle AND ended_at >= earliest AND started_at <= latest"
        )
        return get_partition_values(
            self.table.read(candidate_dates).join(
                padded_intervals, join_condition, "semi"
            ),
            "ended_on",
        )

    def _longest_days(self) -> int:
        """Return the maximum number of date boundaries that any stored session crosses."""
        return self.table.marks().get("longest_days", len(self.table.partitions()))

    def read(self) -> DataFrame:
        average_delay = try_divide("delay_sum", "arrivals")
        return (
            super()
            .read()
            .withColumn("average_delay", average_delay)
            .drop("arrivals", "delay_sum")
        )


class ApproachMatches(StreamJob):
    """Match each 'approaching' message to its bus's arrival, if any, within MAX_APPROACH_SECONDS.

    The messages can arrive out of order and days late, which a stream-stream join cannot handle.
    At-stop events are stored in a separate table, `halts`, and each micro-batch recomputes the
    matches for the affected dates.
    """

    APPROACH = ("vehicle_ref", "bus_stop_id")
    MOMENT = (*APPROACH, "record_date_time")
    schema = (
        "feed_id bigint, vehicle_ref string, bus_stop_id string, record_date_time timestamp, "
        "expected_at timestamp, arrived_at timestamp"
    )
    layout = TableLayout(
        "record_date", "to_date(record_date_time)", ("vehicle_ref", "record_date_time")
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "vehicle_ref string, bus_stop_id string, record_date_time timestamp"
        self.halts = Table(spark, f"{self.folder}/halts", self.layout, schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        messages = stage_messages(stream_df).filter(
            col("bus_status").isin(APPROACHING, AT_STOP)
        )
        return filter_with_vehicle_and_time(messages).select(
            "feed_id",
            *self.APPROACH,
            "record_date_time",
            col("expected_arrival_date_time").alias("expected_at"),
            is_at_stop().alias("is_halt"),
        )

    def merge(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with cached(batch_df) as messages:
            if not is_batch_committed(self.halts, metadata):
                self.halts.append(
                    messages.filter("is_halt").select(*self.MOMENT).distinct(), metadata
                )

            # An at-stop event just after midnight can match an approach from the previous day.
            lookback_seconds = when(col("is_halt"), MAX_APPROACH_SECONDS).otherwise(0)
            lookback_start = add_seconds("record_date_time", -lookback_seconds)
            date_expr = explode(
                array(to_date(lookback_start), to_date("record_date_time"))
            )
            affected_dates = get_partition_values(messages, date_expr)
            stop_events = self.halts.read(
                [*affected_dates, *(day + timedelta(days=1) for day in affected_dates)]
            )

            new_approaches = messages.filter(~col("is_halt")).drop("is_halt")
            approaches = (
                self.table.read(affected_dates)
                .select(*new_approaches.columns)
                .union(new_approaches)
            )
            self.table.replace_partitions(
                self._matched(approaches, stop_events), affected_dates, metadata
            )

    def _matched(self, approaches: DataFrame, stop_events: DataFrame) -> DataFrame:
        """Add `arrived_at` to approaches. Events are deduplicated for sorting, then joined back."""
        events = (
            approaches.select(*self.MOMENT, lit(False).alias("is_halt"))
            .union(stop_events.select(*self.MOMENT, lit(True)))
            .distinct()
        )
        matches = with_next_event(
            events,
            self.APPROACH,
            "record_date_time",
            "is_halt",
            MAX_APPROACH_SECONDS,
            "arrived_at",
        ).filter(~col("is_halt"))
        return approaches.join(matches, list(self.MOMENT)).select(
            *approaches.columns, "arrived_at"
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "feed_id",
            *self.APPROACH,
            col("record_date_time").alias("approached_at"),
            "arrived_at",
            seconds_between("arrived_at", "expected_at").alias("error_seconds"),
        )
