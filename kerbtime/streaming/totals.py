"""Streaming jobs that maintain delay aggregates: the monthly mart, alerts, and daily line delay.

Messages can arrive days late and must still be counted, so the aggregates are stored in tables
rather than in streaming state, which could never be evicted. Each micro-batch rewrites only the
affected partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    to_date,
    unix_date,
    unix_seconds,
    when,
)

from kerbtime.functions.times import DAY_SECONDS, HOUR_SECONDS, month_start
from kerbtime.models.intermediate import LATE_ABOVE_SECONDS, arrivals
from kerbtime.models.layouts import DASHBOARD_ORDER
from kerbtime.operators.merges import add_totals, get_partition_values, sum_by_key
from kerbtime.operators.metrics import totals
from kerbtime.operators.planning import cached
from kerbtime.session import run_concurrently
from kerbtime.sources.layout import TableLayout, WriteDistribution
from kerbtime.sources.table import CommitMetadata, Table
from kerbtime.streaming.feed import stage_messages
from kerbtime.streaming.job import StreamJob

ALERT_WINDOW_DURATION = "30 minutes"
ALERT_SLIDE_DURATION = "10 minutes"
ALERT_MIN_ARRIVALS = 5
ALLOWED_LATENESS_SECONDS = 2 * HOUR_SECONDS


def _delay_metric_columns() -> list[Column]:
    average_delay = col("total") / col("row_count")
    return [col("row_count").alias("arrivals"), average_delay.alias("average_delay")]


class MonthlyMart(StreamJob):
    """Maintain the monthly average delay by route, stop and weekday.

    A late message updates the month of its event time. The table is partitioned by month and
    weekday, so one day's messages rewrite only a seventh of that month.
    """

    CELL = ("date_month", *DASHBOARD_ORDER)
    schema = (
        "date_month date, bus_line_id string, bus_stop_id string, day_of_week int, "
        "row_count bigint, total bigint"
    )
    layout = TableLayout(
        "month_and_weekday",
        "year(date_month) * 1000 + month(date_month) * 10 + day_of_week",
        DASHBOARD_ORDER,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        month = month_start("record_date_time").alias("date_month")
        return arrivals(stage_messages(stream_df)).select(
            month, *DASHBOARD_ORDER, "delay_seconds"
        )

    def merge(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        add_totals(
            self.table,
            totals(batch_df, "delay_seconds", *self.CELL),
            self.CELL,
            metadata,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*self.CELL, *_delay_metric_columns())


class DelayAlerts(StreamJob):
    """Flag 30-minute sliding windows in which a line's average delay exceeds the threshold.

    Later messages can retract an alert. `table` holds the totals for all windows, and `alerts`
    holds the windows currently above the threshold.
    """

    PERIOD = ("bus_line_name", "period_start", "period_end")
    _PERIOD_SCHEMA = (
        "bus_line_name string, period_start timestamp, period_end timestamp"
    )
    schema = f"{_PERIOD_SCHEMA}, row_count bigint, total bigint"
    layout = TableLayout(
        "period_date", "to_date(period_start)", PERIOD, WriteDistribution.AS_THEY_COME
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{self._PERIOD_SCHEMA}, arrivals bigint, average_delay double"
        self.alerts = Table(spark, f"{self.folder}/alerts", self.layout, schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window = F.window(
            "record_date_time", ALERT_WINDOW_DURATION, ALERT_SLIDE_DURATION
        ).alias("period")
        return (
            arrivals(stage_messages(stream_df))
            .select("bus_line_name", window, "delay_seconds")
            .select("bus_line_name", "period.start", "period.end", "delay_seconds")
            .toDF(*self.PERIOD, "delay_seconds")
        )

    def merge(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with cached(totals(batch_df, "delay_seconds", *self.PERIOD)) as batch_totals:
            affected_dates = get_partition_values(batch_totals, to_date("period_start"))
            existing_totals = self.table.read(affected_dates).select(
                *batch_totals.columns
            )
            merged_totals = sum_by_key(existing_totals.union(batch_totals), self.PERIOD)
            alerts = merged_totals.select(
                *self.PERIOD, *_delay_metric_columns()
            ).filter(
                (col("arrivals") >= ALERT_MIN_ARRIVALS)
                & (col("average_delay") > LATE_ABOVE_SECONDS)
            )
            staged_alerts, staged_totals = run_concurrently(
                self.spark,
                lambda: self.alerts.write(alerts),
                lambda: self.table.write(merged_totals),
            )
        # Commit alerts first: until the totals are committed, a retry computes identical alerts.
        self.alerts.commit(staged_alerts, affected_dates)
        self.table.commit(staged_totals, affected_dates, metadata)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("period_date")


class DailyLineDelay(StreamJob):
    """Publish each line's daily average delay once, when the day closes at 02:00 the next morning.

    Time advances with the feed's `received_at` column, so unlike with a Spark watermark, lateness
    does not depend on micro-batch boundaries. `table` holds the days that are still open.
    """

    DAY = ("record_date", "bus_line_name")
    schema = "record_date date, bus_line_name string, row_count bigint, total bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        monthly_layout = TableLayout(
            "date_month",
            "trunc(record_date, 'month')",
            spread=WriteDistribution.AS_THEY_COME,
        )
        self.closed_days = Table(
            spark, f"{self.folder}/closed_days", monthly_layout, self.schema
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return arrivals(stage_messages(stream_df)).select(
            to_date("record_date_time").alias("record_date"),
            "bus_line_name",
            unix_seconds("received_at").alias("received"),
            "delay_seconds",
        )

    def merge(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        feed_time = greatest("received", lit(self.table.marks().get("clock")))
        accepted_delay = when(feed_time < self._closes_at(), col("delay_seconds"))
        batch_totals = batch_df.groupBy(*self.DAY).agg(
            count(accepted_delay).alias("row_count"),
            F.sum(accepted_delay).alias("total"),
            count_if(accepted_delay.isNull()).alias("late"),
            F.max(feed_time).alias("clock"),
        )
        with cached(batch_totals):
            max_feed_time, late_count = batch_totals.agg(
                F.max("clock"), F.sum("late")
            ).first()
            if max_feed_time is not None:
                accepted_totals = batch_totals.filter(col("row_count") > 0).drop(
                    "late", "clock"
                )
                daily_totals = sum_by_key(
                    self.table.read().union(accepted_totals), self.DAY
                )
                self._advance(
                    daily_totals,
                    max_feed_time,
                    {**metadata, "late_arrivals": self.late_arrivals() + late_count},
                )

    def close_remaining_days(self) -> None:
        """Publish the days that are still open when the feed ends."""
        daily_totals = self.table.read()
        last_close_time = daily_totals.agg(F.max(self._closes_at())).first()[0]
        if last_close_time is not None:
            self._advance(daily_totals, last_close_time, {})

    def late_arrivals(self) -> int:
        """Return the number of arrivals dropped because their day had already closed."""
        return self.table.marks().get("late_arrivals", 0)

    def read(self) -> DataFrame:
        arrival_count, average_delay = _delay_metric_columns()
        delay_sum = col("total").alias("delay_sum")
        return self.closed_days.read().select(
            *self.DAY, arrival_count, delay_sum, average_delay
        )

    def _advance(
        self, daily_totals: DataFrame, feed_time: int, metadata: CommitMetadata
    ) -> None:
        is_closed = self._closes_at() <= feed_time
        published_up_to = self.closed_days.marks().get("clock")
        if published_up_to is None or published_up_to < feed_time:
            self.closed_days.append(
                daily_totals.filter(is_closed), {"clock": feed_time}
            )
        self.table.replace(
            daily_totals.filter(~is_closed), {**metadata, "clock": feed_time}
        )

    @staticmethod
    def _closes_at() -> Column:
        next_midnight = (unix_date("record_date").cast("bigint") + 1) * DAY_SECONDS
        return next_midnight + ALLOWED_LATENESS_SECONDS
