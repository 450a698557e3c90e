"""Punctuality metrics and trends for lines and stops, computed from arrival delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    hour,
    lag,
    median,
    to_date,
    unix_date,
    when,
)

from kerbtime.functions.times import month_start
from kerbtime.models.intermediate import (
    EARLY_BELOW_SECONDS,
    ROUTE_STOP,
    filter_with_record_time,
    is_late,
)
from kerbtime.operators.metrics import totals
from kerbtime.operators.quantiles import exact_percentiles

DELAY_PERCENTILES = {"p50_delay": 50, "p90_delay": 90, "p99_delay": 99}
OUTLIER_MAD_THRESHOLD = 5


def on_time_performance(delays: DataFrame) -> DataFrame:
    """Count early, on-time and late arrivals per line and month."""
    is_early = col("delay_seconds") < EARLY_BELOW_SECONDS
    return (
        filter_with_record_time(delays)
        .groupBy(month_start("record_date_time").alias("date_month"), "bus_line_name")
        .agg(
            count("*").alias("arrivals"),
            count_if(is_early).alias("early"),
            count_if(~is_early & ~is_late()).alias("on_time"),
            count_if(is_late()).alias("late"),
        )
        .withColumn("on_time_share", col("on_time") / col("arrivals"))
    )


def delay_percentiles_by_hour(delays: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 delay per line and hour of day."""
    hourly = filter_with_record_time(delays).withColumn(
        "hour_of_day", hour("record_date_time")
    )
    return exact_percentiles(
        hourly,
        ["bus_line_name", "hour_of_day"],
        "delay_seconds",
        DELAY_PERCENTILES,
        "arrivals",
    )


def daily_line_delay(delays: DataFrame) -> DataFrame:
    """Compute `arrivals`, `delay_sum` and `average_delay` per line and `record_date`.

    With one row per line per day, windows partitioned by line stay small even for busy lines.
    """
    record_date = to_date("record_date_time").alias("record_date")
    return (
        totals(
            filter_with_record_time(delays),
            "delay_seconds",
            "bus_line_name",
            record_date,
        )
        .withColumnsRenamed({"row_count": "arrivals", "total": "delay_sum"})
        .withColumn("average_delay", col("delay_sum") / col("arrivals"))
    )


def rolling_line_delay(delays: DataFrame) -> DataFrame:
    """Compute each line's daily average delay and its trailing seven-day average."""
    line_window = Window.partitionBy("bus_line_name").orderBy(unix_date("record_date"))
    window_7d = line_window.rangeBetween(-6, 0)
    arrivals = F.sum("arrivals").over(window_7d)
    metrics = {
        "arrivals_7d": arrivals,
        "average_delay_7d": F.sum("delay_sum").over(window_7d) / arrivals,
    }
    return daily_line_delay(delays).withColumns(metrics).drop("delay_sum")


def unusual_line_days(
    delays: DataFrame, mad_threshold: float = OUTLIER_MAD_THRESHOLD
) -> DataFrame:
    """Flag days when a line's average delay is more than `mad_threshold` MADs above its median.

    The median and median absolute deviation (MAD) are computed over the line's daily averages.
    Both are robust statistics, so outlier days do not inflate the threshold.
    """
    line_window = Window.partitionBy("bus_line_name")
    deviation = col("average_delay") - col("usual_delay")
    return (
        daily_line_delay(delays)
        .select("bus_line_name", "record_date", "average_delay")
        .withColumn("usual_delay", median("average_delay").over(line_window))
        .withColumn("spread", median(F.abs(deviation)).over(line_window))
        .withColumn("unusual", deviation > mad_threshold * col("spread"))
    )


def month_over_month_delay(delays: DataFrame) -> DataFrame:
    """Compare each stop's monthly average delay with the previous calendar month, if present."""
    stop_window = Window.partitionBy(*ROUTE_STOP).orderBy("date_month")
    is_consecutive = add_months(lag("date_month").over(stop_window), 1) == col(
        "date_month"
    )
    previous_average = when(is_consecutive, lag("average_delay").over(stop_window))
    return (
        filter_with_record_time(delays)
        .groupBy(*ROUTE_STOP, month_start("record_date_time").alias("date_month"))
        .agg(count("*").alias("arrivals"), avg("delay_seconds").alias("average_delay"))
        .withColumn("previous_average", previous_average)
        .withColumn("change_seconds", col("average_delay") - col("previous_average"))
    )
