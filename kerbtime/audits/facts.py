"""Reconciliation of the production fact table and marts against the underlying arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, to_date

from kerbtime.functions.times import month_start
from kerbtime.models.marts import join_hourly_weather
from kerbtime.operators.planning import broadcast_if_small
from kerbtime.session import map_concurrently


def facts_reconciliation(
    delays: DataFrame, weather: DataFrame, stops: DataFrame
) -> DataFrame:
    """Count daily arrivals, those `dropped` or `multiplied` by joins, and the resulting `facts`.

    Join fan-out is the product of the weather and stop match counts, so the fact table is never
    built.
    """
    weather_counts, stop_counts = map_concurrently(
        delays.sparkSession,
        broadcast_if_small,
        [
            weather.groupBy("record_date_time").agg(count("*").alias("weather_rows")),
            stops.groupBy("bus_stop_id").agg(count("*").alias("stop_rows")),
        ],
    )
    fan_out = coalesce(col("weather_rows") * col("stop_rows"), lit(0))
    return (
        join_hourly_weather(delays, weather_counts, "left")
        .join(stop_counts, "bus_stop_id", "left")
        .groupBy(to_date("record_date_time").alias("record_date"))
        .agg(
            count("*").alias("arrivals"),
            count_if(fan_out == 0).alias("dropped"),
            count_if(fan_out > 1).alias("multiplied"),
            F.sum(fan_out).alias("facts"),
        )
    )


def mart_bias(weekday_mart: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare the unweighted mean of mart cells with the fact-level mean, per month and line.

    A chart that averages cells weights low- and high-traffic stops equally, and treats zero-filled
    empty cells as on-time arrivals.
    """
    cells = weekday_mart.selectExpr(
        "date_month", "bus_line_name", "average_delay AS cell"
    )
    month = month_start("record_date_time").alias("date_month")
    delays = facts.select(month, "bus_line_name", "delay_seconds")
    return (
        cells.unionByName(delays, allowMissingColumns=True)
        .groupBy("date_month", "bus_line_name")
        .agg(
            count("cell").alias("cells"),
            count_if(col("cell") == 0).alias("zero_cells"),
            count("delay_seconds").alias("facts"),
            avg("cell").alias("mart_average"),
            avg("delay_seconds").alias("true_average"),
        )
        .withColumn("bias_seconds", col("mart_average") - col("true_average"))
    )
