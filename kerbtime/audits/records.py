"""Audits of loaded bus records: column profiles, late data, positions and delay definitions."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from kerbtime.functions.geo import distance_metres, is_latitude, is_longitude
from kerbtime.functions.times import parse_time, seconds_between
from kerbtime.models.intermediate import filter_with_record_time
from kerbtime.models.movement import filter_with_vehicle_and_time
from kerbtime.models.staging import TIME_FIELDS
from kerbtime.operators.metrics import combined_count, combined_count_if, totals
from kerbtime.operators.sequences import with_previous
from kerbtime.schemas import BUS_FIELDS
from kerbtime.sources.literals import create_local_df

# Maximum plausible displacement is a GPS noise allowance plus top speed times elapsed seconds.
POSITION_NOISE_METRES = 100
TOP_SPEED_METRES_PER_SECOND = 40

_LATITUDES = ("origin_lat", "destination_lat", "vehicle_location_latitude")
_LONGITUDES = ("origin_long", "destination_long", "vehicle_location_longitude")


def require_source_columns(records: DataFrame) -> None:
    """Raise ValueError if any of the 17 source columns is missing or has the wrong type."""
    actual_types = dict(records.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in BUS_FIELDS.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise ValueError("unexpected bus records: " + "; ".join(errors))


def source_column_profile(records: DataFrame) -> DataFrame:
    """Count rows, nulls, distinct values and values that would fail staging, per source column.

    A single scan computes value counts for all columns, so validation runs once per distinct value.
    """
    require_source_columns(records)
    col_by_type = {"string": "text", "bigint": "whole", "double": "number"}

    def build_stack_row(name: str, col_type: str) -> str:
        values = (
            name if dtype == col_type else f"CAST(NULL AS {dtype})"
            for dtype in col_by_type
        )
        return f"'{name}', " + ", ".join(values)

    stack_args = ", ".join(build_stack_row(*field) for field in BUS_FIELDS.items())
    group_cols = ["column_name", *col_by_type.values()]
    value_counts = (
        records.selectExpr(
            f"stack({len(BUS_FIELDS)}, {stack_args}) AS ({', '.join(group_cols)})"
        )
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"))
    )
    # Add a zero count per column so every column is reported even when the table is empty.
    zeros = [(name, 0) for name in BUS_FIELDS]
    defaults = create_local_df(
        records.sparkSession, zeros, "column_name string, row_count bigint"
    )
    is_null = expr("text IS NULL AND whole IS NULL AND number IS NULL")
    return (
        value_counts.unionByName(defaults, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            combined_count().alias("row_count"),
            combined_count_if(is_null).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            combined_count_if(~is_null & ~_is_valid_value()).alias("invalid_count"),
        )
    )


def _is_valid_value() -> Column:
    column = col("column_name")
    return (
        when(column.isin(*TIME_FIELDS), parse_time("text").isNotNull())
        .when(column == "direction_ref", col("whole").isin(0, 1))
        .when(column.isin(*_LATITUDES), is_latitude("number"))
        .when(column.isin(*_LONGITUDES), is_longitude("number"))
        .otherwise(True)
    )


def late_record_audit(arrivals: DataFrame) -> DataFrame:
    """Count arrivals older than the `high_water` mark of earlier loads, per load.

    An incremental append misses these rows. `late_resent` counts those whose record was already
    delivered in an earlier load.
    """
    reports = totals(
        arrivals, "delay_seconds", "record_id", "record_date_time", "load_no"
    )
    is_resent = col("load_no") > F.min("load_no").over(Window.partitionBy("record_id"))
    lateness = seconds_between("record_date_time", "high_water")
    return (
        reports.withColumn("resent", is_resent)
        .join(_high_water_marks(arrivals), "load_no")
        .groupBy("load_no", "high_water")
        .agg(
            combined_count().alias("arrivals"),
            combined_count_if(lateness > 0).alias("late_arrivals"),
            combined_count_if((lateness > 0) & col("resent")).alias("late_resent"),
            F.max(when(lateness > 0, lateness)).alias("max_lateness_seconds"),
        )
    )


def _high_water_marks(arrivals: DataFrame) -> DataFrame:
    """Return one row per load with the latest recording time across all earlier loads."""
    by_load = arrivals.groupBy("load_no").agg(F.max(unix_seconds("record_date_time")))
    max_times = sorted(by_load.collect())

    def null_safe_max(acc: int | None, seconds: int | None) -> int | None:
        return max(
            (value for value in (acc, seconds) if value is not None), default=None
        )

    high_water_marks = accumulate(
        [None, *(seconds for _, seconds in max_times)], null_safe_max
    )
    rows = zip((load_no for load_no, _ in max_times), high_water_marks)
    return create_local_df(
        arrivals.sparkSession, rows, "load_no bigint, mark bigint"
    ).select("load_no", timestamp_seconds("mark").alias("high_water"))


def position_jumps(staged: DataFrame) -> DataFrame:
    """Return positions too far from the vehicle's previous position for the elapsed time."""
    coord_cols = ["vehicle_lon", "vehicle_lat"]
    deduplicated = (
        filter_with_vehicle_and_time(staged)
        .filter(isnotnull("vehicle_lon"))
        .groupBy("vehicle_ref", "record_date_time")
        .agg(F.min(struct(*coord_cols)).alias("position"))
        .select("vehicle_ref", "record_date_time", "position.*")
    )
    lagged = with_previous(
        deduplicated, ["vehicle_ref"], ["record_date_time"], coord_cols
    )
    coords = [
        col(name)
        for name in ("previous.vehicle_lon", "previous.vehicle_lat", *coord_cols)
    ]
    max_distance = POSITION_NOISE_METRES + TOP_SPEED_METRES_PER_SECOND * col(
        "elapsed_seconds"
    )
    return (
        lagged.withColumns(
            {
                "elapsed_seconds": seconds_between(
                    "previous.record_date_time", "record_date_time"
                ),
                "distance_metres": distance_metres(*coords),
            }
        )
        .filter(col("distance_metres") > max_distance)
        .drop("previous")
    )


def delay_definition_gap(arrivals: DataFrame) -> DataFrame:
    """Compare expected-minus-scheduled delay with recorded-minus-scheduled delay, per line."""
    recorded_delay = seconds_between("scheduled_arrival_date_time", "record_date_time")
    return (
        filter_with_record_time(arrivals)
        .groupBy("bus_line_name")
        .agg(
            count("*").alias("arrivals"),
            avg("delay_seconds").alias("expected_based_delay"),
            avg(recorded_delay).alias("recorded_based_delay"),
            F.max(F.abs(col("delay_seconds") - recorded_delay)).alias(
                "max_gap_seconds"
            ),
        )
    )
