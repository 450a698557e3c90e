"""Incremental aggregates that store sums instead of means, so updates need only the new load.

Adding to a sum is not idempotent, so each table tracks its merged loads and skips them on reruns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from kerbtime.functions.geo import AXES
from kerbtime.functions.times import month_start
from kerbtime.models.intermediate import (
    STOP_KEY,
    merge_position_sums,
    arrival_delays,
    stop_centroid,
    sum_stop_positions,
)
from kerbtime.models.marts import join_hourly_weather
from kerbtime.models.staging import stage_bus_records
from kerbtime.operators.merges import get_partition_values, sum_by_key
from kerbtime.operators.metrics import combined_average, combined_count, totals
from kerbtime.operators.planning import cached
from kerbtime.session import run_concurrently
from kerbtime.sources.layout import TableLayout, WriteDistribution
from kerbtime.sources.table import Table


def _is_new_load(table: Table, load_no: int) -> bool:
    """Return whether a load has yet to be merged. Raise if a new load arrives out of order."""
    merged_loads = table.marks().get("loads", [])
    if merged_loads and load_no not in merged_loads and load_no < max(merged_loads):
        raise ValueError(
            f"load {load_no} is older than load {max(merged_loads)} in {table.path}"
        )
    return load_no not in merged_loads


def _build_load_markers(table: Table, load_no: int) -> dict[str, list[int]]:
    return {"loads": [*table.marks().get("loads", []), load_no]}


class StopHistory:
    """Type 2 slowly changing dimension (SCD) of bus stops.

    Versions are partitioned by the load that expired them, so a merge rewrites the current
    versions, adds one partition of expired versions and never reads the rest of the history.
    """

    SCHEMA = (
        "bus_stop_id string, bus_line_id string, bus_stop_name string, valid_from_load bigint, "
        "positions bigint, x double, y double, z double, valid_to_load bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        layout = TableLayout(
            "valid_to_load",
            cluster_by=("bus_stop_id",),
            spread=WriteDistribution.AS_THEY_COME,
        )
        self.table = Table(spark, path, layout, self.SCHEMA)

    def merge(self, load_df: DataFrame, load_no: int) -> None:
        """Create a new version of every stop that has at-stop records in the load."""
        if not _is_new_load(self.table, load_no):
            return
        current_load = lit(load_no).cast("bigint")
        updates_df = sum_stop_positions(stage_bus_records(load_df))
        existing_df = self.table.read([None]).drop("valid_to_load")

        def build_version(valid_to: Column) -> Column:
            return struct(
                "valid_from_load", "positions", *AXES, valid_to.alias("valid_to_load")
            )

        is_new = col("valid_from_load") == current_load
        merged_df = (
            existing_df.unionByName(
                updates_df.withColumn("valid_from_load", current_load)
            )
            .groupBy(*STOP_KEY)
            .agg(
                F.max("valid_from_load").alias("valid_from_load"),
                *merge_position_sums(),
                F.max(when(~is_new, build_version(valid_to=current_load))).alias(
                    "earlier"
                ),
            )
        )
        current = build_version(lit(None).cast("bigint"))
        expired = when(is_new, col("earlier"))
        versions_df = merged_df.select(
            *STOP_KEY, inline(array_compact(array(current, expired)))
        )
        self.table.replace_partitions(
            versions_df, [None], _build_load_markers(self.table, load_no)
        )

    def read(self) -> DataFrame:
        """Return all versions with their locations; `valid_to_load` is null for current versions."""
        return self.table.read().select(
            *STOP_KEY, "valid_from_load", "valid_to_load", "positions", *stop_centroid()
        )


class RouteWeatherMeans:
    """Monthly mean delay by route and weather, with a per-load change log."""

    CELL = ("date_month", "bus_line_id", "weather")
    CELLS_SCHEMA = "date_month date, bus_line_id string, weather string, row_count bigint, total bigint"
    LOG_SCHEMA = (
        "load_no bigint, date_month date, bus_line_id string, weather string, "
        "arrivals bigint, average_delay double, previous_average double"
    )

    def __init__(self, spark: SparkSession, path: str):
        monthly_layout = TableLayout(
            "date_month",
            cluster_by=("bus_line_id",),
            spread=WriteDistribution.AS_THEY_COME,
        )
        self.cells = Table(spark, f"{path}/cells", monthly_layout, self.CELLS_SCHEMA)
        self.change_log = Table(spark, f"{path}/change_log", schema=self.LOG_SCHEMA)

    def merge(self, load_df: DataFrame, load_no: int, weather_df: DataFrame) -> None:
        """Join the load's arrivals to the hourly weather and add them to the running totals."""
        if not _is_new_load(self.cells, load_no):
            return
        joined_df = join_hourly_weather(
            arrival_delays(stage_bus_records(load_df)), weather_df
        )
        arrivals_df = joined_df.withColumn(
            "date_month", month_start("record_date_time")
        )
        with cached(totals(arrivals_df, "delay_seconds", *self.CELL)) as updates_df:
            affected_months = get_partition_values(updates_df, "date_month")
            existing_df = self.cells.read(affected_months)
            staged_changes, staged_totals = run_concurrently(
                load_df.sparkSession,
                lambda: self.change_log.write(
                    self._changes(existing_df, updates_df, load_no)
                ),
                lambda: self.cells.write(
                    sum_by_key(existing_df.union(updates_df), self.CELL)
                ),
            )
        # Commit the log first, as it depends on the previous totals. A rerun may find it already committed.
        if _is_new_load(self.change_log, load_no):
            self.change_log.commit(
                staged_changes, marks=_build_load_markers(self.change_log, load_no)
            )
        self.cells.commit(
            staged_totals, affected_months, _build_load_markers(self.cells, load_no)
        )

    def _changes(
        self, existing_df: DataFrame, updates_df: DataFrame, load_no: int
    ) -> DataFrame:
        previous_df = existing_df.withColumn(
            "previous_average", col("total") / col("row_count")
        )
        incoming_df = updates_df.withColumn("load_no", lit(load_no).cast("bigint"))
        return (
            previous_df.unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(*self.CELL)
            .agg(
                F.max("load_no").alias("load_no"),
                combined_count().alias("arrivals"),
                combined_average().alias("average_delay"),
                F.max("previous_average").alias("previous_average"),
            )
            .filter(isnotnull("load_no"))
            .select(
                "load_no", *self.CELL, "arrivals", "average_delay", "previous_average"
            )
        )
