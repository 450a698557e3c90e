"""End-to-end ingestion, build and maintenance jobs that run from a directory of source tables.

Each run uses a new directory in the shared scratch space and returns the data it wrote there.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    isnull,
    lit,
)

from kerbtime.functions.times import month_start, parse_time
from kerbtime.models.cleaning import ClockRules
from kerbtime.models.intermediate import arrival_delays
from kerbtime.models.layouts import DELAYS_LAYOUT, UNCLUSTERED_DELAYS_LAYOUT
from kerbtime.models.lineage import Lineage
from kerbtime.models.staging import stage_bus_records, unpivot_cities
from kerbtime.plans import incremental, ingest
from kerbtime.plans.incremental import (
    get_load_numbers,
    get_records_as_of_load,
    filter_by_load,
)
from kerbtime.plans.maintenance import compact, deduplicate_records
from kerbtime.plans.quarantine import quarantine_lines
from kerbtime.plans.running_totals import RouteWeatherMeans, StopHistory
from kerbtime.plans.warehouse import MODELS, BuildOptions, Warehouse
from kerbtime.schemas import BUS_FIELDS, WEATHER_TIME_COLUMN, WEATHER_VARIABLES
from kerbtime.session import map_concurrently, run_concurrently
from kerbtime.sources.archives import write_landing_archives
from kerbtime.sources.dataset import Dataset
from kerbtime.sources.landing import list_landed_files, write_landing_files
from kerbtime.sources.literals import create_local_df
from kerbtime.sources.scratch import checkpoint, new_scratch_path
from kerbtime.sources.table import Table


def ingest_bus_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load all bus files and return the records table."""
    landing_dir = _write_landing_files(Dataset(spark, data_dir).bus_csv_lines())
    records_table = _create_warehouse(spark).table("bus_records")
    ingest.load_bus_files(
        list_landed_files(spark, landing_dir), records_table, ClockRules(strict=strict)
    )
    return records_table.read().select(*BUS_FIELDS)


def ingest_bus_archives(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the zipped bus files, rejecting corrupt archives, and return the records table."""
    landing_dir = new_scratch_path(spark, "landing")
    write_landing_archives(Dataset(spark, data_dir).bus_archives(), landing_dir)
    records_table = _create_warehouse(spark).table("bus_records")
    ingest.load_bus_files(
        list_landed_files(spark, landing_dir), records_table, strict=strict
    )
    return records_table.read().select("file_name", *BUS_FIELDS)


def ingest_bus_months(
    spark: SparkSession,
    data_dir: str,
    calls: tuple[tuple[int, ...], ...] = ((6,), (6, 12)),
) -> DataFrame:
    """Return metrics for successive monthly loads. A month requested in two calls loads twice."""
    landing_dir = _write_landing_files(Dataset(spark, data_dir).bus_csv_lines())
    records_table = _create_warehouse(spark).table("bus_records")
    rows = []
    for call_no, months in enumerate(calls, start=1):
        reports = ingest.load_bus_months(landing_dir, months, records_table)
        table_row_count = records_table.read().count()
        rows += [
            (call_no, month, report.files, report.rows_loaded, table_row_count)
            for month, report in reports.items()
        ]
    schema = "call_no int, file_month int, file_count bigint, rows_loaded bigint, table_rows bigint"
    return create_local_df(spark, rows, schema)


def ingest_bus_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt, resume and rerun a load, then return the row count and time range per file."""
    lines_df = Dataset(spark, data_dir).bus_csv_lines()
    files = list_landed_files(spark, _write_landing_files(lines_df))
    records_table = _create_warehouse(spark).table("bus_records")

    # Simulate a crash: load half of the files, then write the next one without committing it.
    midpoint = len(files) // 2
    ingest.load_new_bus_files(files[:midpoint], records_table)
    records_table.write(ingest.BusFileScan(spark, files[midpoint : midpoint + 1]).rows)
    ingest.load_new_bus_files(files, records_table)
    ingest.load_new_bus_files(files, records_table)

    recorded_at = parse_time("recorded_at_time")
    file_stats_df = (
        records_table.read()
        .groupBy("file_name")
        .agg(
            count("*").alias("rows_loaded"),
            F.min(recorded_at).alias("first_recorded"),
            F.max(recorded_at).alias("last_recorded"),
        )
    )
    all_files_df = lines_df.select("file_name").distinct()
    return all_files_df.join(file_stats_df, "file_name", "left").fillna(
        0, ["rows_loaded"]
    )


def ingest_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather files and return the three wide tables unpivoted to one row per reading."""
    warehouse = _create_warehouse(spark)
    ingest.load_weather(
        spark,
        _write_landing_files(Dataset(spark, data_dir).weather_csv_lines()),
        warehouse.table,
    )

    def unpivot_variable(variable: str, reading_type: str) -> DataFrame:
        reading_by_type = {
            "double": lit(None),
            "string": lit(None),
            reading_type: col("reading"),
        }
        return unpivot_cities(warehouse.table(variable).read(), reading_type).select(
            lit(variable).alias("weather_variable"),
            col(WEATHER_TIME_COLUMN).alias("datetime_text"),
            "city",
            reading_by_type["double"].cast("double").alias("number_value"),
            reading_by_type["string"].cast("string").alias("text_value"),
        )

    return reduce(
        DataFrame.union, (unpivot_variable(*item) for item in WEATHER_VARIABLES.items())
    )


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bus CSV lines that are dropped or have invalid times; return them with reasons."""
    warehouse = _create_warehouse(spark)
    quarantine_table = warehouse.table("quarantined_lines")
    lines_df = Dataset(spark, data_dir).bus_csv_lines()
    quarantine_lines(lines_df, quarantine_table, warehouse.table("quarantine_counts"))
    return quarantine_table.read()


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return each model's row count, time range and total delay."""
    return (
        _create_warehouse(spark)
        .build(Dataset(spark, data_dir).build_sources())
        .summary()
    )


def build_warehouse_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a test build limited to 100 rows per staging model and return the staged rows."""
    sources = Dataset(spark, data_dir).build_sources()
    build = _create_warehouse(spark).build(sources, BuildOptions(test_run=True))
    staging_dfs = (
        build.models[model.name].select(
            lit(model.name).alias("model_name"), "record_id", "record_date_time"
        )
        for model in MODELS
        if model.layer == "staging"
    )
    return reduce(DataFrame.union, staging_dfs)


def files_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the CSV files alone and return its weather mart."""
    landing_dirs = _write_all_landing_files(Dataset(spark, data_dir))
    return _create_warehouse(spark).refresh(*landing_dirs).models["mart_line_weather"]


def monthly_refresh_run(
    spark: SparkSession, data_dir: str, month: int = 11
) -> DataFrame:
    """Build a warehouse, refresh it with a new month and return its weekday mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_warehouse(spark)
    _, landing_dirs = run_concurrently(
        spark,
        lambda: warehouse.adopt(dataset.build_sources()),
        lambda: _write_all_landing_files(dataset),
    )
    warehouse.build()
    return warehouse.refresh(*landing_dirs, months=[month]).models[
        "mart_line_stop_weekday"
    ]


def publish_production_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two builds and summarize each by month and route using a plain Parquet reader."""
    sources = Dataset(spark, data_dir).build_sources()
    warehouse = _create_warehouse(spark)
    records_df = sources["bus_records"]
    prior_loads_df = records_df.filter(
        col("load_no") < lit(records_df.agg(F.max("load_no")).first()[0])
    )
    warehouse.build({**sources, "bus_records": prior_loads_df})
    first_summary_df = checkpoint(_summarize_publication(spark, warehouse.publish(), 1))
    warehouse.build(sources)
    warehouse.publish()
    return first_summary_df.union(_summarize_publication(spark, warehouse.publish(), 2))


def delays_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append from the high-water mark once per load and return the delays table."""
    records_df = Dataset(spark, data_dir).bus_records()
    delays_table = _create_delays_table(spark, incremental.APPENDED_DELAYS_SCHEMA)
    for load_no in get_load_numbers(records_df):
        incremental.append_new_delays(
            delays_table, get_records_as_of_load(records_df, load_no), load_no
        )
    return delays_table.read().drop("date_month")


def delays_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each load's month partitions, replay the last load and return the delays table."""
    records_df = Dataset(spark, data_dir).bus_records()
    delays_table = _create_delays_table(spark, incremental.MONTHLY_DELAYS_SCHEMA)
    load_numbers = get_load_numbers(records_df)
    for load_no in load_numbers + load_numbers[-1:]:
        incremental.overwrite_affected_months(
            delays_table, filter_by_load(records_df, load_no), load_no
        )
    return delays_table.read().drop("load_no")


def delays_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load, replay the first load and return the keyed delays table."""
    records_df = Dataset(spark, data_dir).bus_records()
    path = new_scratch_path(spark, "keyed_delays")
    delays_table = Table(
        spark, path, incremental.KEYED_DELAYS_LAYOUT, incremental.KEYED_DELAYS_SCHEMA
    )
    load_numbers = get_load_numbers(records_df)
    for load_no in load_numbers + load_numbers[:1]:
        incremental.upsert_delays(delays_table, filter_by_load(records_df, load_no))
    return delays_table.layout.without_derived(delays_table.read())


def backfill_missing_month(
    spark: SparkSession, data_dir: str, month: int = 6
) -> DataFrame:
    """Return arrivals by month and route before and after backfilling a missing month twice."""
    models = Lineage(spark, data_dir)
    delays_table = _create_delays_table(spark)
    _, landing_dir = run_concurrently(
        spark,
        lambda: delays_table.append(models.delays),
        lambda: _write_landing_files(models.sources.bus_csv_lines()),
    )
    before_df = delays_table.read()
    for _ in range(2):
        incremental.backfill_delays(
            delays_table, ingest.month_files(spark, landing_dir, month)
        )

    after_df = delays_table.read().withColumn("delay_after", col("delay_seconds"))
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy("date_month", "bus_line_id")
        .agg(
            count_if(isnull("delay_after")).alias("arrivals_before"),
            count("delay_after").alias("arrivals_after"),
            avg("delay_after").alias("average_delay"),
        )
    )


def stop_locations_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the loads in order and return the full version history of every stop."""
    records_df = Dataset(spark, data_dir).bus_records()
    history = StopHistory(spark, new_scratch_path(spark, "stop_history"))
    for load_no in get_load_numbers(records_df):
        history.merge(filter_by_load(records_df, load_no), load_no)
    return history.read()


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load into the monthly means by route and weather and return the change log."""
    models = Lineage(spark, data_dir)
    records_df = models.sources.bus_records()
    means = RouteWeatherMeans(spark, new_scratch_path(spark, "route_weather_means"))
    for load_no in get_load_numbers(records_df):
        means.merge(filter_by_load(records_df, load_no), load_no, models.weather_lookup)
    return means.change_log.read()


def dedupe_loaded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bus records into a new table and return it."""
    deduplicated_table = _create_warehouse(spark).table("distinct_bus_records")
    deduplicate_records(Dataset(spark, data_dir).bus_records(), deduplicated_table)
    return deduplicated_table.read()


def compact_delays_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact after many appends; return totals by month and route, and each month's file count."""
    records_df = Dataset(spark, data_dir).bus_records()
    delays_table = _create_delays_table(spark, incremental.MONTHLY_DELAYS_SCHEMA)
    unclustered_table = Table(spark, delays_table.path, UNCLUSTERED_DELAYS_LAYOUT)
    for load_no in get_load_numbers(records_df):
        unclustered_table.append(
            arrival_delays(stage_bus_records(filter_by_load(records_df, load_no)))
        )
    compact(delays_table)

    compacted_df = delays_table.read()
    file_counts_df = (
        compacted_df.select(
            col("date_month").alias("file_month"), input_file_name().alias("file")
        )
        .groupBy("file_month")
        .agg(count_distinct("file").alias("month_files"))
    )
    return (
        compacted_df.groupBy("date_month", "bus_line_id")
        .agg(count("*").alias("arrivals"), F.sum("delay_seconds").alias("delay_sum"))
        .join(file_counts_df, col("date_month").eqNullSafe(col("file_month")))
        .drop("file_month")
    )


def _summarize_publication(
    spark: SparkSession, paths: dict[str, str], publication_no: int
) -> DataFrame:
    def summarize_table(table_name: str) -> DataFrame:
        month = col("date_month").cast("date")
        delay_col = "average_delay"
        if table_name == "delay_facts":
            month = month_start("record_date_time")
            delay_col = "delay_seconds"
        labels = lit(publication_no).alias("publication_no"), lit(table_name).alias(
            "table_name"
        )
        return (
            spark.read.parquet(paths[table_name])
            .groupBy(month.alias("date_month"), "bus_line_id")
            .agg(count("*").alias("row_count"), avg(delay_col).alias("mean_delay"))
            .select(*labels, "*")
        )

    return reduce(DataFrame.union, map(summarize_table, paths))


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _create_delays_table(spark: SparkSession, schema: str | None = None) -> Table:
    return Table(
        spark, new_scratch_path(spark, "arrival_delays"), DELAYS_LAYOUT, schema
    )


def _write_landing_files(lines: DataFrame) -> str:
    landing_dir = new_scratch_path(lines.sparkSession, "landing")
    write_landing_files(lines, landing_dir)
    return landing_dir


def _write_all_landing_files(dataset: Dataset) -> list[str]:
    csv_line_dfs = [dataset.bus_csv_lines(), dataset.weather_csv_lines()]
    return map_concurrently(dataset.spark, _write_landing_files, csv_line_dfs)
