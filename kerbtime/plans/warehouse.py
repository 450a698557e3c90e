"""Warehouse directory of source tables and models, and the orchestration that builds the models.

bus_records -> stage_bus_records -> stop_locations ------+              mart_line_stop_weekday
                                 -> arrival_delays ------+-> delay_facts <
wide weather (3) -> stage_* (3)  -> city_weather_hourly -+              mart_line_weather
"""

import logging
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from kerbtime.models import intermediate, marts, staging
from kerbtime.models.intermediate import DEFAULT_CITY
from kerbtime.models.layouts import MODEL_LAYOUTS
from kerbtime.operators.planning import broadcast_if_small
from kerbtime.plans import ingest
from kerbtime.plans.incremental import append_new_delays, rebuild_months
from kerbtime.plans.ingest import LoadReport
from kerbtime.schemas import WEATHER_VARIABLES
from kerbtime.session import configure_session, map_concurrently, run_concurrently
from kerbtime.sources.archives import ARCHIVE_SUFFIX
from kerbtime.sources.landing import LandedFile, list_landed_files
from kerbtime.sources.layout import TableLayout
from kerbtime.sources.literals import create_local_df
from kerbtime.sources.publishing import publish_table
from kerbtime.sources.scratch import checkpoint
from kerbtime.sources.table import Table

logger = logging.getLogger(__name__)

# Row limit for each staging model in a test run.
TEST_RUN_ROWS = 100

PUBLISHED_MODELS = ("delay_facts", "mart_line_stop_weekday", "mart_line_weather")
SOURCE_TABLES = ("bus_records", *WEATHER_VARIABLES)
WEATHER_STAGES = {f"stage_{variable}": variable for variable in WEATHER_VARIABLES}


@dataclass(frozen=True)
class Model:
    """A model's name, layer and upstream dependencies."""

    name: str
    layer: str
    reads: tuple[str, ...] = ()


# Models in dependency order. Models within a step are independent and run concurrently.
BUILD_STEPS = (
    tuple(Model(name, "staging") for name in ("stage_bus_records", *WEATHER_STAGES)),
    (
        Model("stop_locations", "intermediate", ("stage_bus_records",)),
        Model("arrival_delays", "intermediate", ("stage_bus_records",)),
        Model("city_weather_hourly", "intermediate", tuple(WEATHER_STAGES)),
    ),
    (
        Model(
            "delay_facts",
            "marts",
            ("arrival_delays", "city_weather_hourly", "stop_locations"),
        ),
    ),
    (
        Model("mart_line_stop_weekday", "marts", ("delay_facts", "stop_locations")),
        Model("mart_line_weather", "marts", ("delay_facts",)),
    ),
)
MODELS = tuple(model for step in BUILD_STEPS for model in step)


@dataclass(frozen=True)
class BuildOptions:
    """Options for a warehouse build.

    city: the city column in the weather tables to join to the facts.
    test_run: limit each staging model to 100 rows for a cheap end-to-end smoke test. Tables are
        written to the `trial` subdirectory and views are named `trial_*`, isolated from reports.
    full_refresh: also overwrite the delays table, picking up late-arriving and backfilled records.
    """

    city: str = DEFAULT_CITY
    test_run: bool = False
    full_refresh: bool = False


class BuildFailed(RuntimeError):
    """Raised when any model fails. `statuses` maps each model to built, failed or skipped."""

    def __init__(self, statuses: Mapping[str, str]):
        unbuilt = {
            name: status for name, status in statuses.items() if status != "built"
        }
        super().__init__(f"the warehouse build failed: {unbuilt}")
        self.statuses = dict(statuses)


class Warehouse:
    """A collection of tables stored under one root directory."""

    def __init__(self, spark: SparkSession, folder: str):
        configure_session(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> Table:
        """Return a source table or materialized model by name."""
        schema = ingest.LOADED_SCHEMA if name == "bus_records" else None
        layout = MODEL_LAYOUTS.get(name, TableLayout())
        return Table(self.spark, f"{self.folder}/{name}", layout, schema)

    def create_views(self) -> None:
        """Register existing tables and their staging models as temp views of the same name."""
        tables = {name: self.table(name) for name in (*SOURCE_TABLES, *MODEL_LAYOUTS)}
        views = {name: table.read() for name, table in tables.items() if table.exists()}
        for source_name in views.keys() & SOURCE_TABLES:
            views[f"stage_{source_name}"] = _stage_source(
                source_name, views[source_name]
            )
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def adopt(self, sources: Mapping[str, DataFrame]) -> None:
        """Overwrite the warehouse's source tables with copies of externally loaded tables."""

        def copy_source(name: str) -> None:
            df, watermarks = sources[name], {}
            if "load_no" in df.columns:
                watermarks["load_no"] = df.agg(F.max("load_no")).first()[0] or 0
            self.table(name).replace(df, watermarks)

        map_concurrently(self.spark, copy_source, sources)

    def refresh(
        self,
        bus_landing_dir: str,
        weather_landing_dir: str,
        months: Iterable[int] | None = None,
        prefix: str = ingest.BUS_FILE_PREFIX,
        options: BuildOptions = BuildOptions(),
    ) -> "Build":
        """Ingest the bus and weather CSV files, then build all models.

        Loads the bus files matching `prefix` and `months`, or all new files if `months` is None.
        """
        bus_table = self.table("bus_records")

        def load_bus_records() -> dict[str, LoadReport]:
            if months is None:
                files = list_landed_files(self.spark, bus_landing_dir)
                return {"bus_records": ingest.load_new_bus_files(files, bus_table)}
            reports = ingest.load_bus_months(bus_landing_dir, months, bus_table, prefix)
            return {"bus_records": sum(reports.values(), LoadReport())}

        def load_weather() -> dict[str, LoadReport]:
            return ingest.load_weather(self.spark, weather_landing_dir, self.table)

        bus_reports, weather_reports = run_concurrently(
            self.spark, load_bus_records, load_weather
        )
        build = self.build(options=options)
        build.loads = bus_reports | weather_reports
        return build

    def backfill(self, files: Sequence[LandedFile]) -> LoadReport:
        """Backfill bus files too old for an incremental build, whether or not already loaded.

        Delays for the affected months are recomputed from the stored records, so the operation is
        idempotent and safe to retry. The next build propagates them to the facts and marts.
        """
        bus_table = self.table("bus_records")
        report = ingest.load_new_bus_files(files, bus_table)
        bus_df = bus_table.read()
        if "file_name" in bus_df.columns:
            stems = {file.name.removesuffix(ARCHIVE_SUFFIX) for file in files}
            names = [stem + suffix for stem in stems for suffix in ("", ARCHIVE_SUFFIX)]
            rebuild_months(
                self.table("arrival_delays"), bus_df, col("file_name").isin(names)
            )
        return report

    def publish(self, folder: str | None = None) -> dict[str, str]:
        """Publish the current facts and marts as plain Parquet and return their paths.

        Output goes to `folder`, which defaults to the warehouse's `published` subdirectory.
        """
        folder = folder or f"{self.folder}/published"
        paths = map_concurrently(
            self.spark,
            lambda name: publish_table(self.table(name), folder, name),
            PUBLISHED_MODELS,
        )
        return dict(zip(PUBLISHED_MODELS, paths))

    def build(
        self,
        sources: Mapping[str, DataFrame] | None = None,
        options: BuildOptions = BuildOptions(),
    ) -> "Build":
        """Build all ten models from the four `sources`, defaulting to the warehouse's own tables.

        The delays table is appended to incrementally and the other materialized models are
        overwritten. Each model is also registered as a temp view of the same name. If a model
        fails, its downstream models are skipped and the rest are built before BuildFailed is
        raised.
        """
        if sources is None:
            sources = {name: self.table(name).read() for name in SOURCE_TABLES}
        target = (
            Warehouse(self.spark, f"{self.folder}/trial") if options.test_run else self
        )
        build = Build(target, sources, options)
        for step in BUILD_STEPS:
            map_concurrently(self.spark, build.attempt, step)
        if build.errors:
            raise BuildFailed(build.statuses) from build.errors[0]
        return build


class Build:
    """A single warehouse build, tracking the built `models` and `statuses` of all attempted ones.

    After a refresh, `loads` holds the load report for each source table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Mapping[str, DataFrame],
        options: BuildOptions,
    ):
        self._warehouse = warehouse
        self._sources = sources
        self._options = options
        self.loads: dict[str, LoadReport] = {}
        self.models: dict[str, DataFrame] = {}
        self.statuses: dict[str, str] = {}
        self.errors: list[Exception] = []

    def attempt(self, model: Model) -> None:
        """Build a model if all its dependencies succeeded, and record its status."""
        start_time = time.monotonic()
        status = "skipped"
        if all(name in self.models for name in model.reads):
            try:
                build_model = self._view if model.layer == "staging" else self._store
                df = build_model(model.name)
                prefix = "trial_" if self._options.test_run else ""
                df.createOrReplaceTempView(prefix + model.name)
                self.models[model.name] = df
                status = "built"
            except Exception as error:
                logger.exception("%s failed", model.name)
                self.errors.append(error)
                status = "failed"
        self.statuses[model.name] = status
        logger.info(
            "%s: %s after %.1f s", model.name, status, time.monotonic() - start_time
        )

    def summary(self) -> DataFrame:
        """Return the row count, time range and total delay of each model."""
        stats_dfs = (
            _compute_model_stats(model, self.models[model.name]) for model in MODELS
        )
        return reduce(DataFrame.union, stats_dfs)

    def _view(self, name: str) -> DataFrame:
        source_name = name.removeprefix("stage_")
        df = self._sources[source_name]
        if not self._options.test_run:
            return _stage_source(source_name, df)
        # take() scans only the first files, whereas limit() would launch a task for every file.
        sample_df = create_local_df(df.sparkSession, df.take(TEST_RUN_ROWS), df.schema)
        # limit() is non-deterministic, so checkpoint to give all downstream models the same rows.
        return checkpoint(_stage_source(source_name, sample_df).limit(TEST_RUN_ROWS))

    def _store(self, name: str) -> DataFrame:
        table = self._warehouse.table(name)
        overwrite = self._options.full_refresh or self._options.test_run
        if name == "arrival_delays" and table.exists() and not overwrite:
            append_new_delays(table, self._sources["bus_records"])
        else:
            table.replace(self._rebuilt(name))
        return table.read()

    def _rebuilt(self, name: str) -> DataFrame:
        models = self.models
        match name:
            case "stop_locations":
                return intermediate.stop_locations(models["stage_bus_records"])
            case "arrival_delays":
                return intermediate.arrival_delays(models["stage_bus_records"])
            case "city_weather_hourly":
                return intermediate.city_weather_hourly(
                    self._staged_weather(), self._options.city
                )
            case "delay_facts":
                dimensions = [models["city_weather_hourly"], models["stop_locations"]]
                lookups = map_concurrently(
                    self._warehouse.spark, broadcast_if_small, dimensions
                )
                return marts.delay_facts(models["arrival_delays"], *lookups)
            case "mart_line_stop_weekday":
                return marts.mart_line_stop_weekday(
                    models["delay_facts"], models["stop_locations"]
                )
            case "mart_line_weather":
                return marts.mart_line_weather(models["delay_facts"])
        raise ValueError(f"unknown model {name!r}")

    def _staged_weather(self) -> dict[str, DataFrame]:
        if self._options.test_run:
            return {
                variable: self.models[stage]
                for stage, variable in WEATHER_STAGES.items()
            }
        # Stage only this city: filtering the full views would still scan every city's column.
        return {
            variable: staging.stage_weather(
                self._sources[variable], variable, [self._options.city]
            )
            for variable in WEATHER_VARIABLES
        }


def _stage_source(source_name: str, df: DataFrame) -> DataFrame:
    if source_name in WEATHER_VARIABLES:
        return staging.stage_weather(df, source_name)
    return staging.stage_bus_records(df)


def _compute_model_stats(model: Model, df: DataFrame) -> DataFrame:
    def first_existing_column(*names: str) -> Column:
        return next((col(name) for name in names if name in df.columns), lit(None))

    event_time = first_existing_column("record_date_time", "date_month").cast(
        "timestamp"
    )
    return df.agg(
        lit(model.name).alias("model_name"),
        lit(model.layer).alias("layer"),
        count("*").alias("row_count"),
        F.min(event_time).alias("first_time"),
        F.max(event_time).alias("last_time"),
        F.sum(first_existing_column("delay_seconds").cast("bigint")).alias("delay_sum"),
    )
