"""Job entry points that run each model against a data directory.

A materialized model is read from the directory if it is a built warehouse. Otherwise the model is
computed, written to the shared scratch space using its table layout, and read back.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession

from kerbtime.models import cleaning, staging
from kerbtime.models.layouts import MODEL_LAYOUTS
from kerbtime.models.lineage import Lineage
from kerbtime.sources.dataset import Dataset
from kerbtime.sources.scratch import new_scratch_path
from kerbtime.sources.table import Table


def clean_feed_rows(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    counts: Observation | str = "cleaning",
) -> DataFrame:
    """Convert feed messages to the records schema, counting dropped and unparseable data."""
    feed = Dataset(spark, data_dir).bus_feed().drop("received_at")
    return cleaning.clean_bus_rows(feed, cleaning.ClockRules(strict=strict), counts)


def repair_scheduled_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each message's scheduled time of day to a timestamp at 12- and 7-hour tolerances."""
    resolved = cleaning.with_scheduled_times(Dataset(spark, data_dir).bus_feed())
    return resolved.select("feed_id", "recorded_at", "scheduled_at", "scheduled_at_7h")


def stage_bus_records(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    counts: Observation | str = "staging",
) -> DataFrame:
    """The staging view of bus records, counting unreadable times and impossible positions."""
    records = Dataset(spark, data_dir).bus_records()
    staged = staging.stage_bus_records(records, strict=strict, observation=counts)
    return _view("stage_bus_records", staged)


def stage_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the temperature staging view: one row per hour and city, in Celsius."""
    return _build_weather_view(spark, data_dir, "temperature")


def stage_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the humidity staging view: one row per hour and city."""
    return _build_weather_view(spark, data_dir, "humidity")


def stage_weather_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the weather description staging view: one row per hour and city."""
    return _build_weather_view(spark, data_dir, "weather_description")


def stop_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized stop dimension."""
    return _materialize_model(
        spark, data_dir, "stop_locations", lambda models: models.stops
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized delays for reports made at a stop."""
    return _materialize_model(
        spark, data_dir, "arrival_delays", lambda models: models.delays
    )


def city_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized hourly weather for the bus network's city."""
    return _materialize_model(
        spark, data_dir, "city_weather_hourly", lambda models: models.weather
    )


def delay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized production fact table: delays joined to stops and hourly weather."""
    return _materialize_model(
        spark, data_dir, "delay_facts", lambda models: models.facts
    )


def mart_line_stop_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized mart of monthly mean delay per route, stop and weekday."""
    return _materialize_model(
        spark, data_dir, "mart_line_stop_weekday", lambda models: models.weekday_mart
    )


def mart_line_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized mart of monthly mean delay per route and weather condition."""
    return _materialize_model(
        spark, data_dir, "mart_line_weather", lambda models: models.weather_mart
    )


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each vehicle's reports at a stop into one row per visit."""
    return Lineage(spark, data_dir).visits


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's reports into trips at route changes and gaps of over an hour."""
    return Lineage(spark, data_dir).trips


def _view(name: str, rows: DataFrame) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def _build_weather_view(spark: SparkSession, data_dir: str, variable: str) -> DataFrame:
    wide_df = Dataset(spark, data_dir).table(variable)
    return _view(f"stage_{variable}", staging.stage_weather(wide_df, variable))


def _materialize_model(
    spark: SparkSession, data_dir: str, name: str, model: Callable[[Lineage], DataFrame]
) -> DataFrame:
    models = Lineage(spark, data_dir)
    layout = MODEL_LAYOUTS[name]
    table = models.sources.stored(name)
    if not table.exists():
        table = Table(spark, new_scratch_path(spark, name), layout)
        table.replace(model(models))
    return layout.without_derived(table.read())
