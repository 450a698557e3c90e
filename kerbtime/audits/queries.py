"""Entry points for running each audit on a warehouse or a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbtime.audits import clocks, facts, keys, records, weather
from kerbtime.models.lineage import Lineage
from kerbtime.sources.dataset import Dataset


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct and invalid values per source column; fail on a schema mismatch."""
    return records.source_column_profile(Dataset(spark, data_dir).table("bus_records"))


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surrogate keys that map to more than one natural key."""
    return keys.find_key_collisions(Dataset(spark, data_dir).bus_records())


def facts_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals dropped or duplicated in the production fact table, per day."""
    models = Lineage(spark, data_dir)
    return facts.facts_reconciliation(models.delays, models.weather, models.stops)


def mart_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean of the weekday mart's cells with the true mean, per month and line."""
    models = Lineage(spark, data_dir)
    return facts.mart_bias(models.weekday_mart, models.unplaced_facts)


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving records missed by the incremental delays model, per load."""
    return records.late_record_audit(Lineage(spark, data_dir).arrivals)


def clock_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise date inference for the feed's scheduled times by recording hour."""
    return clocks.clock_repair_audit(Dataset(spark, data_dir).bus_feed())


def feed_latency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed latency, which indicates how long a daily window must accept late data."""
    return clocks.feed_latency(Dataset(spark, data_dir).bus_feed())


def weather_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and conflicting readings in each city's weather series."""
    return weather.weather_coverage(Dataset(spark, data_dir).wide_weather())


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported positions that imply an impossible bus speed."""
    return records.position_jumps(Lineage(spark, data_dir).staged)


def delay_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected-time and recorded-time definitions of delay, per line."""
    return records.delay_definition_gap(Lineage(spark, data_dir).arrivals)
