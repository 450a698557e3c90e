"""Job entry points that run each model on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbtime.learning import explain, predict
from kerbtime.models.lineage import Lineage
from kerbtime.sources.scratch import new_scratch_path


def adjusted_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the route, weather, weekday and hour effects on delay that raw averages confound."""
    return explain.adjusted_delay_effects(Lineage(spark, data_dir).unplaced_facts)


def delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress delay in seconds on temperature, humidity, weather and weekday."""
    return explain.delay_regression(Lineage(spark, data_dir).unplaced_facts)


def stop_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stops into five clusters by their late-arrival rates across the day."""
    return explain.stop_profile_clusters(Lineage(spark, data_dir).delays)


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each arrival's late probability in the latest month, training on earlier months."""
    facts = Lineage(spark, data_dir).unplaced_facts
    return predict.late_arrival_backtest(
        facts, new_scratch_path(spark, "late_arrival_model")
    ).predictions


def next_stop_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next-stop delay for each hop in the latest month."""
    return predict.next_stop_delay_backtest(Lineage(spark, data_dir).hops).predictions


def line_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual daily mean delay per line for the last two weeks."""
    return predict.line_delay_backtest(Lineage(spark, data_dir).delays).predictions
