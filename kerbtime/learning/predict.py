"""Delay prediction models, each backtested on a holdout set of the most recent data."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_diff,
    dayofweek,
    expr,
    hour,
    lit,
    try_divide,
)

from kerbtime.functions.times import is_weekend, month_start
from kerbtime.models.intermediate import is_late
from kerbtime.operators.additive import (
    AdditiveModel,
    Layer,
    fit_log_odds,
    fit_medians,
    probability,
)
from kerbtime.reports.punctuality import daily_line_delay
from kerbtime.sources.scratch import checkpoint_measuring, materialize

logger = logging.getLogger(__name__)

FORECAST_DAYS = 14

LATE_ARRIVAL_LAYERS = (
    Layer(("weekend", "hour_of_day"), 5),
    Layer(("weather",), 5),
    Layer(("bus_line_name",), 10),
    Layer(("bus_stop_id",), 2),
)
DELAY_GAIN_LAYERS = (
    Layer(("from_stop_name", "to_stop_name"), 3),
    Layer(("from_stop_id", "to_stop_id"), 8),
)
LINE_DAY_LAYERS = (Layer(("bus_line_name",), 3), Layer(("day_of_week",), 10))

_HOP_COLUMNS = (
    "vehicle_ref",
    "from_arrived_at",
    "from_stop_id",
    "from_delay",
    "to_stop_id",
    "to_delay",
)


@dataclass(frozen=True)
class Backtest:
    """Backtest result: test set predictions, the model's error and a naive baseline's error."""

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def late_arrival_backtest(facts: DataFrame, model_path: str) -> Backtest:
    """Train and save a late-arrival classifier, then evaluate it on the latest month.

    The metric is the Brier score. The baseline always predicts the training set's late rate.
    """
    examples = materialize(
        _with_late_features(facts).select(
            "record_id",
            month_start("record_date_time").alias("date_month"),
            is_late().alias("is_late"),
            *_get_layer_keys(LATE_ARRIVAL_LAYERS),
        )
    )
    train, test = _train_test_split_by_month(examples)
    cells, metrics = checkpoint_measuring(
        train.groupBy(*_get_layer_keys(LATE_ARRIVAL_LAYERS)).agg(
            count_if("is_late").alias("late"), count("*").alias("facts")
        ),
        share=try_divide(F.sum("late"), F.sum("facts")),
    )
    late_rate = 0.5 if metrics["share"] is None else metrics["share"]
    fit_log_odds(cells, "late", "facts", late_rate, LATE_ARRIVAL_LAYERS).save(
        model_path
    )

    scored = AdditiveModel.load(facts.sparkSession, model_path).score(test)
    predictions = scored.select(
        "record_id",
        "bus_stop_id",
        "is_late",
        probability(col("score")).alias("late_probability"),
    )
    label = col("is_late").cast("double")
    return _evaluate(
        "late arrivals, Brier score",
        predictions,
        error=avg((col("late_probability") - label) ** 2),
        baseline_error=avg((late_rate - label) ** 2),
    )


def with_late_probability(facts: DataFrame, model_path: str) -> DataFrame:
    """Add a `late_probability` column to batch or streaming facts using a saved model."""
    scored = AdditiveModel.load(facts.sparkSession, model_path).score(
        _with_late_features(facts)
    )
    return scored.select(
        *facts.columns, probability(col("score")).alias("late_probability")
    )


def next_stop_delay_backtest(hops: DataFrame) -> Backtest:
    """Predict next-stop delay as the current delay plus the segment's typical delay gain.

    The metric is median absolute error on the latest month. The baseline assumes no delay gain.
    """
    month = month_start("from_arrived_at").alias("date_month")
    examples = materialize(
        hops.select(
            *_HOP_COLUMNS, "from_stop_name", "to_stop_name", "delay_gain", month
        )
    )
    train, test = _train_test_split_by_month(examples)
    scored = fit_medians(train, "delay_gain", DELAY_GAIN_LAYERS).score(test)
    return _evaluate(
        "next-stop delay, median absolute error",
        scored.selectExpr(*_HOP_COLUMNS, "from_delay + score AS predicted_delay"),
        error=expr("percentile_approx(abs(to_delay - predicted_delay), 0.5)"),
        baseline_error=expr("percentile_approx(abs(to_delay - from_delay), 0.5)"),
    )


def line_delay_backtest(
    delays: DataFrame, horizon_days: int = FORECAST_DAYS
) -> Backtest:
    """Forecast each line's daily mean delay for the last `horizon_days` by line and weekday.

    The metric is mean absolute error. The baseline predicts the mean of all earlier line-days.
    """
    history, metrics = checkpoint_measuring(
        daily_line_delay(delays).withColumn("day_of_week", dayofweek("record_date")),
        last=F.max("record_date"),
    )
    is_test = date_diff(lit(metrics["last"]).cast("date"), "record_date") < horizon_days
    train = history.filter(~is_test)
    train_mean = train.agg(avg("average_delay")).first()[0]
    scored = fit_medians(train, "average_delay", LINE_DAY_LAYERS).score(
        history.filter(is_test)
    )
    return _evaluate(
        "daily line delay, mean absolute error",
        scored.selectExpr(
            "bus_line_name", "record_date", "average_delay", "score AS forecast_delay"
        ),
        error=avg(F.abs(col("average_delay") - col("forecast_delay"))),
        baseline_error=avg(F.abs(col("average_delay") - lit(train_mean))),
    )


def _with_late_features(facts: DataFrame) -> DataFrame:
    return facts.withColumns(
        {
            "weekend": is_weekend("record_date_time"),
            "hour_of_day": hour("record_date_time"),
        }
    )


def _get_layer_keys(layers: tuple[Layer, ...]) -> list[str]:
    return [key for layer in layers for key in layer.keys]


def _train_test_split_by_month(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    max_month = lit(df.agg(F.max("date_month")).first()[0])
    return df.filter(col("date_month") < max_month), df.filter(
        col("date_month") == max_month
    )


def _evaluate(
    description: str, predictions: DataFrame, error: Column, baseline_error: Column
) -> Backtest:
    result, metrics = checkpoint_measuring(
        predictions, error=error, baseline_error=baseline_error
    )
    logger.info(
        "%s: %s (baseline %s)", description, metrics["error"], metrics["baseline_error"]
    )
    return Backtest(result, **metrics)
