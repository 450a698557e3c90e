"""Tests comparing fitted models with NumPy reference results and with baselines on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kerbtime.learning import predict, queries, sql
from kerbtime.models import sql as models_sql
from kerbtime.models.lineage import Lineage
from tests.comparison import assert_matches_sql, run_sql
from tests.samples import collect_sorted_rows


@pytest.fixture(scope="module")
def facts(odd_dir):
    statement = f"SELECT *, hour(record_date_time) AS hour_of_day FROM ({models_sql.DELAY_FACTS})"
    return run_sql(statement, odd_dir).to_pandas()


def test_adjusted_effects_have_zero_mean_residual_per_group(spark, odd_dir, facts):
    rows = queries.adjusted_delay_effects(spark, odd_dir).collect()

    def get_group_mask(row):
        values = facts[row.factor_name].map(
            lambda value: None if value is None else str(value)
        )
        return values.isna() if row.factor_value is None else values == row.factor_value

    effects = pd.DataFrame(0.0, facts.index, sorted({row.factor_name for row in rows}))
    for row in rows:
        effects.loc[get_group_mask(row), row.factor_name] = row.effect_seconds
    residuals = facts.delay_seconds - facts.delay_seconds.mean() - effects.sum(axis=1)

    assert sum(row.facts for row in rows) == 4 * len(facts)
    assert effects.mean().abs().max() < 1e-3
    for row in rows:
        assert row.facts == get_group_mask(row).sum()
        assert row.average_delay == pytest.approx(
            facts.delay_seconds[get_group_mask(row)].mean()
        )
        assert abs(residuals[get_group_mask(row)].mean()) < 1e-3


def test_regression_matches_closed_form_ridge_solution(spark, odd_dir, facts):
    valid_facts = facts[
        facts.weather.notna() & np.isfinite(facts.temperature + facts.humidity)
    ]
    conditions = set(valid_facts.weather) - {"sky is clear"}
    features = pd.DataFrame(
        {
            "temperature": valid_facts.temperature,
            "humidity": valid_facts.humidity,
            "intercept": 1.0,
            **{
                f"day_of_week={day}": valid_facts.day_of_week == day
                for day in range(2, 8)
            },
            **{f"weather={name}": valid_facts.weather == name for name in conditions},
        }
    ).astype(float)
    penalty = np.diag(features.columns != "intercept")
    coefficients = np.linalg.solve(
        features.T @ features + penalty, features.T @ valid_facts.delay_seconds
    )

    assert collect_sorted_rows(queries.delay_regression(spark, odd_dir)) == [
        (name, pytest.approx(value, rel=1e-7, abs=1e-7), (features[name] != 0).sum())
        for name, value in sorted(zip(features.columns, coefficients))
    ]


def test_stop_clusters_converge_and_beat_quantile_bins(spark, odd_dir):
    arrivals = run_sql(models_sql.DATED_ARRIVALS, odd_dir).to_pandas()
    is_late = arrivals.delay_seconds > 300
    stop_ids = arrivals.bus_stop_id
    late_shares = is_late.groupby(stop_ids).mean()
    shares_by_period = (
        is_late.groupby([stop_ids, arrivals.record_date_time.dt.hour // 4])
        .mean()
        .unstack()
    )
    profiles = shares_by_period.reindex(columns=range(6)).apply(
        lambda column: column.fillna(late_shares)
    )

    def compute_inertia(labels):
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    result_df = queries.stop_profile_clusters(spark, odd_dir)
    actual = result_df.toArrow().to_pandas().set_index("bus_stop_id").sort_index()
    centroids = profiles.groupby(actual.cluster_no).mean().to_numpy()
    reassigned_inertia = (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()
    )

    assert actual.late_share.to_dict() == pytest.approx(late_shares.to_dict())
    assert set(actual.cluster_no) <= set(range(5))
    assert reassigned_inertia >= 0.99 * compute_inertia(actual.cluster_no)
    assert compute_inertia(actual.cluster_no) <= compute_inertia(
        5 * (late_shares.rank(method="first") - 1) // len(late_shares)
    )


@pytest.mark.parametrize(
    ("query", "prediction", "test_rows"),
    [
        (queries.late_arrival_classifier, "late_probability", sql.NEWEST_MONTH_FACTS),
        (queries.next_stop_delay_model, "predicted_delay", sql.NEWEST_MONTH_HOPS),
        (queries.line_delay_forecast, "forecast_delay", sql.LAST_FORTNIGHT_LINE_DAYS),
    ],
    ids=["late arrivals", "next stop", "line forecast"],
)
def test_every_held_out_row_gets_a_finite_prediction(
    spark, odd_dir, query, prediction, test_rows
):
    result_df = query(spark, odd_dir)
    assert_matches_sql(result_df.drop(prediction), test_rows, odd_dir)
    assert np.isfinite(result_df.toArrow()[prediction]).all()


def test_saved_late_arrival_model_beats_base_rate(spark, large_dir, tmp_path):
    facts_df = Lineage(spark, large_dir).facts
    backtest = predict.late_arrival_backtest(facts_df, str(tmp_path))
    assert backtest.error <= 0.95 * backtest.baseline_error

    holdout_start = facts_df.selectExpr(
        "trunc(max(record_date_time), 'month')"
    ).first()[0]
    holdout_df = facts_df.where(col("record_date_time") >= holdout_start)
    scored_df = predict.with_late_probability(holdout_df, str(tmp_path))
    brier_score = scored_df.selectExpr(
        "avg(pow(late_probability - int(delay_seconds > 300), 2))"
    ).first()[0]
    assert brier_score == pytest.approx(backtest.error)


def test_next_stop_model_beats_persistence_baseline(spark, large_dir):
    backtest = predict.next_stop_delay_backtest(Lineage(spark, large_dir).hops)
    hops = backtest.predictions.toArrow().to_pandas()
    median_abs_error = (hops.to_delay - hops.predicted_delay).abs().median()
    assert median_abs_error <= 0.95 * (hops.to_delay - hops.from_delay).abs().median()
    assert backtest.error == pytest.approx(median_abs_error, rel=0.01)


def test_line_forecast_beats_global_mean_without_data_leakage(spark, large_dir):
    delays_df = Lineage(spark, large_dir).delays
    backtest = predict.line_delay_backtest(delays_df)
    assert backtest.error < backtest.baseline_error

    holdout_start = backtest.predictions.agg(F.min("record_date")).first()[0]
    masked_delay = when(col("record_date_time") >= holdout_start, 9999).otherwise(
        col("delay_seconds")
    )
    masked_backtest = predict.line_delay_backtest(
        delays_df.withColumn("delay_seconds", masked_delay)
    )
    columns = ["bus_line_name", "record_date", "forecast_delay"]
    assert collect_sorted_rows(
        masked_backtest.predictions, *columns
    ) == collect_sorted_rows(backtest.predictions, *columns)
