"""Explanatory models of the factors associated with delay."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    desc,
    expr,
    floor,
    hour,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from kerbtime.functions.numbers import is_finite
from kerbtime.models.intermediate import filter_with_record_time, is_late
from kerbtime.operators.kmeans import refine_clusters
from kerbtime.operators.least_squares import fit_with_group_effects
from kerbtime.operators.metrics import combined_count, combined_count_if, totals
from kerbtime.operators.quantiles import with_quantile_buckets
from kerbtime.reports.weather import CLEAR_WEATHER
from kerbtime.sources.literals import create_local_df
from kerbtime.sources.scratch import checkpoint, checkpoint_measuring, materialize

RIDGE_PENALTY = 1.0
NUM_STOP_CLUSTERS = 5
BAND_HOURS = 4

# The most frequent weather categories are fitted jointly with routes, weekdays and hours.
MAX_JOINT_WEATHER_CATEGORIES = 48
EFFECT_TOLERANCE_SECONDS = 0.25

_FACTORS = ["bus_line_id", "weather", "day_of_week", "hour_of_day"]
_MOST_PASSES = 500


def adjusted_delay_effects(facts: DataFrame) -> DataFrame:
    """Estimate route, weather, weekday and hour effects on mean delay, each adjusted for the rest.

    Effects come from an additive least-squares model and are centred to a weighted mean of 0 per
    factor. Routes and weather have unbounded cardinality, so their effects stay in DataFrames.
    """
    with_hour = facts.withColumn("hour_of_day", hour("record_date_time"))
    cells = checkpoint(totals(with_hour, "delay_seconds", *_FACTORS))
    cells = cells.withColumns(
        {factor: col(factor).cast("string") for factor in _FACTORS}
    )
    factor_structs = (
        struct(
            lit(factor).alias("factor_name"),
            col(factor).alias("factor_value"),
            col(f"{factor}_effect").alias("effect"),
        )
        for factor in _FACTORS
    )
    levels = checkpoint(
        _with_effects(cells)
        .select("row_count", "total", inline(array(*factor_structs)))
        .groupBy("factor_name", "factor_value")
        .agg(
            combined_count().alias("facts"),
            (F.sum("total") / combined_count()).alias("average_delay"),
            F.max("effect").alias("effect"),
        )
    )
    means = levels.groupBy("factor_name").agg(
        expr("sum(facts * effect) / sum(facts) AS mean")
    )
    return levels.join(means, "factor_name").selectExpr(
        "factor_name",
        "factor_value",
        "facts",
        "average_delay",
        "effect - mean AS effect_seconds",
    )


def _with_effects(cells: DataFrame) -> DataFrame:
    """Add a fitted effect column for each factor to the aggregated cells.

    Each iteration solves exactly for all but the infrequent weather categories, then updates each
    category by its mean residual. The fit has converged when no update exceeds the tolerance,
    which also bounds the change in every other mean.
    """
    most_common = cells.groupBy("weather").agg(combined_count().alias("facts"))
    most_common = most_common.orderBy(desc("facts"), "weather").limit(
        MAX_JOINT_WEATHER_CATEGORIES
    )
    levels = {
        "weather": [row.weather for row in most_common.collect()],
        "day_of_week": list(map(str, range(1, 8))),
        "hour_of_day": list(map(str, range(24))),
    }
    terms = {
        (name, value): _indicator(name, value)
        for name in levels
        for value in levels[name]
    }
    input_cols = cells.columns
    adjustment = col("adjustment")
    fitted_total = col("row_count") * sum(
        col(f"{factor}_effect") for factor in _FACTORS
    )
    mean_residual = F.sum(col("total") - fitted_total) / combined_count()

    cells = cells.withColumn("adjustment", lit(0.0))
    for _ in range(_MOST_PASSES):
        adjusted = cells.withColumn(
            "total", col("total") - col("row_count") * adjustment
        )
        fit = fit_with_group_effects(adjusted, "bus_line_id", terms)
        effects = {f"{name}_effect": lit(0.0) for name in levels}
        for (name, value), coefficient in fit.coefficients.items():
            effects[f"{name}_effect"] += terms[name, value] * coefficient
        effects["weather_effect"] += adjustment
        route_effects = fit.groups.selectExpr(
            "bus_line_id", "effect AS bus_line_id_effect"
        )
        fitted = cells.join(route_effects, "bus_line_id").withColumns(effects)

        updates, metrics = checkpoint_measuring(
            fitted.groupBy(col("weather").alias("text")).agg(
                mean_residual.alias("step")
            ),
            longest=F.max(F.abs("step")),
        )
        fitted = fitted.join(
            updates, col("weather").eqNullSafe(col("text"))
        ).withColumns(
            {name: col(name) + col("step") for name in ("adjustment", "weather_effect")}
        )
        if (metrics["longest"] or 0) <= EFFECT_TOLERANCE_SECONDS:
            return fitted
        cells = materialize(fitted.select(*input_cols, adjustment))
    raise ArithmeticError(f"the effects did not settle in {_MOST_PASSES} passes")


def delay_regression(facts: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit a ridge regression of delay on temperature, humidity, weekday and weather.

    Sunday and clear weather are the reference categories. Features are not standardised, and
    every term except the intercept is penalised.
    """
    valid_facts = facts.filter(
        isnotnull("weather")
        & is_finite(col("temperature"))
        & is_finite(col("humidity"))
    )
    terms = {
        "intercept": lit(1.0),
        "temperature": col("temperature"),
        "humidity": col("humidity"),
        **{f"day_of_week={day}": _indicator("day_of_week", day) for day in range(2, 8)},
    }
    cells, nonzero_counts = checkpoint_measuring(
        totals(
            valid_facts,
            "delay_seconds",
            "weather",
            "day_of_week",
            "temperature",
            "humidity",
        ),
        **{name: combined_count_if(term != 0) for name, term in terms.items()},
    )
    is_baseline = col("weather") == CLEAR_WEATHER
    fit = fit_with_group_effects(
        cells,
        "weather",
        terms,
        term_penalties={name: penalty for name in terms if name != "intercept"},
        group_penalty=when(is_baseline, math.inf).otherwise(penalty),
    )
    weather_coefs = fit.groups.filter(~is_baseline).select(
        concat(lit("weather="), "weather").alias("term_name"),
        col("effect").alias("coefficient"),
        col("row_count").alias("nonzero_facts"),
    )
    fitted_terms = terms if nonzero_counts["intercept"] else []
    term_rows = [
        (name, fit.coefficients[name], nonzero_counts[name]) for name in fitted_terms
    ]
    return create_local_df(facts.sparkSession, term_rows, weather_coefs.schema).union(
        weather_coefs
    )


def stop_profile_clusters(delays: DataFrame, k: int = NUM_STOP_CLUSTERS) -> DataFrame:
    """Stops grouped into `kinds` by their share of late arrivals in each band of the day.

    K-means starts from equally large groups of rising overall late share.
    """
    band = floor(hour("record_date_time") / BAND_HOURS)
    late = is_late().cast("int")
    band_rates = {
        f"band_{index}": coalesce(avg(when(band == index, late)), avg(late))
        for index in range(24 // BAND_HOURS)
    }
    aggs = [
        rate.alias(name)
        for name, rate in {"late_share": avg(late), **band_rates}.items()
    ]
    profiles = checkpoint(
        filter_with_record_time(delays).groupBy("bus_stop_id").agg(*aggs)
    )
    initial_clusters = with_quantile_buckets(
        profiles, ["late_share", "bus_stop_id"], k, "cluster_no"
    )
    return refine_clusters(initial_clusters, list(band_rates), "cluster_no").drop(
        *band_rates
    )


def _indicator(col_name: str, value: str | int | None) -> Column:
    return col(col_name).eqNullSafe(value).cast("double")
