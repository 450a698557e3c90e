"""Compact, mergeable sketches that roll up to longer periods without rescanning the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    to_date,
)

from kerbtime.functions.times import month_start
from kerbtime.models.intermediate import filter_with_record_time, is_late
from kerbtime.operators.planning import with_columns_once
from kerbtime.reports.punctuality import DELAY_PERCENTILES
from kerbtime.sources.scratch import checkpoint_measuring

# A KLL sketch of this size has a worst-case rank error of about 0.15 percent.
QUANTILE_SKETCH_SIZE = 2048
# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
MIN_FREQUENT_SHARE = 0.002

_DISTINCT_COUNT_COLUMNS = {
    "distinct_reports": "record_id",
    "distinct_vehicles": "vehicle_ref",
    "distinct_stops": "bus_stop_id",
}


def delay_sketches(delays: DataFrame) -> DataFrame:
    """Return the `arrivals` count and a delay quantile `sketch` per line and month."""
    return (
        filter_with_record_time(delays)
        .groupBy("bus_line_name", month_start("record_date_time").alias("date_month"))
        .agg(
            count("*").alias("arrivals"),
            kll_sketch_agg_bigint("delay_seconds", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )


def estimate_delay_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate median and tail delays from `delay_sketches`, monthly and all-time (null month)."""
    all_time = sketches.groupBy("bus_line_name").agg(
        F.sum("arrivals").alias("arrivals"),
        kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(percent / 100))
        for name, percent in DELAY_PERCENTILES.items()
    }
    combined = sketches.unionByName(all_time, allowMissingColumns=True)
    return combined.withColumns(quantiles).drop("sketch")


def coverage_sketches(staged: DataFrame) -> DataFrame:
    """Return `row_count` and HLL sketches of reports, vehicles and stops per `record_date`."""
    # HLL sketches ignore empty strings, so prefix every value. Nulls stay null and are ignored.
    sketches = [
        hll_sketch_agg(concat(lit("="), column), DISTINCT_SKETCH_BITS).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return (
        with_columns_once(staged, record_date=to_date("record_date_time"))
        .filter(isnotnull("record_date"))
        .groupBy("record_date")
        .agg(count("*").alias("row_count"), *sketches)
    )


def estimate_service_coverage(sketches: DataFrame) -> DataFrame:
    """Roll up `coverage_sketches` to daily and monthly row counts and estimated distinct counts."""
    periods = create_map(
        lit("day"), "record_date", lit("month"), month_start("record_date")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def find_frequent_late_stops(
    arrivals: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """The stop names with at least `share` of all late arrivals.

    Counts by name combine before the shuffle as cheaply as a sketch would, so they are exact.
    """
    late_arrivals = arrivals.filter(is_late() & isnotnull("bus_stop_name"))
    counts, metrics = checkpoint_measuring(
        late_arrivals.groupBy("bus_stop_name").agg(count("*").alias("estimated_late")),
        total=F.sum("estimated_late"),
    )
    with_total = counts.withColumn("total_late", lit(metrics["total"]).cast("bigint"))
    return with_total.filter(col("estimated_late") / col("total_late") >= min_share)
