"""Job entry points that run each report against a warehouse or a directory of source tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbtime.models.lineage import Lineage
from kerbtime.models.marts import STOP_FIELDS
from kerbtime.models.queries import mart_line_stop_weekday
from kerbtime.reports import (
    connections,
    dashboard,
    operations,
    punctuality,
    shapes,
    summaries,
)
from kerbtime.reports.dashboard import Selection
from kerbtime.sources.scratch import new_scratch_path
from kerbtime.sources.table import Table

# Default dashboard filters and the default origin stop for travel times.
TRUNK_LINES_IN_JULY = Selection(month=date(2017, 7, 1), lines=("T1", "T2", "T3"))
OUTBOUND_WORKDAYS = replace(
    TRUNK_LINES_IN_JULY, directions=(0,), weekdays=(2, 3, 4, 5, 6)
)
HUB = "CENTRAL INTERCHANGE"


def delay_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delay per bus line."""
    return dashboard.delay_by_line(Lineage(spark, data_dir).unplaced_facts)


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delay per day of the week."""
    return dashboard.delay_by_weekday(Lineage(spark, data_dir).unplaced_facts)


def delay_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delay per route and stop."""
    models = Lineage(spark, data_dir)
    return dashboard.delay_by_stop(models.weathered_delays, models.stops)


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delay per weather condition."""
    return dashboard.delay_by_weather(Lineage(spark, data_dir).unplaced_facts)


def dashboard_selection(
    spark: SparkSession, data_dir: str, selection: Selection = OUTBOUND_WORKDAYS
) -> DataFrame:
    """Filter the stored weekday mart, reading only the selected month's partition."""
    return selection.apply(mart_line_stop_weekday(spark, data_dir))


def worst_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten lines with the highest average delay, for the dashboard table."""
    return dashboard.worst_lines_by_month(Lineage(spark, data_dir).unplaced_facts)


def selected_lines_by_weekday(
    spark: SparkSession, data_dir: str, selection: Selection = TRUNK_LINES_IN_JULY
) -> DataFrame:
    """Compute the average delay per weekday within `selection`, for the dashboard bar chart."""
    return dashboard.delay_by_weekday(
        selection.apply(Lineage(spark, data_dir).unplaced_facts)
    )


def delay_hotspots(
    spark: SparkSession, data_dir: str, selection: Selection = TRUNK_LINES_IN_JULY
) -> DataFrame:
    """Return each stop's location and average delay within `selection`, for the dashboard map."""
    models = Lineage(spark, data_dir)
    return dashboard.delay_hotspots(
        selection.apply(models.weathered_delays), models.stops
    )


def delay_metric_by_grain(
    spark: SparkSession,
    data_dir: str,
    grains: tuple[str, ...] = ("day", "week", "month"),
    dimensions: tuple[str, ...] = ("bus_line_name", "bus_line_direction"),
) -> DataFrame:
    """Compute the average delay for the given time grains and dimensions."""
    models = Lineage(spark, data_dir)
    facts = (
        models.unplaced_facts
        if STOP_FIELDS.keys().isdisjoint(dimensions)
        else models.facts
    )
    return dashboard.delay_by_grain(facts, grains, dimensions)


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact-weighted average delay for every combination of the dashboard filters."""
    return dashboard.filter_totals(Lineage(spark, data_dir).unplaced_facts)


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early, on-time and late arrivals per line and month."""
    return punctuality.on_time_performance(Lineage(spark, data_dir).delays)


def delay_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail delay per line and hour of day."""
    return punctuality.delay_percentiles_by_hour(Lineage(spark, data_dir).delays)


def rolling_line_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's daily average delay and its trailing seven-day average."""
    return punctuality.rolling_line_delay(Lineage(spark, data_dir).delays)


def month_over_month_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in average delay per stop."""
    return punctuality.month_over_month_delay(Lineage(spark, data_dir).delays)


def unusual_line_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's daily average delay, flagging high outliers."""
    return punctuality.unusual_line_days(Lineage(spark, data_dir).delays)


def route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's path as ordered points for the delay map."""
    return shapes.route_shapes(Lineage(spark, data_dir).staged)


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's stop sequence with the average delay at each stop."""
    models = Lineage(spark, data_dir)
    return operations.route_delay_profile(models.staged, models.delays)


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average travel time and delay gain between consecutive stops."""
    return operations.segment_delay_gain(Lineage(spark, data_dir).hops)


def segment_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute schedule overruns between consecutive stops, by time of day."""
    return operations.segment_overruns(Lineage(spark, data_dir).hops)


def turnaround_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay propagated to each route from its buses' previous trips."""
    return operations.turnaround_recovery(Lineage(spark, data_dir).visits)


def stop_excess_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess wait time (actual minus scheduled) per stop."""
    return operations.stop_excess_wait(Lineage(spark, data_dir).visits)


def missed_connections(
    spark: SparkSession,
    data_dir: str,
    least_seconds: int = connections.MIN_TRANSFER_SECONDS,
    most_seconds: int = connections.MAX_TRANSFER_SECONDS,
) -> DataFrame:
    """Count scheduled and missed connections for each route pair at a shared stop."""
    arrivals = Lineage(spark, data_dir).arrivals
    return connections.missed_connections(arrivals, least_seconds, most_seconds)


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways, bunching and expected wait per stop."""
    return operations.stop_headways(Lineage(spark, data_dir).visits)


def arrival_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error in arrival estimates shown to riders, by line and lead time in minutes."""
    return operations.arrival_estimate_error(Lineage(spark, data_dir).staged)


def peak_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of buses in service concurrently per route and month."""
    return operations.peak_fleet(Lineage(spark, data_dir).trips)


def travel_times_from_hub(
    spark: SparkSession, data_dir: str, start: str = HUB
) -> DataFrame:
    """Compute shortest travel times from the hub to each stop using observed running times."""
    return operations.travel_times_from(Lineage(spark, data_dir).hops, start)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time median and tail delay per line from stored monthly sketches."""
    sketches = Table(spark, new_scratch_path(spark, "delay_sketches"))
    sketches.replace(summaries.delay_sketches(Lineage(spark, data_dir).delays))
    return summaries.estimate_delay_quantiles(sketches.read())


def approx_service_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reports, vehicles and stops by day and month from stored daily sketches."""
    sketches = Table(spark, new_scratch_path(spark, "coverage_sketches"))
    sketches.replace(summaries.coverage_sketches(Lineage(spark, data_dir).staged))
    return summaries.estimate_service_coverage(sketches.read())


def approx_frequent_late_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop names that account for a large share of all late arrivals."""
    return summaries.find_frequent_late_stops(Lineage(spark, data_dir).arrivals)
