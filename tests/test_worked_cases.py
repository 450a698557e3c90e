"""Test queries end to end on small inputs with hand-calculated results."""

import pyarrow.parquet as pq
import pytest

from kerbtime.catalog import QUERIES
from tests.samples import (
    NOON,
    after,
    make_feed_df,
    make_message,
    make_record,
    make_records_df,
    collect_sorted_rows,
    make_weather_dfs,
)

HOUR = 3600


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, *records, feed=(), weather=None):
        tables = {
            "bus_records": make_records_df(spark, *records),
            "bus_feed": make_feed_df(spark, *feed),
            **make_weather_dfs(spark, weather or {NOON: "mist"}),
        }
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def at(seconds, delay=0, **overrides):
    return make_record(after(NOON, seconds), delay, **overrides)


def test_position_jumps_flags_move_to_outlier_but_not_slower_return(run):
    # Moving 0.01 degrees north (1,112 metres) exceeds the speed threshold in 25 seconds but not 26.
    jumps_df = run(
        "position_jumps", at(0), at(25, vehicle_location_latitude=40.71), at(51)
    )
    assert collect_sorted_rows(jumps_df, "elapsed_seconds", "distance_metres") == [
        (25, pytest.approx(1111.949))
    ]


def test_estimate_is_compared_with_first_arrival_within_one_hour(run):
    def make_estimate(seconds, expected_seconds):
        expected_time = after(NOON, expected_seconds)
        return at(
            seconds,
            arrival_proximity_text="approaching",
            expected_arrival_time=expected_time,
        )

    estimates = (
        make_estimate(-119, 30),
        make_estimate(-60, -10),
        make_estimate(-HOUR - 1, 0),
        make_estimate(50, 60),
    )
    errors_df = run("arrival_estimate_error", *estimates, at(0), at(40))
    assert collect_sorted_rows(errors_df) == [("B1", 1, 2, 10, 20)]


def test_weather_gap_spans_missing_rows_and_null_readings(run):
    weather_by_hour = {
        NOON: "fog",
        after(NOON, HOUR): None,
        after(NOON, 4 * HOUR): "fog",
    }
    audit_df = run("weather_coverage_audit", weather=weather_by_hour)
    description_df = audit_df.filter("weather_variable = 'weather_description'")
    gaps = collect_sorted_rows(
        description_df, "span_hours", "covered_hours", "longest_gap_hours"
    )
    assert gaps == [(5, 0, 5), (5, 2, 3)]


def test_late_arrivals_are_strictly_before_previous_high_water_mark(run):
    second_load = [at(seconds, load_no=2) for seconds in (0, 70, 100, 150)]
    assert collect_sorted_rows(
        run("late_record_audit", at(0), at(100), *second_load)
    ) == [
        (1, None, 2, 0, 0, None),
        (2, after(NOON, 100), 4, 2, 1, 100),
    ]


def test_overrun_is_actual_minus_scheduled_running_time(run):
    records = [
        record
        for overrun in (-10, 20, 30, 90)
        for record in (
            at(0, 5, vehicle_ref=f"V{overrun}"),
            at(
                100 + overrun,
                5 + overrun,
                vehicle_ref=f"V{overrun}",
                next_stop_point_name="PIER",
            ),
        )
    ]
    columns = "band_start_hour", "hops", "p50_overrun_seconds", "p85_overrun_seconds"
    assert collect_sorted_rows(run("segment_overruns", *records), *columns) == [
        (12, 4, 20, 90)
    ]


def test_average_of_averages_overweights_low_volume_stop(run):
    arrivals = at(0, 10), at(1, 10), at(2, 10), at(3, 110, next_stop_point_name="PIER")
    assert collect_sorted_rows(run("mart_bias_audit", *arrivals)) == [
        ("2017-04-01", "B1", 2, 0, 4, 60, 35, 25)
    ]


def test_latency_is_grouped_by_event_date(run):
    feed = [
        make_message(n, received=after(NOON, lag))
        for n, lag in enumerate((1, 2, 3, 48 * HOUR))
    ]
    latencies = collect_sorted_rows(run("feed_latency_audit", feed=feed))
    assert latencies == [("2017-04-03", 4, 2, 48 * HOUR, 48 * HOUR)]


def test_excess_wait_includes_headway_extended_beyond_one_hour_by_delay(run):
    waits_df = run("stop_excess_wait", at(0), at(3700, 700), at(6000), at(20_000))
    assert collect_sorted_rows(waits_df, "scheduled_wait", "excess_wait") == [
        (1500, pytest.approx(81.6667))
    ]


def test_connection_uses_first_scheduled_bus_and_breaks_ties_by_latest_departure(run):
    def make_connecting_record(seconds, delay, vehicle):
        return at(seconds, delay, published_line_name="B2", vehicle_ref=vehicle)

    feeders = at(200, 200), at(200, 200), at(150, 150, vehicle_ref="V2")
    too_soon = make_connecting_record(119, 0, "W1")
    later = make_connecting_record(500, 0, "W2")
    first_due = (
        make_connecting_record(120, 0, "W3"),
        make_connecting_record(130, 10, "W4"),
        make_connecting_record(150, 30, "W4"),
    )
    connections_df = run("missed_connections", *feeders, too_soon, later, *first_due)
    assert collect_sorted_rows(connections_df.drop("from_line_id", "to_line_id")) == [
        ("MARKET", 2, 1, 120, -25)
    ]


def test_each_publication_reflects_its_own_build(run):
    published_df = run(
        "publish_production_tables", at(0, 10), at(5, 20), at(9, 70, load_no=2)
    )
    # The second build re-appends the arrival that falls exactly on the high-water mark.
    assert collect_sorted_rows(
        published_df, "publication_no", "table_name", "row_count", "mean_delay"
    ) == [
        (1, "delay_facts", 2, 15),
        (1, "mart_line_stop_weekday", 1, 15),
        (1, "mart_line_weather", 1, 15),
        (2, "delay_facts", 4, 30),
        (2, "mart_line_stop_weekday", 1, 30),
        (2, "mart_line_weather", 1, 30),
    ]
