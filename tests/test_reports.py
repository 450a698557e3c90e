"""Test reports against hand-calculated results."""

from datetime import date

from kerbtime.models import intermediate, movement
from kerbtime.models.staging import stage_bus_records
from kerbtime.reports import dashboard, operations
from kerbtime.reports.dashboard import Selection
from tests.samples import (
    NOON,
    after,
    make_record,
    make_records_df,
    collect_sorted_rows,
    collect_sorted_values,
)


def arrivals(spark, *records):
    return intermediate.arrivals(
        stage_bus_records(make_records_df(spark, *records), ["vehicle_ref"])
    )


def visits(spark, *records):
    return movement.stop_visits(arrivals(spark, *records))


def test_each_dashboard_filter_is_optional(spark):
    delays_df = arrivals(
        spark,
        make_record(delay=1),
        make_record(delay=2, published_line_name=None, direction_ref=1),
        make_record("2017-05-07 10:00:00", delay=3),
    )
    cases = {
        Selection(): [1, 2, 3],
        Selection(month=date(2017, 4, 30)): [1, 2],
        Selection(lines=("B1",)): [1, 3],
        Selection(directions=(0,), weekdays=(1, 7)): [3],
        Selection(lines=()): [],
    }
    for filters, expected in cases.items():
        assert (
            collect_sorted_values(filters.apply(delays_df), "delay_seconds") == expected
        )


def test_worst_lines_break_ties_by_name_with_nulls_last(spark):
    delay_by_line = {"a": 60, None: 60, "Z": 60, "worst": 61, "best": 0}
    delays_df = arrivals(
        spark,
        *(make_record(delay=d, published_line_name=n) for n, d in delay_by_line.items())
    )
    ranked = collect_sorted_rows(
        dashboard.worst_lines_by_month(delays_df, top=4), "delay_rank", "bus_line_name"
    )
    assert ranked == [(1, "worst"), (2, "Z"), (3, "a"), (4, None)]


def test_simultaneous_arrivals_have_zero_headway(spark):
    visits_df = visits(
        spark,
        make_record(),
        make_record(vehicle_ref="V2"),
        make_record(after(NOON, 3601)),
    )
    columns = ["headways", "average_headway", "bunched", "average_wait"]
    assert collect_sorted_rows(operations.stop_headways(visits_df), *columns) == [
        (1, 0, 1, None)
    ]


def test_late_bus_on_evenly_spaced_schedule_causes_excess_wait(spark):
    offsets_and_delays = [(0, 0), (900, 300), (1200, 0)]
    visits_df = visits(
        spark,
        *(
            make_record(after(NOON, offset), delay)
            for offset, delay in offsets_and_delays
        )
    )
    waits = collect_sorted_rows(
        operations.stop_excess_wait(visits_df), "scheduled_wait", "excess_wait"
    )
    assert waits == [(300, 75)]


def test_layover_absorbs_delay(spark):
    visits_df = visits(
        spark,
        make_record(delay=400),
        make_record(after(NOON, 500), 100, direction_ref=1),
    )
    recovery_df = operations.turnaround_recovery(visits_df).drop("bus_line_id")
    assert collect_sorted_rows(recovery_df) == [(1, 500, 400, 100, 1, 0)]


def test_peak_fleet_counts_trip_from_previous_month_with_inclusive_end(spark):
    first_of_may = "2017-05-01 00:00:00"
    arrivals_df = arrivals(
        spark,
        make_record(after(first_of_may, -60)),
        make_record(first_of_may),
        make_record(first_of_may, vehicle_ref="V2"),
        make_record(after(first_of_may, 1), vehicle_ref="V3"),
    )
    peaks_df = operations.peak_fleet(movement.vehicle_trips(arrivals_df))
    assert collect_sorted_rows(peaks_df, "trips", "peak_trips", "peak_at") == [
        (1, 1, after(first_of_may, -60)),
        (2, 2, first_of_may),
    ]
