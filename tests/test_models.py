"""Tests for cleaning, staging and warehouse models against hand-computed expected results."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation

from kerbtime.audits.records import source_column_profile
from kerbtime.models import intermediate, marts, movement
from kerbtime.models.cleaning import ClockRules, clean_bus_rows
from kerbtime.models.staging import stage_bus_records, stage_weather
from kerbtime.operators.metrics import PeriodTotals, average_by_period
from kerbtime.sources.literals import create_local_df
from tests.samples import (
    NOON,
    after,
    make_feed_df,
    make_message,
    make_record,
    make_records_df,
    collect_sorted_rows,
    parse_utc,
    collect_sorted_values,
    make_weather_dfs,
)


def staged(spark, *records):
    return stage_bus_records(make_records_df(spark, *records), keep=["vehicle_ref"])


def build_hourly_weather(wide_dfs):
    staged_dfs = {
        variable: stage_weather(df, variable) for variable, df in wide_dfs.items()
    }
    return intermediate.city_weather_hourly(staged_dfs, "newyork")


def build_facts_and_stops(spark, weather_by_hour, *records):
    staged_df = staged(spark, *records)
    stops_df = intermediate.stop_locations(staged_df)
    weather_df = build_hourly_weather(make_weather_dfs(spark, weather_by_hour))
    return (
        marts.delay_facts(intermediate.arrival_delays(staged_df), weather_df, stops_df),
        stops_df,
    )


def test_cleaning_counts_dropped_and_unparseable_rows(spark):
    feed_df = make_feed_df(
        spark,
        make_message(1),
        make_message(2, recorded_at_time="NA"),
        make_message(3, scheduled_arrival_time=""),
        make_message(4, recorded_at_time="soon"),
        make_message(5, scheduled_arrival_time="tbd"),
    )
    observation = Observation()
    cleaned_df = clean_bus_rows(feed_df, observation=observation)
    assert collect_sorted_rows(
        cleaned_df, "feed_id", "recorded_at_time", "scheduled_arrival_time"
    ) == [
        (1, NOON, NOON),
        (4, None, None),
        (5, NOON, None),
    ]
    assert observation.get == {
        "kept": 3,
        "without_times": 2,
        "unreadable_recorded_times": 1,
        "unreadable_clocks": 1,
    }


def test_strict_cleaning_fails_on_unparseable_but_not_missing_clock_time(spark):
    def count_cleaned_rows(clock_time):
        feed_df = make_feed_df(
            spark, make_message(1), make_message(2, scheduled_arrival_time=clock_time)
        )
        return clean_bus_rows(feed_df, ClockRules(strict=True)).count()

    assert count_cleaned_rows("NA") == 1
    with pytest.raises(PySparkException, match="26:40"):
        count_cleaned_rows("26:40")


def test_staging_counts_unparseable_times_and_invalid_coordinates(spark):
    records_df = make_records_df(
        spark,
        make_record(expected_arrival_time="pending"),
        make_record(expected_arrival_time=None, vehicle_location_latitude=None),
        make_record(vehicle_location_latitude=95.0),
    )
    observation = Observation()
    longitudes = collect_sorted_rows(
        stage_bus_records(records_df, observation=observation), "vehicle_lon"
    )
    assert longitudes == [(None,), (None,), (-73.9,)]
    assert observation.get == {"unreadable_times": 1, "impossible_positions": 1}


@pytest.mark.parametrize(
    ("fault", "complaint"),
    [
        ({"expected_arrival_time": "pending"}, "unreadable time"),
        ({"vehicle_location_latitude": 95.0}, "impossible position"),
    ],
)
def test_strict_staging_fails_on_invalid_records(spark, fault, complaint):
    with pytest.raises(PySparkException, match=complaint):
        stage_bus_records(
            make_records_df(spark, make_record(**fault)), strict=True
        ).count()


def test_weather_staging_unpivots_arbitrary_city_columns_and_keeps_nulls(spark):
    schema = "datetime string, `St.Louis` double, city double, reading double"
    wide_df = create_local_df(spark, [(NOON, 273.15, None, 274.15)], schema)
    readings = collect_sorted_rows(
        stage_weather(wide_df, "temperature"), "city", "temperature"
    )
    assert readings == [("St.Louis", 0.0), ("city", None), ("reading", 1.0)]


def test_weather_join_drops_unmatched_hours_and_fans_out_on_duplicates(spark):
    wide_dfs = make_weather_dfs(spark, {NOON: "mist", after(NOON, 3600): None})
    wide_dfs["humidity"] = wide_dfs["humidity"].filter(f"datetime = '{NOON}'")
    for variable in ("humidity", "temperature"):
        wide_dfs[variable] = wide_dfs[variable].union(wide_dfs[variable])
    assert (
        collect_sorted_rows(build_hourly_weather(wide_dfs))
        == [(NOON, 50.0, 20.0, "mist")] * 4
    )


def test_delay_is_expected_minus_scheduled_for_at_stop_records(spark):
    staged_df = staged(
        spark,
        make_record(delay=-30),
        make_record(delay=90, recorded_at_time=None),
        make_record(delay=1, arrival_proximity_text="At Stop"),
        make_record(delay=2, expected_arrival_time="pending"),
    )
    delays_df = intermediate.arrival_delays(staged_df)
    assert collect_sorted_rows(delays_df, "delay_seconds", "day_of_week") == [
        (-30, 2),
        (90, None),
    ]


def test_stop_locations_average_correctly_across_antimeridian(spark):
    staged_df = staged(
        spark,
        make_record(vehicle_location_longitude=179.0, vehicle_location_latitude=0.0),
        make_record(vehicle_location_longitude=-177.0, vehicle_location_latitude=0.0),
        make_record(next_stop_point_name=None, vehicle_location_longitude=None),
    )
    assert collect_sorted_rows(
        intermediate.stop_locations(staged_df), "bus_stop_name", "stop_lon", "stop_lat"
    ) == [
        (None, None, None),
        ("MARKET", pytest.approx(-179), 0),
    ]


def test_marts_fill_missing_months_and_treat_null_weather_as_a_category(spark):
    june_time = "2017-06-05 08:00:00"
    time_without_weather = "2017-09-04 08:00:00"
    facts_df, stops_df = build_facts_and_stops(
        spark,
        {NOON: "rain", june_time: None},
        make_record(NOON, 10),
        make_record(after(NOON, 3599), 50),
        make_record(june_time, -20),
        make_record(time_without_weather, 999),
    )
    weekday_mart_df = marts.mart_line_stop_weekday(facts_df, stops_df)
    assert collect_sorted_rows(
        weekday_mart_df, "date_month", "day_of_week_name", "average_delay"
    ) == [
        ("2017-04-01", "Mon", 30),
        ("2017-05-01", "Mon", 0),
        ("2017-06-01", "Mon", -20),
    ]
    assert collect_sorted_rows(
        marts.mart_line_weather(facts_df), "weather", "month_name", "average_delay"
    ) == [
        (None, "Apr", 0),
        (None, "Jun", -20),
        (None, "May", 0),
        ("rain", "Apr", 30),
        ("rain", "Jun", 0),
        ("rain", "May", 0),
    ]


def test_stop_id_collision_fans_out_fact_rows(spark):
    facts_df, _ = build_facts_and_stops(
        spark,
        {NOON: "rain"},
        make_record(delay=1, destination_name="A-B", next_stop_point_name="C"),
        make_record(delay=2, destination_name="A", next_stop_point_name="B-C"),
    )
    expected = [(1, "B-C"), (1, "C"), (2, "B-C"), (2, "C")]
    assert collect_sorted_rows(facts_df, "delay_seconds", "bus_stop_name") == expected


def test_averages_work_for_any_measure_and_grain(spark):
    rows = [
        (parse_utc("2017-01-01 10:00:00"), "a", 4),
        (parse_utc("2017-07-31 10:00:00"), "a", 8),
    ]
    sales_df = create_local_df(
        spark, rows, "sold_at timestamp, shop string, amount bigint"
    )
    averages_df = average_by_period(
        sales_df, "amount", "sold_at", ["week", "year"], ["shop"]
    )
    assert collect_sorted_rows(averages_df, "grain", "period_start", "average") == [
        ("week", "2016-12-26", 4),
        ("week", "2017-07-31", 8),
        ("year", "2017-01-01", 6),
    ]
    quarterly_totals = PeriodTotals(sales_df, "amount", "sold_at", "quarter", ["shop"])
    assert collect_sorted_values(
        quarterly_totals.every_period(quarterly_totals.series(["shop"])), "average"
    ) == [0, 4, 8]
    with pytest.raises(ValueError, match="fortnight"):
        average_by_period(sales_df, "amount", "sold_at", ["fortnight"])


def test_trips_span_midnight_and_split_on_time_gap_or_route_change(spark):
    long_trip = [make_record(after(NOON, hours * 3600)) for hours in range(30)]
    resumed_at = after(NOON, 30 * 3600 + 1)
    return_trip_record = make_record(after(resumed_at, 1), direction_ref=1)
    staged_df = staged(
        spark, *long_trip * 2, make_record(resumed_at), return_trip_record
    )
    assert collect_sorted_rows(
        movement.vehicle_trips(staged_df), "trip_no", "started_at", "reports", "stops"
    ) == [
        (1, NOON, 30, 1),
        (2, resumed_at, 1, 1),
        (3, after(resumed_at, 1), 1, 1),
    ]


def test_column_profile_rejects_missing_columns_and_type_mismatches(spark):
    records_df = make_records_df(spark, make_record())
    with pytest.raises(ValueError, match="vehicle_ref is missing"):
        source_column_profile(records_df.drop("vehicle_ref"))
    with pytest.raises(ValueError, match="direction_ref is string"):
        source_column_profile(
            records_df.withColumn("direction_ref", records_df.origin_name)
        )
