"""Tests for column expressions: timestamps, clock times, keys, coordinates and text parsing."""

import hashlib
import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbtime.functions import geo, keys, text, times
from kerbtime.functions.clock import clock_to_timestamp, parse_clock
from kerbtime.sources.literals import create_local_df
from tests.odd_rows import INVALID_TIMESTAMPS
from tests.samples import great_circle_metres, collect_sorted_rows


def evaluate_column(spark, column, schema, rows):
    """Evaluate a column expression on each row and return the values in input order."""
    indexed_df = create_local_df(
        spark, [(n, *row) for n, row in enumerate(rows)], f"n int, {schema}"
    )
    return [
        value
        for _, value in collect_sorted_rows(
            indexed_df.select("n", column.alias("value"))
        )
    ]


def evaluate_on_strings(spark, column, values):
    return evaluate_column(
        spark, column, "field string", [(value,) for value in values]
    )


def resolve_clock_times(spark, pairs, tolerance_hours):
    column = clock_to_timestamp(
        times.parse_time("recorded"), parse_clock("clock"), tolerance_hours
    )
    return evaluate_column(spark, column, "recorded string, clock string", pairs)


def test_parse_time_requires_exact_format(spark):
    valid = ["2016-02-29 23:59:59", "1969-12-31 00:00:00", "9999-12-31 23:59:59"]
    near_misses = [
        "2017-07-01 10:00:0Z",
        "2017-07-01 10:00:0 ",
        "+017-07-01 10:00:00",
        "2017-07-01",
    ]
    invalid = [
        *INVALID_TIMESTAMPS,
        *near_misses,
        "2017-07-01 10:00:.5",
        "２017-07-01 10:00:00",
    ]
    assert evaluate_on_strings(
        spark, times.parse_time("field"), valid + invalid
    ) == valid + [None] * len(invalid)


@pytest.mark.parametrize("tolerance_hours", [12, 7])
def test_clock_times_around_midnight_resolve_to_nearest_day(spark, tolerance_hours):
    cases = {
        ("2017-12-31 21:00:00", "19:30:00"): "2017-12-31 19:30:00",
        ("2017-12-31 21:00:00", "1:30:00"): "2018-01-01 01:30:00",
        ("2017-12-31 21:00:00", "25:30:00"): "2018-01-01 01:30:00",
        ("2018-01-01 00:10:00", "23:55:00"): "2017-12-31 23:55:00",
        ("2018-01-01 00:10:00", "24:15:00.9"): "2018-01-01 00:15:00",
    }
    assert resolve_clock_times(spark, cases, tolerance_hours) == list(cases.values())


def test_clock_times_shift_one_day_only_when_tolerance_is_exceeded(spark):
    cases = {
        ("2017-05-10 12:00:00", "00:00:00"): "2017-05-10 00:00:00",
        ("2017-05-10 12:00:01", "00:00:00"): "2017-05-11 00:00:00",
        ("2017-05-10 12:00:00", "24:00:00"): "2017-05-11 00:00:00",
        ("2017-05-10 12:00:00", "24:00:00.000000001"): "2017-05-10 00:00:00",
        ("2017-05-10 02:00:00", "50:00:00"): "2017-05-11 02:00:00",
        ("2017-05-10 02:00:00", "26:40"): None,
        ("2017-05-10 02:00:00", "02:60:00"): None,
        ("2017-05-10 02:00:00", "02:00:00\n"): None,
        ("soon", "02:00:00"): None,
    }
    assert resolve_clock_times(spark, cases, 12) == list(cases.values())


def test_clock_to_timestamp_recovers_any_timestamp_within_tolerance(spark):
    rng = random.Random(1)
    pairs, expected = [], []
    for _ in range(500):
        recorded = datetime(2017, 1, 1) + timedelta(seconds=rng.randrange(365 * 86400))
        scheduled = recorded + timedelta(seconds=rng.randrange(-43199, 43200))
        pairs.append((str(recorded), str(scheduled.time())))
        expected.append(str(scheduled))
    assert resolve_clock_times(spark, pairs, 12) == expected


def test_weekday_names_start_on_sunday(spark):
    names = evaluate_column(
        spark, times.weekday_name(col("day")), "day int", [(0,), (1,), (7,), (8,)]
    )
    assert names == [None, "Sun", "Sat", None]


def test_surrogate_key_hashes_concatenated_values_with_null_placeholder(spark):
    rows = [("Café", 1), (None, 0), ("", None)]
    concatenated = ["Café-1", f"{keys.KEY_NULL}-0", f"-{keys.KEY_NULL}"]
    surrogate_keys = evaluate_column(
        spark, keys.surrogate_key("a", "b"), "a string, b bigint", rows
    )
    assert surrogate_keys == [
        hashlib.md5(value.encode()).hexdigest() for value in concatenated
    ]


def test_fingerprints_distinguish_rows_with_colliding_surrogate_keys(spark):
    rows = [
        ("A-B", "C"),
        ("A", "B-C"),
        (None, "x"),
        ("x", None),
        ("", "x"),
        ("null", "x"),
    ]
    fingerprints = evaluate_column(
        spark, F.hex(keys.row_fingerprint("a", "b")), "a string, b string", rows * 2
    )
    assert len(set(fingerprints)) == len(rows)


def test_null_markers_must_match_exactly(spark):
    non_markers = ["na", " NA", "Null", "NONE"]
    fields = evaluate_on_strings(
        spark, text.parse_field("field", "string"), [*text.NULL_MARKERS, *non_markers]
    )
    assert fields == [None] * len(text.NULL_MARKERS) + non_markers


def test_numeric_fields_accept_only_decimal_literals(spark):
    valid = {"-73.5": -73.5, ".5": 0.5, "1e2": 100.0, "+3": 3.0}
    invalid = ["NaN", "Infinity", " 1", "1 ", "1d", "0x1p3", "1,5", "1-2", "-", ""]
    doubles = evaluate_on_strings(
        spark, text.parse_field("field", "double"), [*valid, *invalid]
    )
    assert doubles == [*valid.values()] + [None] * len(invalid)
    integers = evaluate_on_strings(
        spark, text.parse_field("field", "bigint"), ["1", "-2", "0.5", "9" * 20]
    )
    assert integers == [1, -2, None, None]


def test_csv_field_count_ignores_quoted_commas(spark):
    cases = {"a": 1, "a,,": 3, '"a,b",c': 2, '"say ""x,y""",': 2, '"",""': 2}
    assert evaluate_on_strings(
        spark, text.csv_field_count(col("field")), cases
    ) == list(cases.values())


def test_clean_column_names_rejects_collisions():
    assert text.clean_column_names(["New York", "St. Louis"], remove=" ") == [
        "NewYork",
        "St.Louis",
    ]
    with pytest.raises(ValueError, match="New York"):
        text.clean_column_names(["New York", "NewYork"], remove=" ")


def test_distance_handles_antimeridian_and_antipodal_points(spark):
    pairs = [
        (179.9, 0.0, -179.9, 0.0),
        (10.0, 20.0, -170.0, -20.0),
        (-74.0, 40.7, -74.0, 40.7),
    ]
    distance = geo.distance_metres(*map(col, "abcd"))
    actual = evaluate_column(
        spark, distance, "a double, b double, c double, d double", pairs
    )
    assert actual == pytest.approx(
        [great_circle_metres((0, 0), (0.2, 0)), math.pi * 6_371_000, 0]
    )
