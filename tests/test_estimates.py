"""Tests for estimates with no exact SQL equivalent, using error bounds or synthetic ground truth."""

import random

import numpy as np
import pytest

from kerbtime.models import sql
from kerbtime.models.intermediate import arrivals
from kerbtime.models.staging import stage_bus_records
from kerbtime.reports import queries
from kerbtime.reports.shapes import route_shapes
from tests.comparison import run_sql
from tests.samples import NOON, after, great_circle_metres, make_record, make_records_df


def staged(spark, records):
    return stage_bus_records(
        make_records_df(spark, *records), ["vehicle_ref", "distance_from_stop"]
    )


def run_sql_as_tuples(statement, data_dir):
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def test_approx_quantiles_have_rank_error_within_one_percent(spark, large_dir):
    statement = f"""
        SELECT bus_line_name, date_month, list(delay_seconds ORDER BY delay_seconds)
        FROM ({sql.DATED_ARRIVALS}) GROUP BY bus_line_name, ROLLUP (date_month)"""
    delays_by_group = {
        (line, month): delays
        for line, month, delays in run_sql_as_tuples(statement, large_dir)
    }
    rows = queries.approx_delay_quantiles(spark, large_dir).collect()
    assert len(rows) == len(delays_by_group)
    for line, month, count, *estimates in rows:
        delays = np.array(delays_by_group[line, month])
        assert count == len(delays)
        assert delays[0] <= estimates[0] <= estimates[1] <= estimates[2] <= delays[-1]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (delays < estimate).sum() <= np.ceil((quantile + 0.01) * count)
            assert (delays <= estimate).sum() >= np.floor((quantile - 0.01) * count)


def test_approx_distinct_counts_are_within_five_percent(spark, odd_dir):
    statement = f"""
        SELECT grain, date_trunc(grain, record_date_time)::DATE, count(*),
            count(DISTINCT record_id), count(DISTINCT vehicle_ref), count(DISTINCT bus_stop_id)
        FROM (SELECT *, unnest(['day', 'month']) AS grain FROM ({sql.STAGED}))
        WHERE record_date_time IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    approx_rows = sorted(queries.approx_service_coverage(spark, odd_dir).collect())
    for approx_row, exact_row in zip(
        approx_rows, run_sql_as_tuples(statement, odd_dir), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_route_shape_follows_a_turn_despite_gps_outliers_and_partial_trips(spark):
    def get_true_position(metres):
        return min(metres, 1500) / 111_195 + 10, max(metres - 1500, 0) / 111_195

    rng, records = random.Random(6), []
    for trip, start in enumerate([0] * 12 + [1625] * 18):
        for metres in range(start, 3001, 125):
            metres_to_stop = -metres % 500
            lon, lat = (
                degrees + rng.gauss(0, 5e-5) for degrees in get_true_position(metres)
            )
            if rng.random() < 0.08:
                lon, lat = rng.choice([(0.0, 0.0), (lon + 0.03, lat - 0.02)])
            record = make_record(
                after(NOON, trip * 86_400 + metres // 5),
                delay=trip * 20,
                next_stop_point_name=f"STOP {metres + metres_to_stop}",
                arrival_proximity_text="approaching" if metres_to_stop else "at stop",
                distance_from_stop=float(metres_to_stop),
                vehicle_location_longitude=lon,
                vehicle_location_latitude=lat,
            )
            records.append(record)

    points = sorted(
        route_shapes(staged(spark, records)).collect(), key=lambda row: row.point_no
    )
    assert [point.point_no for point in points] == list(range(1, 26))
    for point, metres in zip(points, range(0, 3001, 125)):
        assert (
            great_circle_metres((point.lon, point.lat), get_true_position(metres)) < 15
        )
        assert point.at_stop == (metres % 500 == 0)
    assert points[-1].metres_along == pytest.approx(3000, rel=0.02)
