"""Compare every query that has reference SQL with the result of running that SQL in DuckDB."""

from importlib import import_module

import pytest

from kerbtime.catalog import QUERIES
from tests.comparison import assert_matches_sql


def get_reference_sql(name: str) -> str | None:
    package = QUERIES[name].__module__.removesuffix(".queries")
    return getattr(import_module(f"{package}.sql"), name.upper(), None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "build_warehouse",
        "dashboard_totals",
        "source_column_profile",
        "stream_daily_line_delay",
        "travel_times_from_hub",
        "weather_coverage_audit",
    ],
)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), get_reference_sql(name), empty_dir
    )
