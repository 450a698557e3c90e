"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SOURCE_TABLES = (
    "bus_records",
    "bus_feed",
    "bus_csv_lines",
    "temperature",
    "humidity",
    "weather_description",
    "weather_csv_lines",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = _normalize_and_sort(result.toArrow())
    expected = _normalize_and_sort(run_sql(query, data_dir))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-7, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n  Spark  {actual_row}\n  DuckDB {expected_row}"
            )


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    """Strip time zones and sort rows by the non-float columns, then the rounded float columns."""
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    non_float_cols = {
        name: c for name, c in columns.items() if not pa.types.is_floating(c.type)
    }
    rounded_cols = {
        name: pc.round(c, 6)
        for name, c in columns.items()
        if name not in non_float_cols
    }
    sort_keys = pa.table({**non_float_cols, **rounded_cols})
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(indices)
