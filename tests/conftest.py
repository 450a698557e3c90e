"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from kerbtime.session import build_local_session
from tests.comparison import SOURCE_TABLES
from tests.odd_rows import write_edge_case_tables


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_local_session(
        8,
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory with the small tables plus boundary-value and edge-case rows."""
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for filename in (f"{name}.parquet" for name in SOURCE_TABLES):
        pq.write_table(
            pq.read_schema(Path(small_dir, filename)).empty_table(), folder / filename
        )
    return str(folder)
