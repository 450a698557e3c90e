"""Readers for bus and weather CSV files.

Every field is read as a string, by position. A short record is padded with nulls; one with more
fields than the header is flagged `too_many_fields`, since its values are in the wrong columns.
"""

import csv
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, lower
from pyspark.sql.types import StringType, StructField, StructType

from kerbtime.functions.text import clean_column_names, csv_field_count, snake_case
from kerbtime.operators.planning import fail_where
from kerbtime.schemas import BUS_FILE_HEADER
from kerbtime.sources.landing import LandedFile, landed_file_name

# Quotes inside a quoted field are doubled; a backslash is an ordinary character.
CSV_DIALECT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_CORRUPT_RECORD_COLUMN = "_irregular_line"
_FILE_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "recursiveFileLookup": "true",
    # Spark keeps the raw line of a record with too few or too many fields, but only detects
    # such records when it parses every column, so column pruning is disabled.
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "columnPruning": "false",
}


def read_bus_files(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Read bus CSV files, returning `file_name`, the 17 string fields and `too_many_fields`."""
    reader = spark.read.schema(_build_string_schema(BUS_FILE_HEADER)).options(
        **_FILE_OPTIONS
    )
    return _select_bus_columns(reader.csv([file.path for file in files]))


def stream_bus_files(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream bus files from a landing folder, with the same schema as `read_bus_files`.

    The stream cannot extract archives, so it fails on any file without a .csv extension.
    """
    reader = spark.readStream.schema(_build_string_schema(BUS_FILE_HEADER)).options(
        **_FILE_OPTIONS
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_name = col("file_name")
    error_message = concat(
        lit("a stream reads only CSV files; use a load for "), file_name
    )
    return fail_where(
        _select_bus_columns(reader.csv(landing)),
        ~lower(file_name).endswith(".csv"),
        error_message,
    )


def read_weather_file(spark: SparkSession, file: LandedFile) -> DataFrame:
    """Read a wide weather file, taking column names from its header with spaces removed."""
    first_line = spark.read.text(file.path, recursiveFileLookup=True).first()
    if first_line is None:
        raise ValueError(f"{file.name} has no header")
    names = clean_column_names(next(csv.reader([first_line.value])), remove=" ")
    raw_df = (
        spark.read.schema(_build_string_schema(names))
        .options(**_FILE_OPTIONS)
        .csv(file.path)
    )
    return raw_df.select("*", _has_too_many_fields(len(names))).drop(
        _CORRUPT_RECORD_COLUMN
    )


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in (*names, _CORRUPT_RECORD_COLUMN)]
    )


@cache
def _has_too_many_fields(expected: int) -> Column:
    has_extra_fields = csv_field_count(col(_CORRUPT_RECORD_COLUMN)) > expected
    return coalesce(has_extra_fields, lit(False)).alias("too_many_fields")


def _select_bus_columns(raw_df: DataFrame) -> DataFrame:
    names = [
        snake_case(name) for name in clean_column_names(BUS_FILE_HEADER, remove=". ")
    ]
    return raw_df.withColumnsRenamed(dict(zip(BUS_FILE_HEADER, names))).select(
        landed_file_name().alias("file_name"), *names, _has_too_many_fields(len(names))
    )
