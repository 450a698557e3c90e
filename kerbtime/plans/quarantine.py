"""Quarantine bus CSV lines that are dropped on load or have invalid times, so they can be fixed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, from_csv, isnotnull, when

from kerbtime.functions.clock import is_clock
from kerbtime.functions.text import csv_field_count, is_missing
from kerbtime.functions.times import parse_time
from kerbtime.operators.planning import with_columns_once
from kerbtime.schemas import BUS_FIELDS, to_ddl
from kerbtime.sources.csv_files import CSV_DIALECT
from kerbtime.sources.table import Table

logger = logging.getLogger(__name__)


def find_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return invalid data lines with their `field_count` and the first matching `reason`.

    Ingestion drops lines matching the first four reasons and loads the rest with null timestamps.
    """
    line = col("line_text")
    is_blank = line.isNull() | (line == "")
    parsed_df = with_columns_once(
        lines_df.filter(col("line_no") > 1),
        fields=from_csv(line, to_ddl(dict.fromkeys(BUS_FIELDS, "string")), CSV_DIALECT),
        field_count=when(is_blank, 0).otherwise(csv_field_count(line)),
    ).select("*", "fields.recorded_at_time", "fields.scheduled_arrival_time")
    recorded_time_col = "recorded_at_time"
    scheduled_time_col = "scheduled_arrival_time"
    reason = (
        when(is_blank, "blank")
        .when(col("field_count") > len(BUS_FIELDS), "too_many_fields")
        .when(is_missing(recorded_time_col), "no_recorded_time")
        .when(is_missing(scheduled_time_col), "no_scheduled_time")
        .when(parse_time(recorded_time_col).isNull(), "bad_recorded_time")
        .when(~is_clock(scheduled_time_col), "bad_clock")
    )
    return parsed_df.select(
        "file_name", "line_no", reason.alias("reason"), "field_count", "line_text"
    ).filter(isnotnull("reason"))


def quarantine_lines(
    lines_df: DataFrame, quarantine_table: Table, counts_table: Table
) -> None:
    """Overwrite the tables with the invalid lines and their counts by file and reason."""
    quarantine_table.replace(find_invalid_lines(lines_df))
    by_file_and_reason = quarantine_table.read().groupBy("file_name", "reason")
    counts_table.replace(by_file_and_reason.agg(count("*").alias("lines")))
    logger.info(
        "quarantined lines are in %s, their counts in %s",
        quarantine_table.path,
        counts_table.path,
    )
