"""Timestamp parsing, arithmetic and calendar helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    floor,
    get,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
    weekday,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Abbreviated weekday names for day-of-week values 1 to 7.
WEEKDAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def parse_time(col_name: str) -> Column:
    """Parse a string column strictly as 'YYYY-MM-DD HH:MM:SS'. Other values become null.

    The cast validates the date. The regex rejects unpadded fields, a 'T' separator, time zones and
    surrounding whitespace, which the cast alone would accept.
    """
    well_formed = f"{col_name} RLIKE r'{_TIME_PATTERN}'"
    return expr(
        f"CASE WHEN {well_formed} THEN try_cast({col_name} AS TIMESTAMP_LTZ) END"
    )


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as `parse_time` expects it, dropping fractional seconds."""
    return date_format(timestamp, TIME_FORMAT)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add `seconds` to a timestamp, dropping fractional seconds."""
    return timestamp_seconds(unix_seconds(timestamp) + seconds)


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(time_bucket_index(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month as a date."""
    return trunc(timestamp, "month")


def month_name(date: Column | str) -> Column:
    """Return the abbreviated month name, 'Jan' to 'Dec'."""
    return date_format(date, "MMM")


def weekday_name(day_of_week: Column) -> Column:
    """Map day-of-week values 1 to 7 to 'Sun' to 'Sat'. Other values become null."""
    return get(lit(list(WEEKDAY_NAMES)), day_of_week - 1)


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= 5
