"""Date inference for scheduled clock times.

The timetable provides a time of day but no date. After midnight, some lines continue past 24 hours
('25:10:00') while others wrap around ('01:10:00'), so the date is inferred from the recording time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from kerbtime.functions.times import DAY_SECONDS, HOUR_SECONDS

# A scheduled time further than this from the recording time is shifted by one day.
DEFAULT_TOLERANCE_HOURS = 12

_CLOCK_PATTERN = r"\A\d{1,3}:[0-5]\d:[0-5]\d(?:\.\d+)?\z"


def is_clock(column: str) -> Column:
    """Check whether a string matches H:MM:SS, with 1-3 hour digits and an optional fraction."""
    return col(column).rlike(_CLOCK_PATTERN)


def parse_clock(column: str) -> Column:
    """Parse a clock time to a struct of integer `seconds` since midnight and their `fraction`.

    Invalid input yields null.
    """
    mm_ss = f"substring_index({column}, ':', -2)"
    hours = f"try_cast(substring_index({column}, ':', 1) AS INT)"
    minutes, seconds = (f"try_cast(substr({mm_ss}, {pos}, 2) AS INT)" for pos in (1, 4))
    total = f"({hours} * 60 + {minutes}) * 60 + {seconds}"
    fraction = f"if(contains({column}, '.'), try_cast(substr({mm_ss}, 6) AS DOUBLE), 0)"
    return when(
        is_clock(column), expr(f"struct({total} AS seconds, {fraction} AS fraction)")
    )


def infer_day_offset(
    recorded_at: Column, clock: Column, tolerance_hours: float
) -> Column:
    """Return the day offset (-1, 0 or 1) of a parsed clock time from the recording date."""
    tolerance = tolerance_hours * HOUR_SECONDS
    diff_seconds = _second_of_day(recorded_at) - clock["seconds"]
    # Compare the fraction separately so it is not lost to floating-point rounding.
    too_early = clock["fraction"] < diff_seconds - tolerance
    too_late = clock["fraction"] > diff_seconds + tolerance
    return too_early.cast("int") - too_late.cast("int")


def clock_to_timestamp(
    recorded_at: Column, clock: Column, tolerance_hours: float = DEFAULT_TOLERANCE_HOURS
) -> Column:
    """Convert a parsed clock time to a whole-second timestamp near `recorded_at`.

    The result is null if either input is null.
    """
    midnight = unix_seconds(recorded_at) - _second_of_day(recorded_at)
    offset_seconds = infer_day_offset(recorded_at, clock, tolerance_hours) * DAY_SECONDS
    return timestamp_seconds(midnight + offset_seconds + clock["seconds"])


def _second_of_day(timestamp: Column) -> Column:
    return pmod(unix_seconds(timestamp), lit(DAY_SECONDS))
