"""Pre-load cleaning that converts raw text fields into typed source table rows."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, concat, expr, isnotnull, lit, when

from kerbtime.functions.clock import (
    DEFAULT_TOLERANCE_HOURS,
    clock_to_timestamp,
    parse_clock,
)
from kerbtime.functions.text import parse_field
from kerbtime.functions.times import format_time, parse_time
from kerbtime.operators.planning import fail_where
from kerbtime.schemas import BUS_FIELDS, WEATHER_TIME_COLUMN

# A second, tighter tolerance, used to find scheduled times that are sensitive to this setting.
NARROW_TOLERANCE_HOURS = 7

_HAS_TIMES = "(recorded_at_time IS NOT NULL AND scheduled_arrival_time IS NOT NULL)"
_COUNTED_ROWS = {
    "kept": _HAS_TIMES,
    "without_times": f"NOT {_HAS_TIMES}",
    "unreadable_recorded_times": f"{_HAS_TIMES} AND recorded_at IS NULL",
    "unreadable_clocks": f"{_HAS_TIMES} AND clock IS NULL",
}


@dataclass(frozen=True)
class ClockRules:
    """Allowed gap between scheduled and recorded times, and whether an unparseable clock fails."""

    tolerance_hours: float = DEFAULT_TOLERANCE_HOURS
    strict: bool = False


def with_parsed_times(raw_df: DataFrame) -> DataFrame:
    """Add parsed `recorded_at` and `clock` columns, each null where parsing fails."""
    return raw_df.withColumns(
        {
            "recorded_at": parse_time("recorded_at_time"),
            "clock": parse_clock("scheduled_arrival_time"),
        }
    )


def with_scheduled_times(raw_df: DataFrame) -> DataFrame:
    """Apply `with_parsed_times` and resolve `clock` to `scheduled_at` and `scheduled_at_7h`."""
    recorded_at = col("recorded_at")
    clock = col("clock")
    return with_parsed_times(raw_df).withColumns(
        {
            "scheduled_at": clock_to_timestamp(recorded_at, clock),
            "scheduled_at_7h": clock_to_timestamp(
                recorded_at, clock, NARROW_TOLERANCE_HOURS
            ),
        }
    )


def clean_bus_rows(
    raw_df: DataFrame,
    rules: ClockRules = ClockRules(),
    observation: Observation | str | None = None,
) -> DataFrame:
    """Cast the 17 text fields and infer the scheduled time's date. Other columns pass through.

    Rows missing a recorded or scheduled time are dropped. Unparseable values become null, but an
    unparseable scheduled time fails the job in strict mode. If given, `observation` collects the
    counts `kept`, `without_times`, `unreadable_recorded_times` and `unreadable_clocks`.
    """
    df = with_parsed_times(raw_df.withColumns(_cast_fields()))
    if observation is not None:
        metrics = (
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in _COUNTED_ROWS.items()
        )
        df = df.observe(observation, *metrics)
    if rules.strict:
        message = concat(lit("unreadable scheduled clock: "), "scheduled_arrival_time")
        df = fail_where(df, expr(_COUNTED_ROWS["unreadable_clocks"]), message)
    cleaned_df = df.filter(_HAS_TIMES).withColumns(
        _format_time_columns(rules.tolerance_hours)
    )
    return cleaned_df.drop("recorded_at", "clock")


@cache
def _cast_fields() -> dict[str, Column]:
    return {
        name: parse_field(name, data_type) for name, data_type in BUS_FIELDS.items()
    }


@cache
def _format_time_columns(tolerance_hours: float) -> dict[str, Column]:
    scheduled_at = clock_to_timestamp(col("recorded_at"), col("clock"), tolerance_hours)
    return {
        "recorded_at_time": when(isnotnull("recorded_at"), col("recorded_at_time")),
        "scheduled_arrival_time": format_time(scheduled_at),
    }


def clean_weather_rows(raw_df: DataFrame, reading_type: str) -> DataFrame:
    """Cast the readings of a wide-format weather file. Timestamps remain strings until staging."""
    types = {
        **dict.fromkeys(raw_df.columns, reading_type),
        WEATHER_TIME_COLUMN: "string",
    }
    return raw_df.withColumns(
        {name: parse_field(name, data_type) for name, data_type in types.items()}
    )
