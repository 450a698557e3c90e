"""Staging models: parse timestamps, rename columns and add surrogate keys. No shuffles."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, concat_ws, count_if, expr, lit, lower, when

from kerbtime.functions.geo import is_latitude, is_longitude
from kerbtime.functions.keys import surrogate_key
from kerbtime.functions.text import quoted
from kerbtime.functions.times import parse_time
from kerbtime.operators.planning import fail_where
from kerbtime.schemas import WEATHER_TIME_COLUMN, WEATHER_VARIABLES

ZERO_CELSIUS_IN_KELVIN = 273.15

# Source fields that identify a route (one variant of a line), mapped to their staged names.
ROUTE_FIELDS = {
    "published_line_name": "bus_line_name",
    "direction_ref": "bus_line_direction",
    "origin_name": "bus_line_origin",
    "destination_name": "bus_line_destination",
}
ROUTE_COLUMNS = tuple(ROUTE_FIELDS.values())
TIME_FIELDS = {
    "recorded_at_time": "record_date_time",
    "expected_arrival_time": "expected_arrival_date_time",
    "scheduled_arrival_time": "scheduled_arrival_date_time",
}
_POSITION_FIELDS = {
    "vehicle_location_longitude": "vehicle_lon",
    "vehicle_location_latitude": "vehicle_lat",
}
_RENAMED_FIELDS = {
    **ROUTE_FIELDS,
    "next_stop_point_name": "bus_stop_name",
    "arrival_proximity_text": "bus_status",
}
STAGED_COLUMNS = (
    "record_id",
    *TIME_FIELDS.values(),
    "bus_line_id",
    *ROUTE_COLUMNS,
    "vehicle_lon",
    "vehicle_lat",
    "bus_stop_id",
    "bus_stop_name",
    "bus_status",
)

# The staged column that holds each weather variable's reading.
READING_COLUMNS = {
    "temperature": "temperature",
    "humidity": "humidity",
    "weather_description": "weather",
}


@cache
def route_and_stop_ids() -> dict[str, Column]:
    """Build the `bus_line_id` and `bus_stop_id` keys from staged route columns and stop name."""
    return {
        "bus_line_id": surrogate_key(*ROUTE_COLUMNS),
        "bus_stop_id": surrogate_key(*ROUTE_COLUMNS, "bus_stop_name"),
    }


def stage_bus_records(
    records: DataFrame,
    keep: Sequence[str] = (),
    strict: bool = False,
    observation: Observation | str | None = None,
) -> DataFrame:
    """Return one staged row per record, with the source columns in `keep` appended.

    Unparseable timestamps and invalid positions become null, or fail the job if `strict` is set.
    An `observation` receives the row counts `unreadable_times` and `impossible_positions`.
    """
    df = records.withColumnsRenamed(_RENAMED_FIELDS).withColumns(_computed_columns())
    if observation is not None:
        df = df.observe(
            observation,
            count_if(_has_unparseable_time()).alias("unreadable_times"),
            count_if(~_has_valid_position()).alias("impossible_positions"),
        )
    if strict:
        time_error = concat_ws(" | ", lit("unreadable time"), *TIME_FIELDS)
        position_error = concat_ws(" | ", lit("impossible position"), *_POSITION_FIELDS)
        df = fail_where(df, _has_unparseable_time(), time_error)
        df = fail_where(df, ~_has_valid_position(), position_error)
    return df.selectExpr(*STAGED_COLUMNS, *keep)


@cache
def _computed_columns() -> dict[str, Column]:
    is_valid = _has_valid_position()
    return {
        "record_id": surrogate_key("recorded_at_time", *ROUTE_COLUMNS, "vehicle_ref"),
        **route_and_stop_ids(),
        **{target: parse_time(source) for source, target in TIME_FIELDS.items()},
        **{
            target: when(is_valid, col(source))
            for source, target in _POSITION_FIELDS.items()
        },
    }


def _has_valid_position() -> Column:
    lon, lat = _POSITION_FIELDS
    return is_longitude(lon) & is_latitude(lat)


def _has_unparseable_time() -> Column:
    conditions = (
        f"{source} IS NOT NULL AND {target} IS NULL"
        for source, target in TIME_FIELDS.items()
    )
    return expr(" OR ".join(conditions))


def get_city_columns(wide_df: DataFrame) -> list[str]:
    """Return the city columns of a wide weather table: all columns except the timestamp."""
    return [name for name in wide_df.columns if name != WEATHER_TIME_COLUMN]


def unpivot_cities(
    wide_df: DataFrame, reading_type: str, cities: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot city columns into rows of raw time, `record_date_time`, `city` and `reading`.

    Null readings are preserved. Passing `cities` (case-insensitive) prunes the scan to those
    columns, which filtering the result would not do. Cities absent from the table produce no rows.
    """
    requested = None if cities is None else {city.lower() for city in cities}
    city_columns = [
        quoted(city)
        for city in get_city_columns(wide_df)
        if requested is None or city.lower() in requested
    ]
    reading_exprs = [
        f"CAST({city} AS {reading_type}) AS {city}" for city in city_columns
    ]
    if not reading_exprs:
        wide_df, reading_exprs = wide_df.limit(0), [
            f"CAST(NULL AS {reading_type}) AS nowhere"
        ]
    return (
        wide_df.selectExpr(WEATHER_TIME_COLUMN, *reading_exprs)
        .withColumn("record_date_time", parse_time(WEATHER_TIME_COLUMN))
        .unpivot([WEATHER_TIME_COLUMN, "record_date_time"], None, "city", "reading")
    )


def filter_by_city(staged_weather: DataFrame, city: str) -> DataFrame:
    """Filter staged readings to one city, ignoring case because cities come from column names."""
    return staged_weather.filter(lower("city") == city.lower())


def stage_weather(
    wide_df: DataFrame, variable: str, cities: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot a wide weather table to id, time, city and reading, with temperatures in Celsius."""
    reading = col("reading")
    if variable == "temperature":
        reading -= ZERO_CELSIUS_IN_KELVIN
    return unpivot_cities(wide_df, WEATHER_VARIABLES[variable], cities).select(
        surrogate_key(WEATHER_TIME_COLUMN, "city").alias("record_id"),
        "record_date_time",
        "city",
        reading.alias(READING_COLUMNS[variable]),
    )
