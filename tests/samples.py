"""Builders for small test inputs. All bus lines, vehicles and stops in the tests are fictional."""

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbtime.schemas import BUS_FIELDS, BUS_FILE_HEADER, FEED_SCHEMA, RECORDS_SCHEMA
from kerbtime.sources.literals import create_local_df

HEADER = ",".join(BUS_FILE_HEADER)
NOON = "2017-04-03 12:00:00"


def parse_utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def after(timestamp: str, seconds: int) -> str:
    return str(datetime.fromisoformat(timestamp) + timedelta(seconds=seconds))


def make_record(at: str = NOON, delay: int = 0, **overrides) -> dict:
    """Build an ingested record for a bus that reaches its stop at `at`, `delay` seconds late."""
    return {
        "recorded_at_time": at,
        "direction_ref": 0,
        "published_line_name": "B1",
        "origin_name": "DEPOT",
        "origin_lat": 40.6,
        "origin_long": -74.0,
        "destination_name": "HARBOUR",
        "destination_lat": 40.8,
        "destination_long": -73.8,
        "vehicle_ref": "V1",
        "vehicle_location_latitude": 40.7,
        "vehicle_location_longitude": -73.9,
        "next_stop_point_name": "MARKET",
        "arrival_proximity_text": "at stop",
        "distance_from_stop": 5.0,
        "expected_arrival_time": at,
        "scheduled_arrival_time": after(at, -delay),
        "load_no": 1,
        **overrides,
    }


def make_raw_record(at: str = NOON, delay: int = 0, **overrides) -> dict:
    """Build a record in the source format: all strings, with no date on the scheduled time."""
    fields = {
        name: str(value)
        for name, value in make_record(at, delay).items()
        if name in BUS_FIELDS
    }
    return {**fields, "scheduled_arrival_time": after(at, -delay)[11:], **overrides}


def make_message(
    feed_id: int, at: str = NOON, delay: int = 0, received: str = "", **overrides
) -> dict:
    return {
        "feed_id": feed_id,
        "received_at": parse_utc(received or at),
        **make_raw_record(at, delay, **overrides),
    }


def to_csv_line(fields: Mapping[str, str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields[name] for name in BUS_FIELDS)
    return buffer.getvalue()


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


@contextmanager
def unreadable(folders: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in `folders` so that reading them fails."""
    originals = {
        file: file.read_bytes()
        for path in folders
        for file in Path(path).glob("*.parquet")
    }
    assert originals
    for file, content in originals.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in originals.items():
        file.write_bytes(content)


def make_df(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [[row[name] for name in columns] for row in rows], schema
    )


def make_records_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, rows, RECORDS_SCHEMA)


def make_feed_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, rows, FEED_SCHEMA)


def make_weather_dfs(
    spark: SparkSession, weather_by_hour: Mapping[str, str | None]
) -> dict[str, DataFrame]:
    """Build wide weather tables with the given New York descriptions, at 20 Celsius and 50% humidity."""

    def make_wide_df(reading_type: str, readings: Iterable) -> DataFrame:
        rows = [
            (hour, None, reading) for hour, reading in zip(weather_by_hour, readings)
        ]
        schema = f"datetime string, Boston {reading_type}, NewYork {reading_type}"
        return create_local_df(spark, rows, schema)

    return {
        "temperature": make_wide_df("double", [293.15] * len(weather_by_hour)),
        "humidity": make_wide_df("double", [50.0] * len(weather_by_hour)),
        "weather_description": make_wide_df("string", weather_by_hour.values()),
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with dates and timestamps cast to strings."""
    dtypes = dict(df.dtypes)
    select_exprs = [
        f"string(`{name}`)" if dtypes[name] in ("date", "timestamp") else f"`{name}`"
        for name in columns or df.columns
    ]
    rows = map(tuple, df.selectExpr(*select_exprs).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def great_circle_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the haversine distance in metres between two (lon, lat) positions."""
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )
