"""Build source tables with extra edge-case rows. The malformed values are synthetic test data.

Fields are sampled from small value sets so that ties, id collisions and boundary values are common.
"""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kerbtime.schemas import BUS_FIELDS, WEATHER_VARIABLES
from tests.comparison import SOURCE_TABLES
from tests.samples import HEADER, after, to_csv_line, make_record, parse_utc

# (line, direction, origin, destination). The third and fourth routes map to the same id.
ROUTES = [
    ("T1", 0, "DEPOT", "HARBOUR"),
    ("t1 ", 1, 'THE "OLD", YARD', "CAFÉ 🚌"),
    ("X9", 0, "A-B", "C"),
    ("X9", 0, "A", "B-C"),
    ("X9", 0, "A", "B"),
    (None, None, None, None),
]
STOPS = [
    "CENTRAL INTERCHANGE",
    "D",
    "C-D",
    "back\\slash",
    " padded ",
    "ｚ",
    "𝒵",
    "",
    None,
]
STATUSES = (
    ["at stop"] * 6 + ["approaching"] * 3 + ["At Stop", "at stop ", "1 stop away", None]
)
GAPS = [0, 0, 1, 59, 60, 119, 120, 599, 600, 601, 1800, 1801, 3600, 3601]
DELAYS = [-43200, -61, -60, 0, 17, 300, 301, 640, 900, 25200, 43200]
POSITIONS = [
    (0.0, 0.0),
    (-73.9, 91.0),
    (181.0, 40.7),
    (None, 40.7),
    (math.nan, 40.7),
    (180.0, 0.5),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "NA",
    "pending",
    "2017-02-30 10:00:00",
    "2017-07-01 24:00:00",
    "2017-07-01 10:00:60",
    "2017-07-01T10:00:00",
    "2017-7-1 10:00:00",
    "2017-07-01 10:00:00 ",
    "2017-07-01 10:00:00.5",
]
EDGE_CASE_CLOCK_TIMES = [
    None,
    "nan",
    "tbd",
    "26:40",
    "7:05:09",
    "25:10:00.75",
    "049:00:00",
    "1000:00:00",
]
EDGE_CASE_NUMBERS = ["", "#N/A", "north", "1e2", "-.5", "4,5"]


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    """Copy the source tables from `sample_dir` to `output_dir`, appending edge-case rows."""
    rng = random.Random(7)
    edge_case_rows = {
        "bus_records": _generate_reports(rng, "2017-07-31 18:00:00", 900),
        "bus_feed": _generate_messages(rng),
        "bus_csv_lines": _generate_bus_csv_lines(rng),
        "weather_csv_lines": _generate_weather_csv_lines(),
        **{
            variable: _generate_weather_readings(variable)
            for variable in WEATHER_VARIABLES
        },
    }
    for name in SOURCE_TABLES:
        sample = pq.read_table(Path(sample_dir, f"{name}.parquet"))
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_case_rows[name], sample.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_reports(rng: random.Random, start: str, count: int) -> list[dict]:
    last_report_times = dict.fromkeys(
        ["V1", "v1", "V1 ", "W", "X", "Y", "", None], start
    )
    routes, rows = {}, []
    for _ in range(count):
        vehicle = rng.choice(list(last_report_times))
        recorded_at = last_report_times[vehicle] = after(
            last_report_times[vehicle], rng.choice(GAPS)
        )
        if vehicle not in routes or rng.random() < 0.15:
            routes[vehicle] = rng.choice(ROUTES)
        line, direction, origin, destination = routes[vehicle]
        stop_index = rng.randrange(len(STOPS))
        lon = -73.9 + stop_index * 3e-4 + rng.gauss(0, 1e-4)
        lat = 40.7 + rng.gauss(0, 1e-4)
        if rng.random() < 0.04:
            lon, lat = rng.choice(POSITIONS)
        row = make_record(
            recorded_at,
            rng.choice(DELAYS),
            published_line_name=line,
            direction_ref=direction,
            origin_name=origin,
            destination_name=destination,
            vehicle_ref=vehicle,
            vehicle_location_longitude=lon,
            vehicle_location_latitude=lat,
            next_stop_point_name=STOPS[stop_index],
            arrival_proximity_text=rng.choice(STATUSES),
            load_no=rng.choice([1, 2, 4]),
        )
        for field in (
            "recorded_at_time",
            "expected_arrival_time",
            "scheduled_arrival_time",
        ):
            if rng.random() < 0.04:
                row[field] = rng.choice(INVALID_TIMESTAMPS)
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 6])
        if rng.random() < 0.1:
            rows.append(
                {**row, "expected_arrival_time": after(recorded_at, -5), "load_no": 3}
            )
    return rows


def _generate_raw_reports(rng: random.Random, start: str, count: int) -> list[dict]:
    rows = []
    for report in _generate_reports(rng, start, count):
        row = {
            name: None if report[name] is None else str(report[name])
            for name in BUS_FIELDS
        }
        row["scheduled_arrival_time"] = (row["scheduled_arrival_time"] or "")[11:]
        if rng.random() < 0.05:
            row["scheduled_arrival_time"] = rng.choice(EDGE_CASE_CLOCK_TIMES)
        if rng.random() < 0.05:
            row[rng.choice(["direction_ref", "origin_lat"])] = rng.choice(
                EDGE_CASE_NUMBERS
            )
        rows.append(row)
    return rows


def _generate_messages(rng: random.Random) -> list[dict]:
    received_times = [
        "09-21 08:00:00",
        "10-01 01:59:59",
        "10-01 02:00:00",
        "10-09 00:00:00",
    ]
    return [
        {
            "feed_id": -message_no,
            "received_at": parse_utc(f"2017-{rng.choice(received_times)}"),
            **row,
        }
        for message_no, row in enumerate(
            _generate_raw_reports(rng, "2017-09-30 18:00:00", 600), start=1
        )
    ]


def _generate_bus_csv_lines(rng: random.Random) -> list[dict]:
    lines = [
        to_csv_line(row)
        for row in _generate_raw_reports(rng, "2017-11-30 20:00:00", 150)
    ]
    full_line = to_csv_line(
        {**dict.fromkeys(BUS_FIELDS, "1"), "recorded_at_time": "2017-06-01 10:00:00"}
    )
    lines += [
        "",
        ",",
        "," * 16,
        "," * 17,
        f"{full_line},",
        f"{full_line},1",
        full_line[:25],
        HEADER,
        "#N/A,1",
    ]
    files = {
        "bus_1711_odd.csv": [f"{full_line},first", *lines],
        "bus_1706 [100%]+é.csv": lines[::3],
        "bus_1712_empty.csv": [],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, data_lines in files.items()
        for line_no, line in enumerate([HEADER, *data_lines], start=1)
    ]


def _generate_weather_csv_lines() -> list[dict]:
    lines = [
        "",
        "2017-12-01 00:00:00",
        "NA,1,2",
        "2017-12-01 01:00:00" + ",7" * 99,
        'soon,"1,5",',
    ]
    return [
        {"file_name": f"{variable}.csv", "line_no": line_no, "line_text": line}
        for variable in WEATHER_VARIABLES
        for line_no, line in enumerate(lines, start=1_000_000)
    ]


def _generate_weather_readings(variable: str) -> list[dict]:
    values = (
        ["Fog ", "", None]
        if variable == "weather_description"
        else [-999.0, math.nan, None]
    )
    timestamps = [
        "2017-07-31 19:00:00",
        "2017-07-31 23:30:00",
        "2017-10-01 00:00:00",
        *INVALID_TIMESTAMPS,
    ]
    return [
        {"datetime": timestamp, "newyork": value}
        for timestamp in timestamps
        for value in values
    ]
