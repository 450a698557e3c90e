"""DuckDB reference queries giving expected test results for ingestion, build and maintenance jobs."""

from kerbtime.models import sql as models
from kerbtime.models.sql import (
    ARRIVALS,
    DELAY_COLUMNS,
    RECORD_MONTH,
    STAGED,
    null_if_missing_sql,
    parse_time_sql,
)
from kerbtime.schemas import BUS_FIELDS

_FIELD_NAMES = ", ".join(BUS_FIELDS)

_SPLIT_LINE = """list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END)"""

_BUS_LINES = f"""
SELECT *, {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(BUS_FIELDS, 1))}
FROM (SELECT *, {_SPLIT_LINE} AS fields FROM bus_csv_lines WHERE line_no > 1)"""

LOADED_BUS_ROWS = models.cleaned_rows_sql(
    f"FROM ({_BUS_LINES}) WHERE len(fields) <= 17", keep="file_name"
)

INGEST_BUS_FILES = f"SELECT {_FIELD_NAMES} FROM ({LOADED_BUS_ROWS})"

INGEST_BUS_MONTHS = f"""
SELECT *, (sum(rows_loaded) OVER (ORDER BY call_no))::BIGINT AS table_rows
FROM (
    SELECT call_no, file_month,
        (SELECT count(DISTINCT file_name) FROM bus_csv_lines WHERE file_name[:8] = prefix)
            AS file_count,
        (SELECT count(*) FROM ({LOADED_BUS_ROWS}) WHERE file_name[:8] = prefix) AS rows_loaded
    FROM (VALUES (1, 6, 'bus_1706'), (2, 6, 'bus_1706'), (2, 12, 'bus_1712'))
        calls(call_no, file_month, prefix))"""

INGEST_BUS_RESTART = f"""
SELECT f.file_name, count(r.file_name) AS rows_loaded,
    min(recorded_at_time)::TIMESTAMP AS first_recorded,
    max(recorded_at_time)::TIMESTAMP AS last_recorded
FROM (SELECT DISTINCT file_name FROM bus_csv_lines) f
LEFT JOIN ({LOADED_BUS_ROWS}) r ON r.file_name = f.file_name
GROUP BY ALL"""

INGEST_WEATHER_FILES = f"""
WITH lines AS (
    SELECT file_name[:-5] AS weather_variable, line_no, {_SPLIT_LINE} AS fields
    FROM weather_csv_lines
    WHERE file_name IN ('temperature.csv', 'humidity.csv', 'weather_description.csv')
        AND line_text <> ''),
cells AS (
    SELECT weather_variable, r.fields, h.fields AS header,
        unnest(generate_series(2, len(h.fields))) AS place
    FROM lines r JOIN lines h USING (weather_variable)
    WHERE h.line_no = 1 AND r.line_no > 1 AND len(r.fields) <= len(h.fields))
SELECT weather_variable, {null_if_missing_sql("fields[1]")} AS datetime_text,
    replace(header[place], ' ', '') AS city,
    CASE WHEN weather_variable <> 'weather_description'
        THEN {models.parse_decimal_sql("fields[place]")} END AS number_value,
    CASE WHEN weather_variable = 'weather_description'
        THEN {null_if_missing_sql("fields[place]")} END AS text_value
FROM cells"""

CSV_LINE_QUARANTINE = f"""
SELECT file_name, line_no,
    CASE WHEN line_text = '' THEN 'blank'
        WHEN len(fields) > 17 THEN 'too_many_fields'
        WHEN {null_if_missing_sql("recorded_at_time")} IS NULL THEN 'no_recorded_time'
        WHEN {null_if_missing_sql("scheduled_arrival_time")} IS NULL THEN 'no_scheduled_time'
        WHEN {parse_time_sql("recorded_at_time")} IS NULL THEN 'bad_recorded_time'
        WHEN NOT {models.IS_CLOCK} THEN 'bad_clock' END AS reason,
    if(line_text = '', 0, len(fields))::INT AS field_count, line_text
FROM ({_BUS_LINES}) WHERE reason IS NOT NULL"""


def _model_stats_sql(
    model_name: str, layer: str, model_sql: str, time_col: str, delay_col: str = "NULL"
) -> str:
    return f"""
SELECT '{model_name}' AS model_name, '{layer}' AS layer, count(*) AS row_count,
    min({time_col}::TIMESTAMP) AS first_time, max({time_col}::TIMESTAMP) AS last_time,
    sum({delay_col}::BIGINT)::BIGINT AS delay_sum
FROM ({model_sql})"""


_TIME_COLUMN = "record_date_time"
BUILD_WAREHOUSE = " UNION ALL ".join(
    [
        _model_stats_sql("stage_bus_records", "staging", STAGED, _TIME_COLUMN),
        _model_stats_sql(
            "stage_temperature", "staging", models.STAGE_TEMPERATURE, _TIME_COLUMN
        ),
        _model_stats_sql(
            "stage_humidity", "staging", models.STAGE_HUMIDITY, _TIME_COLUMN
        ),
        _model_stats_sql(
            "stage_weather_description",
            "staging",
            models.STAGE_WEATHER_DESCRIPTION,
            _TIME_COLUMN,
        ),
        _model_stats_sql(
            "stop_locations", "intermediate", models.STOP_LOCATIONS, "NULL"
        ),
        _model_stats_sql(
            "arrival_delays", "intermediate", ARRIVALS, _TIME_COLUMN, "delay_seconds"
        ),
        _model_stats_sql(
            "city_weather_hourly",
            "intermediate",
            models.CITY_WEATHER_HOURLY,
            _TIME_COLUMN,
        ),
        _model_stats_sql(
            "delay_facts", "marts", models.DELAY_FACTS, _TIME_COLUMN, "delay_seconds"
        ),
        _model_stats_sql(
            "mart_line_stop_weekday",
            "marts",
            models.MART_LINE_STOP_WEEKDAY,
            "date_month",
        ),
        _model_stats_sql(
            "mart_line_weather", "marts", models.MART_LINE_WEATHER, "date_month"
        ),
    ]
)


def _loaded_weather_sql(variable: str) -> str:
    value_col = "text_value" if variable == "weather_description" else "number_value"
    return f"""
SELECT datetime_text AS datetime, {value_col} AS newyork FROM ({INGEST_WEATHER_FILES})
WHERE weather_variable = '{variable}' AND city = 'NewYork'"""


_VARIABLES = ("temperature", "humidity", "weather_description")
_LOADED_STAGED = models.staged_rows_sql(LOADED_BUS_ROWS)

FILES_TO_MARTS = models.weather_mart_sql(
    models.delay_facts_sql(
        models.arrivals_sql(_LOADED_STAGED),
        models.city_weather_sql(*map(_loaded_weather_sql, _VARIABLES)),
        models.stop_locations_sql(_LOADED_STAGED),
    )
)

_REFRESHED_STAGED = models.staged_rows_sql(f"""
SELECT {_FIELD_NAMES} FROM bus_records
UNION ALL {INGEST_BUS_FILES} WHERE starts_with(file_name, 'bus_1711')""")
_REFRESHED_STOPS = models.stop_locations_sql(_REFRESHED_STAGED)
_REFRESHED_WEATHER = models.city_weather_sql(
    *(
        f"SELECT datetime, newyork FROM {name} UNION ALL {_loaded_weather_sql(name)}"
        for name in _VARIABLES
    )
)
_REFRESHED_DELAYS = f"""
{models.ARRIVAL_DELAYS}
UNION ALL
SELECT {DELAY_COLUMNS} FROM ({models.arrivals_sql(_REFRESHED_STAGED)})
WHERE record_date_time >= (SELECT max(record_date_time) FROM ({ARRIVALS}))
    OR NOT EXISTS ({ARRIVALS})"""

MONTHLY_REFRESH_RUN = models.stop_weekday_mart_sql(
    models.delay_facts_sql(_REFRESHED_DELAYS, _REFRESHED_WEATHER, _REFRESHED_STOPS),
    _REFRESHED_STOPS,
)

DELAYS_INCREMENTAL_APPEND = f"""
WITH arrivals AS MATERIALIZED ({ARRIVALS}),
runs AS (
    SELECT r.load_no AS run_load_no, count(a.load_no) AS stored, max(record_date_time) AS mark
    FROM (SELECT DISTINCT load_no FROM bus_records) r
    LEFT JOIN arrivals a ON a.load_no < r.load_no GROUP BY ALL)
SELECT {DELAY_COLUMNS}, run_load_no
FROM arrivals JOIN runs ON load_no <= run_load_no AND (stored = 0 OR record_date_time >= mark)"""

DELAYS_MONTH_REPLACE = f"""
SELECT {DELAY_COLUMNS}, {RECORD_MONTH} AS date_month,
    max(load_no) OVER (PARTITION BY {RECORD_MONTH}) AS written_by_load
FROM ({ARRIVALS})"""

DELAYS_UPSERT_LATEST = f"""
SELECT record_id, bus_stop_id, record_date_time, delay_seconds, load_no,
    min(load_no) OVER (PARTITION BY record_id, bus_stop_id) AS first_load_no
FROM ({ARRIVALS})
QUALIFY row_number() OVER (
    PARTITION BY record_id, bus_stop_id ORDER BY load_no DESC, delay_seconds DESC) = 1"""

BACKFILL_MISSING_MONTH = f"""
SELECT {RECORD_MONTH} AS date_month, bus_line_id, count(*) FILTER (was_stored) AS arrivals_before,
    count(*) AS arrivals_after, avg(delay_seconds) AS average_delay
FROM (
    SELECT {DELAY_COLUMNS}, true AS was_stored FROM ({ARRIVALS})
    UNION ALL
    SELECT {DELAY_COLUMNS}, false FROM ({models.arrivals_sql(_LOADED_STAGED)})
    WHERE starts_with(file_name, 'bus_1706'))
GROUP BY ALL"""

STOP_LOCATIONS_INCREMENTAL = f"""
SELECT bus_stop_id, bus_line_id, bus_stop_name, load_no AS valid_from_load,
    lead(load_no) OVER stop AS valid_to_load, (sum(n) OVER stop)::BIGINT AS positions,
    degrees(atan2(sum(y) OVER stop, sum(x) OVER stop)) AS stop_lon,
    degrees(atan2(sum(z) OVER stop, sqrt(pow(sum(x) OVER stop, 2) + pow(sum(y) OVER stop, 2))))
        AS stop_lat
FROM (
    SELECT bus_stop_id, bus_line_id, bus_stop_name, load_no, count(vehicle_lon) AS n,
        sum(cos(radians(vehicle_lat)) * cos(radians(vehicle_lon))) AS x,
        sum(cos(radians(vehicle_lat)) * sin(radians(vehicle_lon))) AS y,
        sum(sin(radians(vehicle_lat))) AS z
    FROM ({STAGED}) WHERE bus_status = 'at stop' GROUP BY ALL)
WINDOW stop AS (PARTITION BY bus_stop_id, bus_line_id, bus_stop_name ORDER BY load_no)"""

MART_INCREMENTAL_REFRESH = f"""
SELECT load_no, date_month, bus_line_id, weather, (sum(n) OVER cell)::BIGINT AS arrivals,
    sum(total) OVER cell / sum(n) OVER cell AS average_delay,
    (sum(total) OVER cell - total) / nullif(sum(n) OVER cell - n, 0) AS previous_average
FROM (
    SELECT load_no, date_month, bus_line_id, weather, count(*) AS n, sum(delay_seconds) AS total
    FROM ({models.DATED_ARRIVALS}) a
    JOIN ({models.CITY_WEATHER_HOURLY}) w
        ON w.record_date_time = date_trunc('hour', a.record_date_time)
    GROUP BY ALL)
WINDOW cell AS (PARTITION BY date_month, bus_line_id, weather ORDER BY load_no)"""

DEDUPE_LOADED_RECORDS = f"""
SELECT {_FIELD_NAMES}, count(*) AS copies, min(load_no) AS first_load_no
FROM bus_records GROUP BY ALL"""

# Assumes each month partition is smaller than the target file size.
COMPACT_DELAYS_TABLE = f"""
SELECT {RECORD_MONTH} AS date_month, bus_line_id, count(*) AS arrivals,
    sum(delay_seconds)::BIGINT AS delay_sum, 1::BIGINT AS month_files
FROM ({ARRIVALS}) GROUP BY ALL"""
