"""DuckDB SQL reference implementations of the audits, used by the tests."""

from kerbtime.models import sql as models
from kerbtime.models.sql import ARRIVALS, STAGED, parse_time_sql
from kerbtime.schemas import BUS_FIELDS, WEATHER_VARIABLES


def _validation_predicate(column: str) -> str:
    if column.endswith("_time"):
        return f"{parse_time_sql(column)} IS NOT NULL"
    if column.endswith(("_lat", "_latitude")):
        return f"{column} BETWEEN -90 AND 90"
    if column.endswith(("_long", "_longitude")):
        return f"{column} BETWEEN -180 AND 180"
    return "direction_ref IN (0, 1)" if column == "direction_ref" else "true"


SOURCE_COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
    count(DISTINCT {column}) AS distinct_count,
    count({column}) FILTER (NOT ({_validation_predicate(column)})) AS invalid_count
FROM bus_records""" for column in BUS_FIELDS)

_ROUTE = "published_line_name, direction_ref, origin_name, destination_name"
KEY_COLLISION_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{id_kind}' AS id_kind, {id_kind} AS id_value, count(DISTINCT ({fields})) AS variants,
    count(*) AS row_count
FROM ({STAGED}) GROUP BY ALL HAVING variants > 1"""
    for id_kind, fields in {
        "record_id": f"recorded_at_time, {_ROUTE}, vehicle_ref, next_stop_point_name",
        "bus_line_id": _ROUTE,
        "bus_stop_id": f"{_ROUTE}, next_stop_point_name",
    }.items()
)

FACTS_RECONCILIATION = f"""
SELECT record_date_time::DATE AS record_date, count(*) AS arrivals,
    count(*) FILTER (gives = 0) AS dropped, count(*) FILTER (gives > 1) AS multiplied,
    sum(gives)::BIGINT AS facts
FROM (
    SELECT record_date_time,
        (SELECT count(*) FROM ({models.CITY_WEATHER_HOURLY}) w
            WHERE w.record_date_time = date_trunc('hour', a.record_date_time))
        * (SELECT count(*) FROM ({models.STOP_LOCATIONS}) s WHERE s.bus_stop_id = a.bus_stop_id)
        AS gives
    FROM ({models.ARRIVAL_DELAYS}) a)
GROUP BY ALL"""

LATE_RECORD_AUDIT = f"""
WITH all_arrivals AS MATERIALIZED (SELECT load_no, record_id, record_date_time FROM ({ARRIVALS}))
SELECT load_no, high_water, count(*) AS arrivals, count(*) FILTER (lateness > 0) AS late_arrivals,
    count(*) FILTER (lateness > 0 AND resent) AS late_resent,
    max(lateness) FILTER (lateness > 0) AS max_lateness_seconds
FROM (
    SELECT *, date_diff('second', record_date_time, high_water) AS lateness
    FROM (
        SELECT *,
            (SELECT max(record_date_time) FROM all_arrivals WHERE load_no < a.load_no)
                AS high_water,
            EXISTS (FROM all_arrivals WHERE load_no < a.load_no AND record_id = a.record_id)
                AS resent
        FROM all_arrivals a))
GROUP BY ALL"""

CLOCK_REPAIR_AUDIT = f"""
SELECT hour(recorded_at)::INT AS hour_of_day, count(*) AS messages,
    count(*) FILTER (scheduled_at IS NULL) AS no_clock,
    count(*) FILTER (parts[1]::INT >= 24) AS past_midnight,
    count(*) FILTER (scheduled_at > on_same_day) AS moved_forward,
    count(*) FILTER (scheduled_at < date_trunc('second', on_same_day)) AS moved_back,
    count(*) FILTER (abs(date_diff('second', scheduled_at, recorded_at)) > 43200) AS still_far,
    count(*) FILTER (scheduled_at <> scheduled_at_7h) AS tolerance_sensitive
FROM ({models.scheduled_times_sql("FROM bus_feed")}) WHERE recorded_at IS NOT NULL GROUP BY ALL"""


def _build_coverage_query(table: str) -> str:
    return f"""(
WITH hours AS (
    SELECT city, epoch({parse_time_sql("datetime")})::BIGINT // 3600 AS hour_no,
        count(reading) AS readings, count(DISTINCT reading) AS different
    FROM ({models.unpivot_weather_sql(table)})
    WHERE datetime LIKE '%:00:00' AND hour_no IS NOT NULL GROUP BY ALL),
series AS (
    SELECT city, coalesce(max(hour_no) - min(hour_no) + 1, 0) AS span_hours,
        count(*) FILTER (readings > 0) AS covered_hours,
        count(*) FILTER (readings > 1) AS repeated_hours,
        count(*) FILTER (different > 1) AS conflicting_hours,
        list_sort(list_concat(
            [min(hour_no) - 1, max(hour_no) + 1], list(hour_no) FILTER (readings > 0))) AS posts
    FROM (SELECT column_name AS city FROM (DESCRIBE {table}) WHERE city <> 'datetime')
    LEFT JOIN hours USING (city) GROUP BY city)
SELECT '{table}' AS weather_variable, * EXCLUDE (posts),
    coalesce(list_max([posts[i + 1] - posts[i] - 1 FOR i IN range(1, len(posts))]), 0)
        AS longest_gap_hours
FROM series)"""


WEATHER_COVERAGE_AUDIT = " UNION ALL ".join(
    map(_build_coverage_query, WEATHER_VARIABLES)
)

POSITION_JUMPS = f"""
WITH moments AS (
    SELECT DISTINCT ON (vehicle_ref, record_date_time)
        vehicle_ref, record_date_time, vehicle_lon, vehicle_lat
    FROM ({models.TRACKED}) WHERE vehicle_lon IS NOT NULL ORDER BY ALL)
SELECT * EXCLUDE (prior),
    date_diff('second', prior.record_date_time, record_date_time) AS elapsed_seconds,
    {models.metres_between("prior.vehicle_lon", "prior.vehicle_lat", "vehicle_lon", "vehicle_lat")}
        AS distance_metres
FROM (
    SELECT *, lag(moments) OVER (PARTITION BY vehicle_ref ORDER BY record_date_time) AS prior
    FROM moments)
WHERE distance_metres > 100 + 40 * elapsed_seconds"""

DELAY_DEFINITION_GAP = f"""
SELECT bus_line_name, count(*) AS arrivals, avg(delay_seconds) AS expected_based_delay,
    avg(date_diff('second', scheduled_arrival_date_time, record_date_time)) AS recorded_based_delay,
    max(abs(date_diff('second', expected_arrival_date_time, record_date_time))) AS max_gap_seconds
FROM ({models.DATED_ARRIVALS}) GROUP BY ALL"""

MART_BIAS_AUDIT = f"""
SELECT m.date_month, m.bus_line_name, cells, zero_cells, coalesce(facts, 0) AS facts,
    mart_average, true_average, mart_average - true_average AS bias_seconds
FROM (
    SELECT date_month, bus_line_name, count(*) AS cells,
        count(*) FILTER (average_delay = 0) AS zero_cells, avg(average_delay) AS mart_average
    FROM ({models.MART_LINE_STOP_WEEKDAY}) GROUP BY ALL) m
LEFT JOIN (
    SELECT {models.RECORD_MONTH} AS date_month, bus_line_name, count(*) AS facts,
        avg(delay_seconds) AS true_average
    FROM ({models.DELAY_FACTS}) GROUP BY ALL) f
    ON f.date_month = m.date_month AND f.bus_line_name IS NOT DISTINCT FROM m.bus_line_name"""

FEED_LATENCY_AUDIT = f"""
SELECT recorded_at::DATE AS record_date, count(*) AS messages,
    list(latency ORDER BY latency)[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list(latency ORDER BY latency)[(count(*) * 99 + 99) // 100] AS p99_seconds,
    max(latency) AS max_seconds
FROM (
    SELECT {parse_time_sql("recorded_at_time")} AS recorded_at,
        date_diff('second', recorded_at, received_at) AS latency
    FROM bus_feed)
WHERE recorded_at IS NOT NULL GROUP BY record_date"""
