"""DuckDB reference queries for tests: each stream's expected output over all recorded data."""

from kerbtime.models import sql as models
from kerbtime.plans.sql import LOADED_BUS_ROWS

_CLEANED_MESSAGES = models.cleaned_rows_sql(
    "FROM bus_feed", keep="feed_id, received_at"
)
_STAGED_MESSAGES = models.staged_rows_sql(_CLEANED_MESSAGES)
_VEHICLE_MESSAGES = f"""
FROM ({models.with_delays_sql(_STAGED_MESSAGES)})
WHERE vehicle_ref IS NOT NULL AND record_date_time IS NOT NULL"""
_DEDUPLICATED_MESSAGES = models.staged_rows_sql(
    f"SELECT DISTINCT * EXCLUDE (feed_id, received_at) FROM ({_CLEANED_MESSAGES})"
)

FEED_ARRIVALS = models.arrivals_sql(_STAGED_MESSAGES)

STREAM_INGEST_FILES = LOADED_BUS_ROWS

STREAM_ARRIVAL_DELAYS = f"SELECT {models.DELAY_COLUMNS} FROM ({models.arrivals_sql(_DEDUPLICATED_MESSAGES)})"

STREAM_ENRICHED_DELAYS = models.delay_facts_sql(
    FEED_ARRIVALS, models.CITY_WEATHER_HOURLY, models.STOP_LOCATIONS, keep="feed_id,"
)

STREAM_DAILY_LINE_DELAY = f"""
SELECT record_date_time::DATE AS record_date, bus_line_name, count(*) AS arrivals,
    sum(delay_seconds)::BIGINT AS delay_sum, avg(delay_seconds) AS average_delay
FROM ({FEED_ARRIVALS}) WHERE received_at < record_date + INTERVAL 26 HOUR GROUP BY ALL"""

STREAM_MONTHLY_MART = f"""
SELECT {models.RECORD_MONTH} AS date_month, bus_line_id, bus_stop_id, day_of_week,
    count(*) AS arrivals, avg(delay_seconds) AS average_delay
FROM ({FEED_ARRIVALS}) GROUP BY ALL"""

STREAM_VEHICLE_STATUS = f"""
SELECT vehicle_ref, feed_id, record_date_time, bus_line_name, bus_stop_name, bus_status,
    vehicle_lon, vehicle_lat, last(delay_seconds IGNORE NULLS) OVER vehicle AS last_delay_seconds
FROM ({_VEHICLE_MESSAGES})
WINDOW vehicle AS (PARTITION BY vehicle_ref ORDER BY record_date_time, feed_id)
QUALIFY lead(feed_id) OVER vehicle IS NULL"""

STREAM_DELAY_ALERTS = f"""
SELECT bus_line_name, period_start, period_start + INTERVAL 30 MINUTE AS period_end,
    count(*) AS arrivals, avg(delay_seconds) AS average_delay
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, record_date_time) - to_minutes(unnest([0, 10, 20]))
        AS period_start
    FROM ({FEED_ARRIVALS}))
GROUP BY ALL HAVING arrivals >= 5 AND average_delay > 300"""

STREAM_VEHICLE_SESSIONS = f"""
SELECT vehicle_ref, min(record_date_time) AS started_at, max(record_date_time) AS ended_at,
    count(*) AS messages, avg(delay_seconds) AS average_delay
FROM (
    SELECT *, count(*) FILTER (silence > 1800) OVER (
        PARTITION BY vehicle_ref ORDER BY record_date_time) AS spell
    FROM (
        SELECT *, date_diff('second', lag(record_date_time) OVER (
            PARTITION BY vehicle_ref ORDER BY record_date_time), record_date_time) AS silence
        FROM ({_VEHICLE_MESSAGES})))
GROUP BY vehicle_ref, spell"""

STREAM_APPROACH_MATCHES = f"""
WITH messages AS MATERIALIZED ({_VEHICLE_MESSAGES})
SELECT a.feed_id, a.vehicle_ref, a.bus_stop_id, a.record_date_time AS approached_at,
    min(h.record_date_time) AS arrived_at,
    date_diff('second', min(h.record_date_time), min(a.expected_arrival_date_time)) AS error_seconds
FROM messages a LEFT JOIN messages h
    ON h.bus_status = 'at stop' AND h.vehicle_ref = a.vehicle_ref AND h.bus_stop_id = a.bus_stop_id
    AND date_diff('second', a.record_date_time, h.record_date_time) BETWEEN 0 AND 600
WHERE a.bus_status = 'approaching' GROUP BY ALL"""
