"""DuckDB reference queries for testing the reports, written for clarity over performance."""

from kerbtime.models import sql as models
from kerbtime.models.sql import (
    ARRIVALS,
    DATED_ARRIVALS,
    WEEKDAY_NAME,
    metres_between,
    parse_time_sql,
)

FACTS = f"SELECT *, {models.RECORD_MONTH} AS date_month FROM ({models.DELAY_FACTS})"

_AVERAGE = "count(*) AS facts, avg(delay_seconds) AS average_delay"
_TRUNK_LINES_IN_JULY = (
    "date_month = DATE '2017-07-01' AND bus_line_name IN ('T1', 'T2', 'T3')"
)

DELAY_BY_LINE = f"SELECT bus_line_name, {_AVERAGE} FROM ({FACTS}) GROUP BY ALL"

DELAY_BY_WEEKDAY = f"""
SELECT day_of_week, {WEEKDAY_NAME} AS day_of_week_name, {_AVERAGE} FROM ({FACTS}) GROUP BY ALL"""

DELAY_BY_STOP = f"""
SELECT bus_line_name, bus_line_direction, bus_line_id, bus_stop_id, bus_stop_name, {_AVERAGE}
FROM ({FACTS}) GROUP BY ALL"""

DELAY_BY_WEATHER = f"""
SELECT weather, count(*) AS facts,
    count(DISTINCT date_trunc('hour', record_date_time)) AS hours_seen,
    avg(delay_seconds) AS average_delay
FROM ({FACTS}) GROUP BY ALL"""

DASHBOARD_SELECTION = f"""
FROM ({models.MART_LINE_STOP_WEEKDAY})
WHERE {_TRUNK_LINES_IN_JULY} AND bus_line_direction = 0 AND day_of_week BETWEEN 2 AND 6"""

WORST_LINES_BY_MONTH = f"""
SELECT date_month, (row_number() OVER (
        PARTITION BY date_month ORDER BY average_delay DESC, bus_line_name NULLS LAST
    ))::INT AS delay_rank, bus_line_name, facts, average_delay
FROM (SELECT date_month, bus_line_name, {_AVERAGE} FROM ({FACTS}) GROUP BY ALL)
QUALIFY delay_rank <= 10"""

SELECTED_LINES_BY_WEEKDAY = f"""
SELECT day_of_week, {WEEKDAY_NAME} AS day_of_week_name, {_AVERAGE}
FROM ({FACTS}) WHERE {_TRUNK_LINES_IN_JULY} GROUP BY ALL"""

DELAY_HOTSPOTS = f"""
SELECT bus_line_name, bus_stop_id, bus_stop_name, stop_lon, stop_lat, {_AVERAGE}
FROM ({FACTS}) WHERE {_TRUNK_LINES_IN_JULY} AND stop_lon IS NOT NULL GROUP BY ALL"""

DELAY_METRIC_BY_GRAIN = f"""
SELECT grain, date_trunc(grain, record_date_time)::DATE AS period_start, bus_line_name,
    bus_line_direction, {_AVERAGE}
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({FACTS})) GROUP BY ALL"""

DASHBOARD_TOTALS = f"""
SELECT grouping(date_month, bus_line_name, bus_line_direction, day_of_week)::INT AS all_mask,
    date_month, bus_line_name, bus_line_direction, day_of_week, {_AVERAGE}
FROM ({FACTS}) GROUP BY CUBE (date_month, bus_line_name, bus_line_direction, day_of_week)
HAVING count(*) > 0"""

ON_TIME_PERFORMANCE = f"""
SELECT date_month, bus_line_name, count(*) AS arrivals,
    count(*) FILTER (delay_seconds < -60) AS early,
    count(*) FILTER (delay_seconds BETWEEN -60 AND 300) AS on_time,
    count(*) FILTER (delay_seconds > 300) AS late, on_time / arrivals AS on_time_share
FROM ({DATED_ARRIVALS}) GROUP BY date_month, bus_line_name"""

DELAY_PERCENTILES_BY_HOUR = f"""
SELECT bus_line_name, hour_of_day, arrivals, rising[(arrivals * 50 + 99) // 100] AS p50_delay,
    rising[(arrivals * 90 + 99) // 100] AS p90_delay,
    rising[(arrivals * 99 + 99) // 100] AS p99_delay
FROM (
    SELECT bus_line_name, hour(record_date_time)::INT AS hour_of_day, count(*) AS arrivals,
        list_sort(list(delay_seconds)) AS rising
    FROM ({DATED_ARRIVALS}) GROUP BY ALL)"""

DAILY_LINE_DELAY = f"""
SELECT bus_line_name, record_date, count(*) AS arrivals, sum(delay_seconds) AS total,
    sum(delay_seconds) / count(*) AS average_delay
FROM ({DATED_ARRIVALS}) GROUP BY ALL"""

ROLLING_LINE_DELAY = f"""
WITH days AS MATERIALIZED ({DAILY_LINE_DELAY})
SELECT d.bus_line_name, d.record_date, d.arrivals, d.average_delay,
    sum(w.arrivals)::BIGINT AS arrivals_7d, sum(w.total) / sum(w.arrivals) AS average_delay_7d
FROM days d JOIN days w ON w.bus_line_name IS NOT DISTINCT FROM d.bus_line_name
    AND w.record_date BETWEEN d.record_date - 6 AND d.record_date
GROUP BY ALL"""

MONTH_OVER_MONTH_DELAY = f"""
WITH months AS MATERIALIZED (
    SELECT bus_line_id, bus_stop_id, date_month, count(*) AS arrivals,
        avg(delay_seconds) AS average_delay
    FROM ({DATED_ARRIVALS}) GROUP BY ALL)
SELECT m.*, p.average_delay AS previous_average,
    m.average_delay - p.average_delay AS change_seconds
FROM months m LEFT JOIN months p ON p.bus_line_id = m.bus_line_id
    AND p.bus_stop_id = m.bus_stop_id AND p.date_month + INTERVAL 1 MONTH = m.date_month"""

UNUSUAL_LINE_DAYS = f"""
SELECT *, median(abs(average_delay - usual_delay)) OVER (PARTITION BY bus_line_name) AS spread,
    average_delay - usual_delay > 5 * spread AS unusual
FROM (
    SELECT bus_line_name, record_date, average_delay,
        median(average_delay) OVER (PARTITION BY bus_line_name) AS usual_delay
    FROM ({DAILY_LINE_DELAY}))"""

WEATHER_PENALTY_BY_LINE = f"""
WITH facts AS MATERIALIZED ({FACTS}),
clear AS (
    SELECT bus_line_name AS line, hour(record_date_time) AS hour_of_day,
        avg(delay_seconds) AS baseline
    FROM facts WHERE weather = 'sky is clear' GROUP BY ALL)
SELECT bus_line_name, weather, {_AVERAGE}, avg(baseline) AS baseline_delay,
    avg(delay_seconds - baseline) AS penalty_seconds
FROM facts JOIN clear
    ON line IS NOT DISTINCT FROM bus_line_name AND hour_of_day = hour(record_date_time)
WHERE weather <> 'sky is clear' GROUP BY ALL"""

_BOTH_VARY = "count(DISTINCT reading) > 1 AND count(DISTINCT delay_seconds) > 1"
DELAY_WEATHER_CORRELATION = f"""
SELECT bus_line_name, weather_variable, count(*) AS facts,
    CASE WHEN {_BOTH_VARY} THEN corr(delay_seconds, reading) END AS correlation,
    CASE WHEN {_BOTH_VARY} THEN regr_slope(delay_seconds, reading) END AS slope
FROM (
    SELECT *, unnest(['temperature', 'humidity']) AS weather_variable,
        unnest([temperature, humidity]) AS reading
    FROM ({FACTS}))
WHERE isfinite(reading) GROUP BY ALL"""


def _join_latest_reading_sql(table: str) -> str:
    return f"""
ASOF LEFT JOIN (
    SELECT {parse_time_sql("datetime")} AS read_at, max(newyork) AS reading
    FROM {table} WHERE newyork IS NOT NULL GROUP BY ALL
) {table} ON record_date_time >= {table}.read_at"""


def _null_if_stale_sql(table: str) -> str:
    is_recent = f"record_date_time <= {table}.read_at + INTERVAL 3 HOUR"
    return f"CASE WHEN {is_recent} THEN {table}.reading END"


DELAYS_WITH_LATEST_WEATHER = f"""
SELECT record_id, record_date_time, bus_stop_id, delay_seconds,
    {_null_if_stale_sql("temperature")} - 273.15 AS temperature, {_null_if_stale_sql("humidity")} AS humidity,
    {_null_if_stale_sql("weather_description")} AS weather
FROM ({ARRIVALS}) {_join_latest_reading_sql("temperature")} {_join_latest_reading_sql("humidity")}
{_join_latest_reading_sql("weather_description")}"""

DELAY_GRID_MAP = f"""
SELECT date_month, floor(vehicle_lon * 256)::INT AS cell_x, floor(vehicle_lat * 256)::INT AS cell_y,
    count(*) AS arrivals, avg(delay_seconds) AS average_delay,
    count(DISTINCT bus_line_name) AS line_count
FROM ({DATED_ARRIVALS}) WHERE vehicle_lon IS NOT NULL GROUP BY ALL"""

_LOCATED_STOPS = f"""
SELECT row_number() OVER () AS stop_no, s.*, coalesce(n, 0) AS n, total
FROM ({models.STOP_LOCATIONS}) s
LEFT JOIN (
    SELECT bus_stop_id, bus_line_id, count(*) AS n, sum(delay_seconds) AS total
    FROM ({ARRIVALS}) GROUP BY ALL) USING (bus_stop_id, bus_line_id)
WHERE stop_lon IS NOT NULL"""
_STOP_DISTANCE = metres_between("a.stop_lon", "a.stop_lat", "b.stop_lon", "b.stop_lat")

STOP_NEIGHBOURHOOD_DELAY = f"""
WITH stops AS MATERIALIZED ({_LOCATED_STOPS})
SELECT a.bus_stop_id, a.bus_line_id, a.bus_stop_name, a.total / a.n AS average_delay,
    count(b.stop_no) AS neighbours, coalesce(sum(b.n), 0)::BIGINT AS neighbour_arrivals,
    sum(b.total) / sum(b.n) AS neighbour_delay
FROM stops a LEFT JOIN stops b ON a.bus_line_id <> b.bus_line_id AND {_STOP_DISTANCE} <= 250
GROUP BY ALL"""

PHYSICAL_STOP_CLUSTERS = f"""
WITH RECURSIVE stops AS MATERIALIZED ({_LOCATED_STOPS}),
links AS MATERIALIZED (
    SELECT a.stop_no AS source, b.stop_no AS target
    FROM stops a JOIN stops b ON {_STOP_DISTANCE} <= 40),
reach(origin, reached) AS (
    SELECT stop_no, stop_no FROM stops
    UNION SELECT origin, target FROM reach JOIN links ON source = reached)
SELECT a.bus_stop_id, a.bus_line_id, a.bus_stop_name, min(b.bus_stop_id) AS place_id,
    count(*) AS place_stops, sum(b.total) / sum(b.n) AS place_delay
FROM reach JOIN stops a ON a.stop_no = origin JOIN stops b ON b.stop_no = reached
GROUP BY ALL"""

ROUTE_DELAY_PROFILE = f"""
WITH offsets AS (
    SELECT bus_line_id, bus_stop_id, date_diff('second',
        min(min(record_date_time)) OVER (PARTITION BY vehicle_ref, trip_no), min(record_date_time)
    ) AS seconds
    FROM ({models.TRIP_REPORTS}) GROUP BY vehicle_ref, trip_no, bus_line_id, bus_stop_id)
SELECT bus_line_id, bus_stop_id, (row_number() OVER (
        PARTITION BY bus_line_id ORDER BY median_offset_seconds, bus_stop_id))::INT AS stop_order,
    trips, median_offset_seconds, average_delay
FROM (
    SELECT bus_line_id, bus_stop_id, count(*) AS trips,
        list_sort(list(seconds))[(count(*) + 1) // 2] AS median_offset_seconds
    FROM offsets GROUP BY ALL)
LEFT JOIN (
    SELECT bus_line_id, bus_stop_id, avg(delay_seconds) AS average_delay
    FROM ({ARRIVALS}) GROUP BY ALL) USING (bus_line_id, bus_stop_id)"""

SEGMENT_DELAY_GAIN = f"""
SELECT later.bus_line_id, earlier.bus_stop_id AS from_stop_id, later.bus_stop_id AS to_stop_id,
    count(*) AS hops, avg(travel_seconds) AS average_travel_seconds,
    avg(date_diff('second', earlier.scheduled_at, later.scheduled_at)) AS average_scheduled_seconds,
    avg(later.delay_seconds - earlier.delay_seconds) AS average_delay_gain
FROM ({models.HOPS}) GROUP BY ALL"""

STOP_HEADWAYS = f"""
SELECT bus_line_id, bus_stop_id, count(*) AS headways, avg(gap) AS average_headway,
    count(*) FILTER (gap < 120) AS bunched, sum(gap * gap) / nullif(2 * sum(gap), 0) AS average_wait
FROM (
    SELECT *, date_diff('second', lag(arrived_at) OVER (
        PARTITION BY bus_line_id, bus_stop_id ORDER BY arrived_at), arrived_at) AS gap
    FROM ({models.STOP_VISITS}))
WHERE gap <= 3600 GROUP BY ALL"""

SEGMENT_OVERRUNS = f"""
SELECT earlier.bus_line_id AS bus_line_id, earlier.bus_stop_id AS from_stop_id,
    later.bus_stop_id AS to_stop_id, (hour(earlier.arrived_at) // 4 * 4)::INT AS band_start_hour,
    count(*) AS hops,
    list(overrun ORDER BY overrun)[(count(*) * 50 + 99) // 100] AS p50_overrun_seconds,
    list(overrun ORDER BY overrun)[(count(*) * 85 + 99) // 100] AS p85_overrun_seconds
FROM (
    SELECT *,
        travel_seconds - date_diff('second', earlier.scheduled_at, later.scheduled_at) AS overrun
    FROM ({models.HOPS}))
GROUP BY 1, 2, 3, 4"""

TURNAROUND_RECOVERY = f"""
SELECT later.bus_line_id AS bus_line_id, count(*) AS turnarounds,
    avg(travel_seconds) AS average_layover_seconds,
    avg(earlier.delay_seconds) AS average_delay_before,
    avg(later.delay_seconds) AS average_delay_after,
    count(*) FILTER (earlier.delay_seconds > 300) AS came_in_late,
    count(*) FILTER (earlier.delay_seconds > 300 AND later.delay_seconds > 300) AS stayed_late
FROM ({models.SUCCESSIVE_VISITS})
WHERE earlier.bus_line_id <> later.bus_line_id AND travel_seconds <= 3600 GROUP BY ALL"""

STOP_EXCESS_WAIT = f"""
WITH timetable AS (
    SELECT *, epoch(scheduled_at - lag(scheduled_at) OVER (
        PARTITION BY bus_line_id, bus_stop_id ORDER BY scheduled_at, arrived_at)) AS planned
    FROM ({models.STOP_VISITS})),
spells AS (
    SELECT *, count(*) FILTER (planned > 3600) OVER (
        PARTITION BY bus_line_id, bus_stop_id ORDER BY scheduled_at) AS spell
    FROM timetable)
SELECT bus_line_id, bus_stop_id,
    sum(actual * actual) / nullif(2 * sum(actual), 0) AS actual_wait,
    sum(planned * planned) FILTER (planned <= 3600)
        / nullif(2 * sum(planned) FILTER (planned <= 3600), 0) AS scheduled_wait,
    actual_wait - scheduled_wait AS excess_wait
FROM (
    SELECT *, epoch(arrived_at - lag(arrived_at) OVER (
        PARTITION BY bus_line_id, bus_stop_id, spell ORDER BY arrived_at)) AS actual
    FROM spells)
GROUP BY bus_line_id, bus_stop_id HAVING scheduled_wait IS NOT NULL"""

MISSED_CONNECTIONS = f"""
WITH visits AS MATERIALIZED (
    SELECT row_number() OVER () AS visit, bus_line_id, bus_stop_name, min(bus_line_name) AS line,
        epoch(scheduled_arrival_date_time) AS due,
        epoch(min(record_date_time)) AS came, epoch(max(record_date_time)) AS went
    FROM ({models.arrivals_sql(models.TRACKED)})
    GROUP BY vehicle_ref, bus_line_id, bus_stop_id, bus_stop_name, scheduled_arrival_date_time)
SELECT bus_stop_name, from_line_id, to_line_id, count(*) AS connections,
    count(*) FILTER (margin < 0) AS missed,
    avg(planned) AS average_planned_seconds, avg(margin) AS average_margin_seconds
FROM (
    SELECT a.bus_stop_name, a.bus_line_id AS from_line_id, b.bus_line_id AS to_line_id,
        b.due - a.due AS planned, b.went - a.came AS margin
    FROM visits a JOIN visits b ON a.bus_stop_name = b.bus_stop_name AND a.line <> b.line
        AND b.due - a.due BETWEEN 120 AND 900
    QUALIFY row_number() OVER (PARTITION BY a.visit, b.bus_line_id ORDER BY b.due, b.went DESC) = 1)
GROUP BY ALL"""

ARRIVAL_ESTIMATE_ERROR = f"""
WITH reports AS MATERIALIZED ({models.TRACKED}),
estimates AS (
    SELECT *, (
        SELECT min(h.record_date_time) FROM reports h
        WHERE h.bus_status = 'at stop' AND h.vehicle_ref = e.vehicle_ref
            AND h.bus_stop_id = e.bus_stop_id
            AND date_diff('second', e.record_date_time, h.record_date_time) BETWEEN 0 AND 3600
    ) AS actual
    FROM reports e WHERE bus_status <> 'at stop' AND expected_arrival_date_time IS NOT NULL)
SELECT bus_line_name, (date_diff('second', record_date_time, actual) // 60)::INT AS lead_minutes,
    count(*) AS estimates,
    avg(date_diff('second', actual, expected_arrival_date_time)) AS mean_error,
    avg(abs(date_diff('second', actual, expected_arrival_date_time))) AS mean_absolute_error
FROM estimates WHERE actual IS NOT NULL GROUP BY ALL"""

PEAK_FLEET = f"""
WITH all_trips AS MATERIALIZED ({models.VEHICLE_TRIPS})
SELECT bus_line_id, date_trunc('month', started_at)::DATE AS date_month, count(*) AS trips,
    max(under_way) AS peak_trips, first(started_at ORDER BY under_way DESC, started_at) AS peak_at
FROM (
    SELECT *, (
        SELECT count(*) FROM all_trips o
        WHERE o.bus_line_id = t.bus_line_id AND t.started_at BETWEEN o.started_at AND o.ended_at
    ) AS under_way
    FROM all_trips t)
GROUP BY ALL"""

TRAVEL_TIMES_FROM_HUB = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT earlier.bus_stop_name AS source, later.bus_stop_name AS target,
        list_sort(list(travel_seconds))[(count(*) + 1) // 2] AS seconds
    FROM ({models.HOPS}) WHERE source IS NOT NULL AND target IS NOT NULL GROUP BY ALL),
best(place, cost) USING KEY (place) AS (
    SELECT 'CENTRAL INTERCHANGE', 0::BIGINT
    UNION ALL
    SELECT target, min(fresh.cost + seconds)
    FROM best fresh JOIN links ON source = fresh.place
    LEFT JOIN recurring.best known ON known.place = target
    WHERE known.cost IS NULL OR fresh.cost + seconds < known.cost GROUP BY target)
SELECT place AS bus_stop_name, cost AS travel_seconds
FROM (SELECT source AS place FROM links UNION SELECT target FROM links)
LEFT JOIN best USING (place)"""

APPROX_FREQUENT_LATE_STOPS = f"""
SELECT bus_stop_name, count(*) AS estimated_late, (sum(count(*)) OVER ())::BIGINT AS total_late
FROM ({ARRIVALS}) WHERE delay_seconds > 300 AND bus_stop_name IS NOT NULL
GROUP BY bus_stop_name QUALIFY 500 * estimated_late >= total_late"""
