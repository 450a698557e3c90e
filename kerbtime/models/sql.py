"""Reference DuckDB SQL for the models over the source tables, used to test the Spark jobs."""

_MISSING = """('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None',
    '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
_ROUTE = ("published_line_name", "direction_ref", "origin_name", "destination_name")

IS_CLOCK = (
    r"regexp_full_match(scheduled_arrival_time, '\d{1,3}:[0-5]\d:[0-5]\d(\.\d+)?')"
)
WEEKDAY_NAME = "['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][day_of_week]"
RECORD_MONTH = "date_trunc('month', record_date_time)::DATE"
DELAY_COLUMNS = """record_id, record_date_time, day_of_week, bus_line_id, bus_line_name,
    bus_line_direction, bus_line_origin, bus_line_destination, bus_stop_id, delay_seconds"""


def parse_time_sql(text: str) -> str:
    """Build SQL that parses a timestamp, yielding null unless it round-trips to the same text."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END"
    )


def null_if_missing_sql(text: str) -> str:
    """Build SQL that replaces missing-value markers with null."""
    return f"CASE WHEN {text} NOT IN {_MISSING} THEN {text} END"


def parse_decimal_sql(text: str) -> str:
    """Build SQL that parses decimal text as a double, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[-+.0-9eE]+') THEN try_cast({text} AS DOUBLE) END"


def metres_between(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Build SQL for the great-circle (haversine) distance in metres."""
    return f"""2 * 6371000 * asin(least(1, sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
        * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"""


def _surrogate_key_sql(*fields: str) -> str:
    parts = (
        f"coalesce({field}::VARCHAR, '_dbt_utils_surrogate_key_null_')"
        for field in fields
    )
    return "md5(" + " || '-' || ".join(parts) + ")"


def _resolve_scheduled_time_sql(tolerance_hours: int) -> str:
    return f"""date_trunc('second', CASE
        WHEN recorded_at > on_same_day + INTERVAL {tolerance_hours} HOUR THEN on_same_day + INTERVAL 1 DAY
        WHEN recorded_at < on_same_day - INTERVAL {tolerance_hours} HOUR THEN on_same_day - INTERVAL 1 DAY
        ELSE on_same_day END)"""


def scheduled_times_sql(raw: str) -> str:
    """Build SQL that resolves scheduled times against the record date at both tolerances."""
    return f"""
SELECT *, {_resolve_scheduled_time_sql(12)} AS scheduled_at, {_resolve_scheduled_time_sql(7)} AS scheduled_at_7h
FROM (
    SELECT *, date_trunc('day', recorded_at)::TIMESTAMP + to_microseconds(
        (1e6 * (3600 * parts[1]::DOUBLE + 60 * parts[2]::DOUBLE + parts[3]::DOUBLE))::BIGINT
    ) AS on_same_day
    FROM (
        SELECT *, {parse_time_sql("recorded_at_time")} AS recorded_at,
            CASE WHEN {IS_CLOCK} THEN string_split(scheduled_arrival_time, ':') END AS parts
        FROM ({raw})))"""


def cleaned_rows_sql(raw: str, keep: str) -> str:
    """Build SQL that converts raw rows to the records schema, with the `keep` columns first."""
    return f"""
SELECT {keep},
    strftime(recorded_at, '%Y-%m-%d %H:%M:%S') AS recorded_at_time,
    CASE WHEN regexp_full_match(direction_ref, '[-+]?[0-9]+')
        THEN try_cast(direction_ref AS BIGINT) END AS direction_ref,
    {null_if_missing_sql("published_line_name")} AS published_line_name,
    {null_if_missing_sql("origin_name")} AS origin_name,
    {parse_decimal_sql("origin_lat")} AS origin_lat,
    {parse_decimal_sql("origin_long")} AS origin_long,
    {null_if_missing_sql("destination_name")} AS destination_name,
    {parse_decimal_sql("destination_lat")} AS destination_lat,
    {parse_decimal_sql("destination_long")} AS destination_long,
    {null_if_missing_sql("vehicle_ref")} AS vehicle_ref,
    {parse_decimal_sql("vehicle_location_latitude")} AS vehicle_location_latitude,
    {parse_decimal_sql("vehicle_location_longitude")} AS vehicle_location_longitude,
    {null_if_missing_sql("next_stop_point_name")} AS next_stop_point_name,
    {null_if_missing_sql("arrival_proximity_text")} AS arrival_proximity_text,
    {parse_decimal_sql("distance_from_stop")} AS distance_from_stop,
    {null_if_missing_sql("expected_arrival_time")} AS expected_arrival_time,
    strftime(scheduled_at, '%Y-%m-%d %H:%M:%S') AS scheduled_arrival_time
FROM ({scheduled_times_sql(raw)}) raw
WHERE raw.recorded_at_time NOT IN {_MISSING} AND raw.scheduled_arrival_time NOT IN {_MISSING}"""


def staged_rows_sql(records: str) -> str:
    """Build SQL that adds the staging columns to the source records."""
    has_valid_position = """vehicle_location_longitude BETWEEN -180 AND 180
        AND vehicle_location_latitude BETWEEN -90 AND 90"""
    return f"""
SELECT *,
    {_surrogate_key_sql("recorded_at_time", *_ROUTE, "vehicle_ref")} AS record_id,
    {parse_time_sql("recorded_at_time")} AS record_date_time,
    {parse_time_sql("expected_arrival_time")} AS expected_arrival_date_time,
    {parse_time_sql("scheduled_arrival_time")} AS scheduled_arrival_date_time,
    {_surrogate_key_sql(*_ROUTE)} AS bus_line_id,
    published_line_name AS bus_line_name, direction_ref AS bus_line_direction,
    origin_name AS bus_line_origin, destination_name AS bus_line_destination,
    CASE WHEN {has_valid_position} THEN vehicle_location_longitude END AS vehicle_lon,
    CASE WHEN {has_valid_position} THEN vehicle_location_latitude END AS vehicle_lat,
    {_surrogate_key_sql(*_ROUTE, "next_stop_point_name")} AS bus_stop_id,
    next_stop_point_name AS bus_stop_name, arrival_proximity_text AS bus_status
FROM ({records})"""


def with_delays_sql(staged: str) -> str:
    """Build SQL that adds the weekday to staged rows and the delay to those that are arrivals."""
    return f"""
SELECT *, (dayofweek(record_date_time) + 1)::INT AS day_of_week,
    CASE WHEN bus_status = 'at stop'
        THEN date_diff('second', scheduled_arrival_date_time, expected_arrival_date_time)
    END AS delay_seconds
FROM ({staged})"""


def arrivals_sql(staged: str) -> str:
    """Build SQL that selects staged rows with a non-null delay."""
    return f"FROM ({with_delays_sql(staged)}) WHERE delay_seconds IS NOT NULL"


def stop_locations_sql(staged: str) -> str:
    """Build SQL for the spherical centroid of each stop."""
    return f"""
SELECT bus_stop_id, bus_line_id, bus_stop_name,
    degrees(atan2(y, x)) AS stop_lon, degrees(atan2(z, sqrt(x * x + y * y))) AS stop_lat
FROM (
    SELECT bus_stop_id, bus_line_id, bus_stop_name,
        avg(cos(radians(vehicle_lat)) * cos(radians(vehicle_lon))) AS x,
        avg(cos(radians(vehicle_lat)) * sin(radians(vehicle_lon))) AS y,
        avg(sin(radians(vehicle_lat))) AS z
    FROM ({staged}) WHERE bus_status = 'at stop' GROUP BY ALL)"""


def city_weather_sql(temperature: str, humidity: str, description: str) -> str:
    """Build SQL that joins the `newyork` columns of the three wide tables on `datetime`."""
    return f"""
SELECT record_date_time, h.newyork AS humidity, t.newyork - 273.15 AS temperature,
    d.newyork AS weather
FROM (SELECT *, {parse_time_sql("datetime")} AS record_date_time FROM ({temperature})) t
JOIN ({humidity}) h USING (datetime)
JOIN ({description}) d USING (datetime)
WHERE record_date_time IS NOT NULL"""


def delay_facts_sql(arrivals: str, weather: str, stops: str, keep: str = "") -> str:
    """Build SQL that joins arrivals to hourly weather and stops."""
    return f"""
SELECT {keep} record_id, a.record_date_time, day_of_week, a.bus_line_id, bus_line_name,
    bus_line_direction, bus_line_origin, bus_line_destination, bus_stop_id, s.bus_stop_name,
    stop_lon, stop_lat, delay_seconds, weather, humidity, temperature
FROM ({arrivals}) a
JOIN ({stops}) s USING (bus_stop_id)
JOIN ({weather}) w ON w.record_date_time = date_trunc('hour', a.record_date_time)"""


def _monthly_means_sql(facts: str, dimensions: str) -> str:
    return f"""
WITH facts AS MATERIALIZED (SELECT *, {RECORD_MONTH} AS date_month FROM ({facts})),
months AS (
    SELECT generate_series(min(date_month), max(date_month), INTERVAL 1 MONTH) FROM facts),
padded AS (
    SELECT date_month, {dimensions}, delay_seconds FROM facts
    UNION ALL
    SELECT unnest((FROM months))::DATE, *, NULL FROM (SELECT DISTINCT {dimensions} FROM facts))
SELECT *, strftime(date_month, '%b') AS month_name
FROM (
    SELECT date_month, {dimensions}, coalesce(avg(delay_seconds), 0) AS average_delay
    FROM padded GROUP BY ALL)
JOIN (SELECT DISTINCT bus_line_id, bus_line_name, bus_line_direction FROM facts)
    USING (bus_line_id)"""


def stop_weekday_mart_sql(facts: str, stops: str) -> str:
    """Build SQL for monthly mean delay by route, stop and weekday, zero-filling missing months."""
    return f"""
SELECT date_month, month_name, day_of_week, {WEEKDAY_NAME} AS day_of_week_name, m.bus_line_id,
    bus_line_name, bus_line_direction, bus_stop_id, stop_lon, stop_lat, average_delay
FROM ({_monthly_means_sql(facts, "bus_line_id, bus_stop_id, day_of_week")}) m
JOIN ({stops}) USING (bus_stop_id)"""


def weather_mart_sql(facts: str) -> str:
    """Build SQL for monthly mean delay by route and weather, zero-filling missing months."""
    return f"""
SELECT date_month, month_name, bus_line_id, bus_line_name, weather, average_delay
FROM ({_monthly_means_sql(facts, "bus_line_id, weather")})"""


def unpivot_weather_sql(table: str) -> str:
    """Build SQL that unpivots a wide weather table into rows of datetime, city and reading."""
    return f"""
FROM {table} UNPIVOT INCLUDE NULLS (reading FOR city IN (COLUMNS(* EXCLUDE (datetime))))"""


def _staged_weather(table: str, reading_expr: str) -> str:
    return f"""
SELECT {_surrogate_key_sql("datetime", "city")} AS record_id, {parse_time_sql("datetime")} AS record_date_time,
    city, {reading_expr}
FROM ({unpivot_weather_sql(table)})"""


STAGED = staged_rows_sql("FROM bus_records")
ARRIVALS = arrivals_sql(STAGED)
DATED_ARRIVALS = f"""
SELECT *, record_date_time::DATE AS record_date, {RECORD_MONTH} AS date_month
FROM ({ARRIVALS}) WHERE record_date_time IS NOT NULL"""

CLEAN_FEED_ROWS = cleaned_rows_sql("FROM bus_feed", keep="feed_id")

REPAIR_SCHEDULED_TIMES = f"""
SELECT feed_id, recorded_at, scheduled_at, scheduled_at_7h
FROM ({scheduled_times_sql("FROM bus_feed")})"""

STAGE_BUS_RECORDS = f"""
SELECT record_id, record_date_time, expected_arrival_date_time, scheduled_arrival_date_time,
    bus_line_id, bus_line_name, bus_line_direction, bus_line_origin, bus_line_destination,
    vehicle_lon, vehicle_lat, bus_stop_id, bus_stop_name, bus_status
FROM ({STAGED})"""

STAGE_TEMPERATURE = _staged_weather("temperature", "reading - 273.15 AS temperature")
STAGE_HUMIDITY = _staged_weather("humidity", "reading AS humidity")
STAGE_WEATHER_DESCRIPTION = _staged_weather("weather_description", "reading AS weather")

STOP_LOCATIONS = stop_locations_sql(STAGED)
ARRIVAL_DELAYS = f"SELECT {DELAY_COLUMNS} FROM ({ARRIVALS})"
CITY_WEATHER_HOURLY = city_weather_sql(
    "FROM temperature", "FROM humidity", "FROM weather_description"
)

DELAY_FACTS = delay_facts_sql(ARRIVALS, CITY_WEATHER_HOURLY, STOP_LOCATIONS)
MART_LINE_STOP_WEEKDAY = stop_weekday_mart_sql(DELAY_FACTS, STOP_LOCATIONS)
MART_LINE_WEATHER = weather_mart_sql(DELAY_FACTS)

TRACKED = (
    f"FROM ({STAGED}) WHERE vehicle_ref IS NOT NULL AND record_date_time IS NOT NULL"
)

STOP_VISITS = f"""
SELECT vehicle_ref, bus_line_id, bus_stop_id, bus_stop_name,
    scheduled_arrival_date_time AS scheduled_at, min(record_date_time) AS arrived_at,
    date_diff('second', min(record_date_time), max(record_date_time)) AS dwell_seconds,
    count(DISTINCT record_date_time) AS reports,
    first(delay_seconds ORDER BY record_date_time, delay_seconds) AS delay_seconds
FROM ({arrivals_sql(TRACKED)}) GROUP BY ALL"""

SUCCESSIVE_VISITS = f"""
SELECT earlier, later, date_diff('second', earlier.arrived_at, later.arrived_at) AS travel_seconds
FROM (
    SELECT visit AS later, lag(visit) OVER (
        PARTITION BY vehicle_ref ORDER BY arrived_at, scheduled_at, bus_stop_id, bus_line_id
    ) AS earlier
    FROM ({STOP_VISITS}) visit)"""

HOPS = f"""
FROM ({SUCCESSIVE_VISITS})
WHERE earlier.bus_line_id = later.bus_line_id AND earlier.bus_stop_id <> later.bus_stop_id
    AND travel_seconds BETWEEN 1 AND 3600"""

TRIP_REPORTS = f"""
SELECT *, count(*) FILTER (goes_on IS NOT true) OVER (
    PARTITION BY vehicle_ref ORDER BY record_date_time, bus_line_id, bus_stop_id) AS trip_no
FROM (
    SELECT *, lag(bus_line_id) OVER vehicle = bus_line_id
        AND date_diff('second', lag(record_date_time) OVER vehicle, record_date_time) <= 3600
        AS goes_on
    FROM (SELECT DISTINCT vehicle_ref, record_date_time, bus_line_id, bus_stop_id FROM ({TRACKED}))
    WINDOW vehicle AS (
        PARTITION BY vehicle_ref ORDER BY record_date_time, bus_line_id, bus_stop_id))"""

VEHICLE_TRIPS = f"""
SELECT vehicle_ref, trip_no, bus_line_id, min(record_date_time) AS started_at,
    max(record_date_time) AS ended_at, count(*) AS reports, count(DISTINCT bus_stop_id) AS stops
FROM ({TRIP_REPORTS}) GROUP BY ALL"""
