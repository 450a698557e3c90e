"""DuckDB reference queries for each predictive model's holdout set, used by the tests."""

from kerbtime.models.sql import HOPS
from kerbtime.reports.sql import FACTS, DAILY_LINE_DELAY

NEWEST_MONTH_FACTS = f"""
SELECT record_id, bus_stop_id, delay_seconds > 300 AS is_late FROM ({FACTS})
QUALIFY date_month = max(date_month) OVER ()"""

NEWEST_MONTH_HOPS = f"""
SELECT earlier.vehicle_ref AS vehicle_ref, earlier.arrived_at AS from_arrived_at,
    earlier.bus_stop_id AS from_stop_id, earlier.delay_seconds AS from_delay,
    later.bus_stop_id AS to_stop_id, later.delay_seconds AS to_delay
FROM ({HOPS})
QUALIFY from_arrived_at >= date_trunc('month', max(from_arrived_at) OVER ())"""

LAST_FORTNIGHT_LINE_DAYS = f"""
SELECT bus_line_name, record_date, average_delay FROM ({DAILY_LINE_DELAY})
QUALIFY record_date > max(record_date) OVER () - 14"""
