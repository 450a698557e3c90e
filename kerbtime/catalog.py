"""Registry of queries and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbtime.audits import queries as audits
from kerbtime.learning import queries as learning
from kerbtime.models import queries as models
from kerbtime.plans import queries as plans
from kerbtime.reports import queries as reports
from kerbtime.streaming import appends, totals, vehicles
from kerbtime.streaming import queries as streaming
from kerbtime.streaming.job import StreamJob

# Each query takes a SparkSession and a data directory, and returns a DataFrame.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (models, plans, audits, reports, learning, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS: dict[str, type[StreamJob]] = {
    "ingest_files": appends.FileIngest,
    "arrival_delays": appends.ArrivalDelays,
    "enriched_delays": appends.EnrichedDelays,
    "daily_line_delay": totals.DailyLineDelay,
    "monthly_mart": totals.MonthlyMart,
    "delay_alerts": totals.DelayAlerts,
    "vehicle_status": vehicles.VehicleStatus,
    "vehicle_sessions": vehicles.VehicleSpells,
    "approach_matches": vehicles.ApproachMatches,
}
