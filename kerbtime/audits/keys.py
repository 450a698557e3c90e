"""Detection of surrogate key collisions, which merge routes or duplicate fact rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from kerbtime.functions.keys import surrogate_key
from kerbtime.models.staging import ROUTE_FIELDS
from kerbtime.sources.scratch import checkpoint

_STOP_FIELDS = (*ROUTE_FIELDS, "next_stop_point_name")
_RECORD_FIELDS = ("recorded_at_time", *ROUTE_FIELDS, "vehicle_ref")


def find_key_collisions(records: DataFrame) -> DataFrame:
    """Return record, route and stop ids shared by two or more `variants` of their source fields.

    Record id variants also include the stop, since one report may reference two stops.
    """
    row_count = F.sum("row_count").alias("row_count")
    records = records.withColumn("row_count", lit(1))
    reports = records.groupBy(*_RECORD_FIELDS, "next_stop_point_name").agg(row_count)
    stops = checkpoint(records.groupBy(*_STOP_FIELDS).agg(row_count))
    routes = stops.groupBy(*ROUTE_FIELDS).agg(row_count)
    return (
        _find_colliding_ids(reports, "record_id", _RECORD_FIELDS)
        .union(_find_colliding_ids(routes, "bus_line_id", tuple(ROUTE_FIELDS)))
        .union(_find_colliding_ids(stops, "bus_stop_id", _STOP_FIELDS))
    )


def _find_colliding_ids(
    variants: DataFrame, id_kind: str, fields: Sequence[str]
) -> DataFrame:
    return (
        variants.groupBy(
            lit(id_kind).alias("id_kind"), surrogate_key(*fields).alias("id_value")
        )
        .agg(count("*").alias("variants"), F.sum("row_count").alias("row_count"))
        .filter(col("variants") > 1)
    )
