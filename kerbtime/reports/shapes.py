"""Derive each route's geometry from the vehicle positions of all its trips.

A position report includes the next stop and the distance to it, which locates the bus along the
route regardless of the trip. Reports are grouped by stop and distance band, and each group yields
one point at its median position. The points are then sorted by the scheduled stop sequence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    lit,
    median,
    percentile_approx,
    row_number,
    when,
)

from kerbtime.functions.geo import distance_metres
from kerbtime.functions.times import HOUR_SECONDS, seconds_between
from kerbtime.models.intermediate import ROUTE_STOP, is_at_stop
from kerbtime.models.movement import TRIP_KEY, stop_offsets
from kerbtime.operators.quantiles import exact_percentiles
from kerbtime.sources.scratch import materialize

BAND_METRES = 100
# Points with fewer distinct positions than this are dropped if they are far from their neighbours.
MIN_RELIABLE_POSITIONS = 3
OUTLIER_DISTANCE_METRES = 400
# This percentile of a stop's offsets is assumed to come from trips that ran the whole route.
FULL_TRIP_PERCENT = 85

_MEDIAN_ACCURACY = 200


def route_shapes(staged: DataFrame) -> DataFrame:
    """Return each route's shape points, numbered by `point_no`. Requires `distance_from_stop`.

    Each point has the stop it is at (`at_stop`) or approaching, its count of distinct `positions`,
    and the cumulative distance `metres_along`. Reports with no stop name cannot be located and are
    excluded, as are positions at (0, 0), which indicate no GPS fix.
    """
    reports = staged.filter(isnotnull("bus_stop_name"))
    points = _aggregate_positions_by_band(reports).join(
        _estimate_stop_offsets(reports), ROUTE_STOP
    )
    route_window = Window.partitionBy("bus_line_id").orderBy(
        "progress", "bus_stop_id", desc("band")
    )
    lon, lat = col("lon"), col("lat")

    neighbours = route_window.rowsBetween(-2, 2)
    deviation = distance_metres(
        lon,
        lat,
        _approx_median(lon).over(neighbours),
        _approx_median(lat).over(neighbours),
    )
    valid_points = points.withColumn("off_path", deviation).filter(
        (col("positions") >= MIN_RELIABLE_POSITIONS)
        | (col("off_path") <= OUTLIER_DISTANCE_METRES)
    )
    step_metres = distance_metres(
        lag(lon).over(route_window), lag(lat).over(route_window), lon, lat
    )
    return valid_points.withColumn("step", coalesce(step_metres, lit(0.0))).select(
        "bus_line_id",
        "bus_line_name",
        row_number().over(route_window).alias("point_no"),
        "lon",
        "lat",
        F.sum("step").over(route_window).alias("metres_along"),
        "bus_stop_id",
        (col("band") == 0).alias("at_stop"),
        "positions",
    )


def _aggregate_positions_by_band(staged: DataFrame) -> DataFrame:
    distance = col("distance_from_stop")
    band = when(is_at_stop(), 0).when(
        distance >= 0, (distance / BAND_METRES + 1).try_cast("int")
    )
    has_gps_fix = (col("vehicle_lon") != 0) | (col("vehicle_lat") != 0)
    return (
        staged.filter(has_gps_fix & band.isNotNull())
        .select(
            *ROUTE_STOP,
            "bus_line_name",
            band.alias("band"),
            "vehicle_lon",
            "vehicle_lat"
        )
        .distinct()
        .groupBy(*ROUTE_STOP, "band")
        .agg(
            F.min("bus_line_name").alias("bus_line_name"),
            _approx_median(col("vehicle_lon")).alias("lon"),
            _approx_median(col("vehicle_lat")).alias("lat"),
            count("*").alias("positions"),
        )
    )


def _use_scheduled_times(staged: DataFrame) -> DataFrame:
    """Replace record times with scheduled times, if within an hour, to exclude traffic effects."""
    scheduled = col("scheduled_arrival_date_time")
    recorded = col("record_date_time")
    is_plausible = F.abs(seconds_between(scheduled, recorded)) <= HOUR_SECONDS
    return staged.withColumn(
        "record_date_time", when(is_plausible, scheduled).otherwise(recorded)
    )


def _estimate_stop_offsets(staged: DataFrame) -> DataFrame:
    """Estimate each stop's offset in seconds from the start of a full trip.

    Trips that start mid-route understate their offsets. To correct for this, take a high percentile
    per stop as an initial estimate, shift each trip to align with it, then take the median per stop.
    """
    offsets = materialize(stop_offsets(_use_scheduled_times(staged)))
    initial_estimates = exact_percentiles(
        offsets, ROUTE_STOP, "offset", {"rough": FULL_TRIP_PERCENT}, "trips"
    )
    shift = median(col("rough") - col("offset")).over(Window.partitionBy(*TRIP_KEY))
    aligned = offsets.join(initial_estimates, ROUTE_STOP).withColumn(
        "offset", col("offset") + shift
    )
    return exact_percentiles(aligned, ROUTE_STOP, "offset", {"progress": 50}, "trips")


def _approx_median(value: Column) -> Column:
    """Return an approximate median, using bounded memory regardless of the input size."""
    return percentile_approx(value, 0.5, _MEDIAN_ACCURACY)
