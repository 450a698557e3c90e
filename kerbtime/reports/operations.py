"""Operational reports on delay accumulation, rider wait times and fleet usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from kerbtime.functions.times import (
    month_start,
    add_seconds,
    seconds_between,
    time_bucket_index,
)
from kerbtime.models.intermediate import (
    LATE_ABOVE_SECONDS,
    ROUTE_STOP,
    is_at_stop,
    is_late,
)
from kerbtime.models.movement import (
    SERVICE_BREAK_SECONDS,
    stop_offsets,
    filter_with_vehicle_and_time,
    with_previous_visit,
)
from kerbtime.operators import sequences
from kerbtime.operators.graphs import shortest_path_costs
from kerbtime.operators.planning import with_columns_once
from kerbtime.operators.quantiles import exact_percentiles
from kerbtime.sources.scratch import checkpoint

BUNCHING_THRESHOLD_SECONDS = 120
TIMETABLE_BAND_HOURS = 4
# Planners commonly base schedules on the 85th percentile of running time.
OVERRUN_PERCENTILES = {"p50_overrun_seconds": 50, "p85_overrun_seconds": 85}


def route_delay_profile(bus_records: DataFrame, delays: DataFrame) -> DataFrame:
    """Compute average delay per route and stop, ranking stops by median offset from trip start."""
    medians = exact_percentiles(
        stop_offsets(bus_records),
        ROUTE_STOP,
        "offset",
        {"median_offset_seconds": 50},
        "trips",
    )
    averages = delays.groupBy(*ROUTE_STOP).agg(
        avg("delay_seconds").alias("average_delay")
    )
    route_window = Window.partitionBy("bus_line_id").orderBy(
        "median_offset_seconds", "bus_stop_id"
    )
    return medians.join(averages, ROUTE_STOP, "left").select(
        *ROUTE_STOP,
        row_number().over(route_window).alias("stop_order"),
        "trips",
        "median_offset_seconds",
        "average_delay",
    )


def segment_delay_gain(hops: DataFrame) -> DataFrame:
    """Average the actual and scheduled travel time and the delay gain between consecutive stops."""
    return hops.groupBy("bus_line_id", "from_stop_id", "to_stop_id").agg(
        count("*").alias("hops"),
        avg("travel_seconds").alias("average_travel_seconds"),
        avg("scheduled_seconds").alias("average_scheduled_seconds"),
        avg("delay_gain").alias("average_delay_gain"),
    )


def segment_overruns(hops: DataFrame) -> DataFrame:
    """Compute percentiles of actual minus scheduled running time per segment and time band."""
    hour = F.hour("from_arrived_at")
    overruns = hops.withColumns(
        {
            "band_start_hour": hour - hour % TIMETABLE_BAND_HOURS,
            "overrun": col("travel_seconds") - col("scheduled_seconds"),
        }
    )
    group_keys = ["bus_line_id", "from_stop_id", "to_stop_id", "band_start_hour"]
    return exact_percentiles(
        overruns, group_keys, "overrun", OVERRUN_PERCENTILES, "hops"
    )


def turnaround_recovery(visits: DataFrame) -> DataFrame:
    """Compare, per route, delay at a bus's first stop with that at its previous route's last stop.

    If most buses that `came_in_late` also `stayed_late`, the layover is too short.
    """
    was_late = col("previous.delay_seconds") > LATE_ABOVE_SECONDS
    layover = seconds_between("previous.arrived_at", "arrived_at")
    return (
        with_previous_visit(visits)
        .filter("previous.bus_line_id <> bus_line_id")
        .groupBy("bus_line_id")
        .agg(
            count("*").alias("turnarounds"),
            avg(layover).alias("average_layover_seconds"),
            avg("previous.delay_seconds").alias("average_delay_before"),
            avg("delay_seconds").alias("average_delay_after"),
            count_if(was_late).alias("came_in_late"),
            count_if(was_late & is_late()).alias("stayed_late"),
        )
    )


def stop_headways(visits: DataFrame) -> DataFrame:
    """Compute headways, bunching and expected wait per stop, assuming random rider arrivals."""
    return _aggregate_headways(visits, ROUTE_STOP, "arrived_at")


def stop_excess_wait(visits: DataFrame) -> DataFrame:
    """Compare actual and scheduled expected wait per stop, assuming random rider arrivals.

    Visits are sessionized on scheduled service breaks only. Within a session every actual headway
    counts, however long, so both wait times cover the same buses.
    """
    sort_keys = ["scheduled_at", "arrived_at"]
    stop_times = visits.select(*ROUTE_STOP, *sort_keys).distinct()
    schedule = checkpoint(
        sequences.with_previous_within(
            stop_times, ROUTE_STOP, sort_keys, [], SERVICE_BREAK_SECONDS
        )
        .withColumn(
            "planned_gap", seconds_between("previous.scheduled_at", "scheduled_at")
        )
        .withColumn("after_break", isnull("previous").cast("int"))
        .drop("previous")
    )
    sessions = sequences.with_running_total(
        schedule, ROUTE_STOP, sort_keys, "after_break", "spell"
    )

    def mean_wait(headway: Column) -> Column:
        return try_divide(F.sum(headway.cast("double") * headway), 2 * F.sum(headway))

    return (
        sequences.with_previous(sessions, [*ROUTE_STOP, "spell"], sort_keys[::-1], [])
        .groupBy(*ROUTE_STOP)
        .agg(
            mean_wait(seconds_between("previous.arrived_at", "arrived_at")).alias(
                "actual_wait"
            ),
            mean_wait(col("planned_gap")).alias("scheduled_wait"),
        )
        .filter(isnotnull("scheduled_wait"))
        .withColumn("excess_wait", col("actual_wait") - col("scheduled_wait"))
    )


def _aggregate_headways(visits: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    # Pre-aggregate buses arriving in the same second: all but one have a headway of 0.
    arrivals = visits.groupBy(*keys, time_col).agg((count("*") - 1).alias("zero_gaps"))
    lagged = sequences.with_previous_within(
        arrivals, keys, [time_col], [], SERVICE_BREAK_SECONDS
    )
    gap = seconds_between(f"previous.{time_col}", time_col)
    headway_count = F.sum("zero_gaps") + count(gap)
    return (
        lagged.groupBy(*keys)
        .agg(
            headway_count.alias("headways"),
            try_divide(coalesce(F.sum(gap), lit(0)), headway_count).alias(
                "average_headway"
            ),
            (F.sum("zero_gaps") + count_if(gap < BUNCHING_THRESHOLD_SECONDS)).alias(
                "bunched"
            ),
            try_divide(F.sum(gap * gap), 2 * F.sum(gap)).alias("average_wait"),
        )
        .filter(col("headways") > 0)
    )


def arrival_estimate_error(bus_records: DataFrame) -> DataFrame:
    """Compute arrival estimate error by line and lead time (minutes until actual arrival)."""
    reports = with_columns_once(
        filter_with_vehicle_and_time(bus_records).filter(isnotnull("bus_status")),
        at_stop=is_at_stop(),
        expected_at=when(~is_at_stop(), col("expected_arrival_date_time")),
    )
    keys = ["vehicle_ref", "bus_stop_id"]
    distinct_reports = (
        reports.filter(col("at_stop") | isnotnull("expected_at"))
        .groupBy(*keys, "record_date_time", "bus_line_name", "at_stop", "expected_at")
        .agg(count("*").alias("copies"))
    )
    matched = sequences.with_next_event(
        distinct_reports,
        keys,
        "record_date_time",
        "at_stop",
        SERVICE_BREAK_SECONDS,
        "came_at",
    )
    error = seconds_between("came_at", "expected_at")
    weight = col("copies")
    lead_minutes = floor(seconds_between("record_date_time", "came_at") / 60).cast(
        "int"
    )
    return (
        matched.filter(~col("at_stop") & isnotnull("came_at"))
        .groupBy("bus_line_name", lead_minutes.alias("lead_minutes"))
        .agg(
            F.sum(weight).alias("estimates"),
            (F.sum(weight * error) / F.sum(weight)).alias("mean_error"),
            (F.sum(weight * F.abs(error)) / F.sum(weight)).alias("mean_absolute_error"),
        )
    )


def peak_fleet(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per route and month, and when the peak first occurred.

    Uses a sweep line over trip start and end events to avoid a self-join.
    """

    def make_event(event_time: Column, delta: int) -> Column:
        return struct(event_time.alias("moment"), lit(delta).alias("change"))

    # The end time is inclusive, so decrement one second after the trip ends.
    events = array(
        make_event(col("started_at"), 1), make_event(add_seconds("ended_at", 1), -1)
    )
    deltas = checkpoint(
        trips.select("bus_line_id", inline(events))
        .groupBy("bus_line_id", "moment")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
        .withColumn(
            sequences.SLICE, time_bucket_index("moment", sequences.SLICE_SECONDS)
        )
    )
    active_trip_counts = sequences.with_running_total(
        deltas, ["bus_line_id"], ["moment"], "change", "under_way"
    )
    peak_sort_key = struct(-col("under_way"), "moment")
    return (
        active_trip_counts.filter(col("starts") > 0)
        .groupBy("bus_line_id", month_start("moment").alias("date_month"))
        .agg(
            F.sum("starts").alias("trips"),
            F.max("under_way").alias("peak_trips"),
            min_by("moment", peak_sort_key).alias("peak_at"),
        )
    )


def travel_times_from(hops: DataFrame, origin: str) -> DataFrame:
    """Compute shortest travel times from `origin` to each named stop using median running times."""
    segments = hops.selectExpr(
        "from_stop_name AS source", "to_stop_name AS target", "travel_seconds"
    )
    edges = exact_percentiles(
        segments.dropna(), ["source", "target"], "travel_seconds", {"cost": 50}, "hops"
    )
    return shortest_path_costs(checkpoint(edges), origin).toDF(
        "bus_stop_name", "travel_seconds"
    )
