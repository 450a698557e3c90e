"""Run each streaming job over the recorded data in a folder of source tables.

The data is replayed in several batches, and the job is stopped and restarted between them.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbtime.models.lineage import Lineage
from kerbtime.sources.dataset import Dataset
from kerbtime.sources.scratch import new_scratch_path
from kerbtime.streaming.appends import ArrivalDelays, EnrichedDelays, FileIngest
from kerbtime.streaming.feed import replay_feed, replay_files
from kerbtime.streaming.job import StreamJob
from kerbtime.streaming.totals import DailyLineDelay, DelayAlerts, MonthlyMart
from kerbtime.streaming.vehicles import ApproachMatches, VehicleSpells, VehicleStatus

logger = logging.getLogger(__name__)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each bus file exactly once as it lands, and return the records table."""
    job = FileIngest(spark, new_scratch_path(spark, "file_ingest"))
    replay_files(Dataset(spark, data_dir).bus_csv_lines(), job)
    logger.info("loaded %d rows into %s", job.rows_loaded(), job.table.path)
    return job.read()


def stream_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delays table from the feed, deduplicating redelivered messages."""
    return _replay_and_read(
        ArrivalDelays(spark, new_scratch_path(spark, "arrival_delays")), data_dir
    )


def stream_enriched_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's arrivals enriched with stop locations and hourly weather."""
    models = Lineage(spark, data_dir)
    job = EnrichedDelays(
        spark, new_scratch_path(spark, "enriched_delays"), models.weather, models.stops
    )
    return _replay_and_read(job, data_dir)


def stream_daily_line_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's daily mean delay as published when the day was finalized."""
    job = DailyLineDelay(spark, new_scratch_path(spark, "daily_line_delay"))
    replay_feed(Dataset(spark, data_dir).bus_feed(), job)
    job.close_remaining_days()
    logger.info("%d arrivals came after their day had closed", job.late_arrivals())
    return job.read()


def stream_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute monthly mean delay by route, stop and weekday from the feed."""
    return _replay_and_read(
        MonthlyMart(spark, new_scratch_path(spark, "monthly_mart")), data_dir
    )


def stream_vehicle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest message and last known delay."""
    return _replay_and_read(
        VehicleStatus(spark, new_scratch_path(spark, "vehicle_status")), data_dir
    )


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-minute sliding windows in which a line's mean delay exceeded five minutes."""
    return _replay_and_read(
        DelayAlerts(spark, new_scratch_path(spark, "delay_alerts")), data_dir
    )


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's sessions of continuous service with their mean delay."""
    return _replay_and_read(
        VehicleSpells(spark, new_scratch_path(spark, "vehicle_spells")), data_dir
    )


def stream_approach_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 'approaching' message with the actual arrival time and prediction error."""
    return _replay_and_read(
        ApproachMatches(spark, new_scratch_path(spark, "approach_matches")), data_dir
    )


def _replay_and_read(job: StreamJob, data_dir: str) -> DataFrame:
    replay_feed(Dataset(job.spark, data_dir).bus_feed(), job)
    return job.read()
