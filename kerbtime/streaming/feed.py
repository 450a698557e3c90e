"""Read the live feed as a stream and replay recorded messages and files."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_seconds

from kerbtime.models.cleaning import clean_bus_rows
from kerbtime.models.staging import stage_bus_records
from kerbtime.schemas import FEED_SCHEMA
from kerbtime.session import map_concurrently
from kerbtime.sources.csv_files import stream_bus_files
from kerbtime.sources.filesystem import Folder
from kerbtime.sources.landing import CHUNK_FOLDER_PREFIX, write_landing_files
from kerbtime.sources.scratch import new_scratch_path
from kerbtime.streaming.job import StreamJob

REPLAY_BATCHES = 3
_MIN_MESSAGES_PER_FILE = 5000


def stream_feed(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw messages from the Parquet files in a landing folder."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def clean_messages(feed_df: DataFrame) -> DataFrame:
    """Clean messages, reporting dropped rows under `cleaning` in the query progress."""
    return clean_bus_rows(feed_df, observation="cleaning")


def stage_messages(feed_df: DataFrame) -> DataFrame:
    """Clean and stage messages, keeping `feed_id`, `received_at` and `vehicle_ref`."""
    return stage_bus_records(
        clean_messages(feed_df), ["feed_id", "received_at", "vehicle_ref"]
    )


def replay_feed(
    feed_df: DataFrame, job: StreamJob, num_batches: int = REPLAY_BATCHES
) -> None:
    """Replay a recorded feed in `received_at` order, split into `num_batches` equal time ranges.

    The job is stopped and restarted between batches, as it would be when run on a schedule.
    """
    spark = feed_df.sparkSession
    received_ts = unix_seconds("received_at")
    min_ts, max_ts, message_count = feed_df.agg(
        F.min(received_ts), F.max(received_ts), count("*")
    ).first()
    if not message_count:
        return
    staging_dir = new_scratch_path(spark, "waiting")
    landing = _create_landing_folder(spark)
    boundaries = [
        min_ts + (max_ts + 1 - min_ts) * i // num_batches
        for i in range(num_batches + 1)
    ]
    # Aim for one file per core in each batch, even if the recorded feed has few files.
    messages_per_core = message_count // (
        num_batches * spark.sparkContext.defaultParallelism
    )
    messages_per_file = max(messages_per_core, _MIN_MESSAGES_PER_FILE)

    def write_batch(time_range: tuple[int, int]) -> list[str]:
        start, end = (f"timestamp_seconds({ts})" for ts in time_range)
        name = f"from-{time_range[0]}"
        batch_df = feed_df.filter(f"received_at >= {start} AND received_at < {end}")
        batch_df.write.option("maxRecordsPerFile", messages_per_file).parquet(
            f"{staging_dir}/{name}"
        )
        return [name]

    batches = map_concurrently(spark, write_batch, pairwise(sorted(set(boundaries))))
    _replay_batches(staging_dir, batches, landing, stream_feed(spark, landing), job)


def replay_files(
    lines_df: DataFrame, job: StreamJob, num_batches: int = REPLAY_BATCHES
) -> None:
    """Replay CSV lines as batches of landed bus files, restarting the job for each batch."""
    spark = lines_df.sparkSession
    staging_dir = new_scratch_path(spark, "waiting")
    landing = _create_landing_folder(spark)
    write_landing_files(lines_df, staging_dir)
    names = Folder(spark, staging_dir).names(CHUNK_FOLDER_PREFIX)
    batches = [
        names[start::num_batches] for start in range(min(num_batches, len(names)))
    ]
    _replay_batches(
        staging_dir, batches, landing, stream_bus_files(spark, landing), job
    )


def _create_landing_folder(spark: SparkSession) -> str:
    landing = new_scratch_path(spark, "landing")
    Folder(spark, landing).create()
    return landing


def _replay_batches(
    staging_dir: str,
    batches: Sequence[Sequence[str]],
    landing: str,
    stream_df: DataFrame,
    job: StreamJob,
) -> None:
    source = Folder(stream_df.sparkSession, staging_dir)
    for names in batches:
        for name in names:
            source.move(name, f"{landing}/{name}")
        job.catch_up(stream_df)
