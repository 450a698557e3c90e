"""Append-only streaming jobs for file ingestion, the delays table and the production table."""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, to_date

from kerbtime.functions.keys import row_fingerprint
from kerbtime.models.cleaning import clean_bus_rows
from kerbtime.models.intermediate import DELAY_FIELDS, arrival_delays
from kerbtime.models.layouts import DELAYS_LAYOUT
from kerbtime.models.marts import FACT_FIELDS, delay_facts
from kerbtime.models.staging import stage_bus_records
from kerbtime.operators.merges import get_partition_values
from kerbtime.operators.planning import broadcast_if_small, cached
from kerbtime.plans.ingest import (
    LOADED_SCHEMA,
    assign_next_load_no,
    get_processed_files,
    drop_overlong_records,
)
from kerbtime.schemas import BUS_FIELDS, to_ddl
from kerbtime.session import map_concurrently, run_concurrently
from kerbtime.sources.filesystem import Folder
from kerbtime.sources.layout import TableLayout
from kerbtime.sources.literals import create_local_df
from kerbtime.sources.table import CommitMetadata, Table
from kerbtime.streaming.feed import clean_messages, stage_messages
from kerbtime.streaming.job import StreamJob, is_batch_committed


class FileIngest(StreamJob):
    """Ingests each bus file from `stream_bus_files` exactly once, with one load per micro-batch.

    Given a warehouse's records table, it appends to that table and skips files ingested by other
    loads, which in turn skip this job's files. Skipped records are reported in the query progress.
    """

    schema = LOADED_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, records_table: Table | None = None
    ):
        super().__init__(spark, folder)
        if records_table is not None:
            self.table = records_table
            # Batch IDs restart at 0 with each new checkpoint, and the table may outlive several.
            checkpoint = Folder(spark, f"{self.folder}/checkpoint")
            self.batch_mark = f"batch of {_get_job_id(checkpoint)}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_bus_rows(
            drop_overlong_records(stream_df, "parsing"), observation="cleaning"
        )

    def merge(self, batch_df: DataFrame, marks: CommitMetadata) -> None:
        files_by_job = self.table.marks().get("streamed_files", {})
        # A file's chunks can span several batches, so this job's own files are never skipped.
        own_files = set(files_by_job.get(self.batch_mark, []))
        if files_to_skip := get_processed_files(self.table) - own_files:
            files_to_skip_df = create_local_df(
                batch_df.sparkSession, zip(files_to_skip), "file_name string"
            )
            batch_df = batch_df.join(files_to_skip_df, "file_name", "anti")
        load_df, load_metadata = assign_next_load_no(batch_df, self.table)
        observation = Observation()
        metric_cols = count("*").alias("rows"), collect_set("file_name").alias("files")
        pending_write = self.table.write(
            self.table.aligned(load_df).observe(observation, *metric_cols)
        )
        progress = {
            "rows_loaded": self.rows_loaded() + observation.get["rows"],
            "streamed_files": {
                **files_by_job,
                self.batch_mark: sorted({*own_files, *observation.get["files"]}),
            },
        }
        self.table.commit(pending_write, marks={**marks, **load_metadata, **progress})

    def read(self) -> DataFrame:
        return self.table.read().drop("load_no")

    def rows_loaded(self) -> int:
        """Return the number of rows loaded across all runs of the job."""
        return self.table.marks().get("rows_loaded", 0)


class ArrivalDelays(StreamJob):
    """Builds the delays table from the feed, dropping duplicate messages however late they arrive.

    A watermark cannot guarantee this, and state without one would grow unbounded. Instead, message
    fingerprints are stored in a table partitioned by date. Duplicates share the same recording
    time, so each batch is checked only against the partitions for its own dates.
    """

    schema = to_ddl(DELAY_FIELDS)
    layout = DELAYS_LAYOUT

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "fingerprint binary, batch bigint, record_date date"
        self.seen = Table(
            spark, f"{self.folder}/seen", TableLayout("record_date"), schema
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        messages_df = clean_messages(stream_df).withColumn(
            "fingerprint", row_fingerprint(*BUS_FIELDS)
        )
        delays_df = arrival_delays(
            stage_bus_records(messages_df, ["fingerprint"]), ["fingerprint"]
        )
        return delays_df.withColumn("record_date", to_date("record_date_time"))

    def merge(self, batch_df: DataFrame, marks: CommitMetadata) -> None:
        with cached(batch_df.distinct()) as arrivals_df:
            record_dates = get_partition_values(arrivals_df, "record_date")
            # A retried batch may have already committed its own fingerprints, so exclude them.
            seen_df = self.seen.read(record_dates).filter(
                col("batch") < marks[self.batch_mark]
            )
            new_df = arrivals_df.join(
                seen_df.select("fingerprint"), "fingerprint", "left_anti"
            )
            batch_id_col = lit(marks[self.batch_mark]).cast("bigint").alias("batch")
            fingerprints_write, delays_write = run_concurrently(
                self.spark,
                lambda: self.seen.write(
                    new_df.select("fingerprint", batch_id_col, "record_date")
                ),
                lambda: self.table.write(new_df.select(*DELAY_FIELDS)),
            )
        if not is_batch_committed(self.seen, marks):
            self.seen.commit(fingerprints_write, marks=marks)
        self.table.commit(delays_write, marks=marks)


class EnrichedDelays(StreamJob):
    """Builds production table rows by joining the feed with static weather and stop data."""

    schema = to_ddl({"feed_id": "bigint", **FACT_FIELDS})
    layout = DELAYS_LAYOUT

    def __init__(
        self, spark: SparkSession, folder: str, weather: DataFrame, stops: DataFrame
    ):
        super().__init__(spark, folder)
        # A stream-static join re-evaluates its static side every batch, so precompute both.
        self._weather, self._stops = map_concurrently(
            spark, broadcast_if_small, [weather, stops]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delays_df = arrival_delays(stage_messages(stream_df), keep=["feed_id"])
        return delay_facts(delays_df, self._weather, self._stops, keep=["feed_id"])


def _get_job_id(checkpoint_folder: Folder) -> str:
    """Get or create a job ID with the same lifetime as the checkpoint folder."""
    if not checkpoint_folder.has("job_id"):
        checkpoint_folder.publish_text("job_id", uuid.uuid4().hex)
    return checkpoint_folder.read_text("job_id")
