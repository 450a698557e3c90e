"""Base class for streaming jobs with exactly-once semantics across restarts."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbtime.session import configure_session
from kerbtime.sources.layout import TableLayout
from kerbtime.sources.table import CommitMetadata, Table

logger = logging.getLogger(__name__)

# How long a running job retains the files it has replaced, for readers that still use them.
REPLACED_FILE_RETENTION_SECONDS = 6 * 3600


def is_batch_committed(table: Table, marks: CommitMetadata) -> bool:
    """Return whether the batch identified by `marks` is already committed to the table."""
    committed_marks = table.marks()
    return all(
        committed_marks.get(key, -1) >= batch_id for key, batch_id in marks.items()
    )


class StreamJob(ABC):
    """A streaming job that maintains a table. The table and checkpoint are stored under `folder`.

    After a restart, Spark may replay the last batch with the same batch ID. That ID is committed
    atomically with the batch's rows, so an already committed batch is skipped.
    """

    schema: str
    layout = TableLayout()
    output_mode = "append"
    batch_mark = "batch"

    def __init__(self, spark: SparkSession, folder: str):
        configure_session(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.table = Table(spark, f"{self.folder}/table", self.layout, self.schema)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    def merge(self, batch_df: DataFrame, marks: CommitMetadata) -> None:
        """Write one prepared micro-batch. The last commit must be to `table`, with `marks`."""
        self.table.append(batch_df, marks)

    def read(self) -> DataFrame:
        """Read the job's current output."""
        return self.layout.without_derived(self.table.read())

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with a trigger such as `processingTime="5 minutes"`."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.deliver)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Resume the job, process all available data, and stop."""
        query = self.start(stream_df, availableNow=True)
        query.awaitTermination()
        for progress in query.recentProgress:
            metrics = {
                name: row.asDict() for name, row in progress.observedMetrics.items()
            }
            logger.info(
                "%s, batch %d: %s", type(self).__name__, progress.batchId, metrics
            )

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch unless it is already committed."""
        marks = {self.batch_mark: batch_id}
        if is_batch_committed(self.table, marks):
            # Spark's state store only advances when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.merge(batch_df, marks)
        for table in self.tables():
            table.expire_own_writes(REPLACED_FILE_RETENTION_SECONDS)

    def tables(self) -> list[Table]:
        """Return all tables that the job writes to."""
        return [value for value in vars(self).values() if isinstance(value, Table)]
