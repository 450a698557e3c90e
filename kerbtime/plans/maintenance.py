"""Table maintenance after repeated appends: deduplication and file compaction."""

import logging
import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from kerbtime.schemas import BUS_FIELDS
from kerbtime.session import map_concurrently
from kerbtime.sources.filesystem import Folder
from kerbtime.sources.table import PartitionValue, Table

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def deduplicate_records(records_df: DataFrame, target_table: Table) -> int:
    """Deduplicate on all source fields, overwrite the target and return the number of rows removed.

    Each output row includes its occurrence count (`copies`) and earliest load (`first_load_no`).
    """
    deduplicated_df = records_df.groupBy(*BUS_FIELDS).agg(
        count("*").alias("copies"), F.min("load_no").alias("first_load_no")
    )
    observation = Observation()
    target_table.replace(
        deduplicated_df.observe(observation, F.sum(col("copies") - 1).alias("removed"))
    )
    removed_count = observation.get["removed"] or 0
    logger.info("wrote %s without %d copies", target_table.path, removed_count)
    return removed_count


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite every partition into evenly sized files, range-partitioned by the cluster key.

    Each partition is committed separately, so an interruption loses no rows and completed
    partitions stay compacted.
    """
    map_concurrently(
        table.spark,
        lambda partition: _compact_partition(table, partition, target_file_bytes),
        table.partitions(),
    )


def _compact_partition(
    table: Table, partition: PartitionValue, target_file_bytes: int
) -> None:
    partition_bytes = sum(
        Folder(table.spark, path).size_in_bytes() for path in table.folders([partition])
    )
    num_files = max(1, math.ceil(partition_bytes / target_file_bytes))
    layout = table.layout
    # Salt by file path and row index, which differ even for duplicates, to split hot keys across ranges.
    salt = xxhash64("_metadata.file_path", "_metadata.row_index")
    repartitioned_df = (
        table.read([partition])
        .withColumn("_place", salt)
        .repartitionByRange(num_files, *layout.cluster_by, "_place")
        .drop("_place")
    )
    table.commit(
        table.write_arranged(layout.sort(repartitioned_df)), replacing=[partition]
    )
