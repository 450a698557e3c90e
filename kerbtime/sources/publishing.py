"""Publish a table as a plain Parquet folder at a stable path for external tools."""

import hashlib
import uuid

from kerbtime.sources.filesystem import Folder
from kerbtime.sources.table import Table

# Parquet readers ignore names that start with an underscore.
_SOURCE = "_source"


def publish_table(table: Table, output_dir: str, name: str) -> str:
    """Publish a snapshot of the table to `output_dir`/`name`, in its layout, and return the path.

    Rows are written to a staging folder and swapped in by two renames, so readers see a complete
    version or, briefly, none. An interrupted run is safe to retry, and an unchanged table is not
    rewritten. The previous version is kept under `_earlier` for rollback or later expiry.
    """
    spark, layout = table.spark, table.layout
    root = Folder(spark, output_dir)
    target = Folder(spark, f"{root.path}/{name}")
    relative_paths = (path.removeprefix(table.path) for path in table.folders())
    source_hash = hashlib.sha256(" ".join(relative_paths).encode()).hexdigest()
    if root.has(name):
        if not target.has(_SOURCE):
            raise FileExistsError(f"{target.path} is not a published table")
        if target.read_text(_SOURCE) == source_hash:
            return target.path

    version = f"{name}-{uuid.uuid4().hex}"
    staging = Folder(spark, f"{root.path}/_drafts/{version}")
    # An empty partitioned write produces no files from which to infer the schema.
    partition_by = layout.partition_by if table.partitions() else None
    layout.sort(table.read()).write.parquet(staging.path, partitionBy=partition_by)
    staging.publish_text(_SOURCE, source_hash)
    if root.has(name):
        Folder(spark, f"{root.path}/_earlier").create()
        root.move(name, f"{root.path}/_earlier/{version}")
    root.move(f"_drafts/{version}", target.path)
    return target.path
