"""Parquet tables with atomic commits.

Overwriting a folder in place loses the table if the job fails midway, and retrying an append
duplicates its rows. Each change is therefore an ordinary Parquet write into a new subfolder,
followed by a small commit file that lists the subfolders which now make up the table:

    delays/_write=w3f9c.../date_month=2017-04-01/part-....parquet
    delays/_commits/0000000002.json

A commit also carries metadata (`marks`), such as the loads, files or micro-batch it processed.
Metadata and rows become visible atomically, which lets a job skip work that it has already done.

The writer compacts a partition's smallest writes as they accumulate, so commits stay small. The
table folder also holds replaced and uncommitted writes, so read it through `Table.read` or publish
it for external tools. Only one process may write to a table at a time.
"""

import json
import threading
import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbtime.sources.filesystem import Folder
from kerbtime.sources.layout import TableLayout
from kerbtime.sources.literals import create_local_df

CommitMetadata = Mapping[str, Any]
PartitionValue = date | int | str | None

MOST_FOLDERS_PER_PARTITION = 32

_WRITE_PREFIX = "_write=w"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Write:
    """An uncommitted write: its schema and its (partition, folder) pairs."""

    schema: StructType
    folders: list[tuple[str, str]]

    def partitions(self) -> list[str | None]:
        """Return the written partitions, in the same format as `Table.partitions`."""
        return _parse_partition_keys(key for key, _ in self.folders)

    def __add__(self, other: "Write") -> "Write":
        return Write(self.schema, self.folders + other.folders)


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    cluster_by: list[str] = field(default_factory=list)


class Table:
    """A Parquet table at `path`. Given a `schema`, it reads as empty before its first commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout = TableLayout(),
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._declared_schema = schema
        self._commits = Folder(spark, f"{self.path}/_commits")
        self._last_seen = _Commit()
        self._lock = threading.RLock()
        # Maps each write made by this instance to the time it was fully replaced, or None.
        self._own_writes: dict[str, float | None] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table with the partitioning and clustering it was written with."""
        commit = cls(spark, path)._latest()
        folders = (
            folder for subfolders in commit.folders.values() for folder in subfolders
        )
        partition_by = next(folders, "").partition("/")[2].partition("=")[0]
        return cls(
            spark,
            path,
            TableLayout(partition_by or None, cluster_by=tuple(commit.cluster_by)),
        )

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self._latest().version > 0

    def marks(self) -> CommitMetadata:
        """Return the merged metadata of all commits; later values override earlier ones."""
        return self._latest().marks

    def partitions(self) -> list[str | None]:
        """Return the values of non-empty partitions as strings, or None for the null partition."""
        return _parse_partition_keys(self._latest().folders)

    def folders(self, partitions: Iterable[PartitionValue] | None = None) -> list[str]:
        """Return the data paths of the whole table or of the given partitions."""
        return self._paths(self._latest(), partitions)

    def unused_folders(self) -> list[str]:
        """Return unreferenced write folders. They can be deleted once no job is using the table."""
        write_folders = Folder(self.spark, self.path).names(_WRITE_PREFIX)
        referenced = _get_write_folders(self._latest())
        return [
            f"{self.path}/{name}" for name in write_folders if name not in referenced
        ]

    def expire_own_writes(self, retention_seconds: float) -> None:
        """Delete this instance's writes that were replaced at least `retention_seconds` ago.

        The retention period protects active readers. Writes from other runs are never deleted.
        """
        with self._lock:
            for name, replaced_at in list(self._own_writes.items()):
                if (
                    replaced_at is not None
                    and time.monotonic() - replaced_at >= retention_seconds
                ):
                    Folder(self.spark, self.path).remove(name)
                    del self._own_writes[name]

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions; later commits are not visible."""
        commit = self._latest()
        if commit.schema is None:
            if self._declared_schema is None:
                raise FileNotFoundError(f"there is no table at {self.path}")
            return create_local_df(self.spark, [], self._declared_schema)
        return self._scan(commit, self._paths(commit, partitions))

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Append rows, matching columns by name; columns missing on either side are null-filled."""
        self.commit(self.write(self.aligned(df)), marks=marks)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Align `df` to the table's schema, placing new columns last."""
        if not self.exists():
            return df
        empty_df = self.read(partitions=[])
        df = empty_df.unionByName(df, allowMissingColumns=True)
        if type_mismatches := set(empty_df.dtypes) - set(df.dtypes):
            raise ValueError(
                f"appending to {self.path} would change the type of {type_mismatches}"
            )
        return df

    def replace(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Overwrite the whole table with `df`."""
        self.replace_partitions(df, self.partitions(), marks)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue],
        marks: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, leaving the others unchanged."""
        self.commit(self.write(df), partitions, marks)

    def write(self, df: DataFrame) -> Write:
        """Write rows in the table's layout. They are not visible until passed to `commit`."""
        return self.write_arranged(self.layout.arrange(df))

    def write_arranged(self, df: DataFrame) -> Write:
        """Like `write`, for rows that the caller has already distributed and sorted."""
        name = f"{_WRITE_PREFIX}{uuid.uuid4().hex}"
        target = Folder(self.spark, f"{self.path}/{name}")
        df.write.parquet(target.path, partitionBy=self.layout.partition_by)
        self._own_writes[name] = None
        if self.layout.partition_by is None:
            folders = [(_NULL_PARTITION, name)]
        else:
            prefix = f"{self.layout.partition_by}="
            folders = [
                (folder.removeprefix(prefix), f"{name}/{folder}")
                for folder in target.names(prefix)
            ]
        return Write(df.schema.toNullable(), folders)

    def commit(
        self,
        write: Write,
        replacing: Iterable[PartitionValue] = (),
        marks: CommitMetadata | None = None,
    ) -> None:
        """Atomically drop the partitions in `replacing` and add the written rows."""
        with self._lock:
            current_folders = self._latest().folders
            keys = map(_format_partition_key, replacing)
            self._swap(
                [folder for key in keys for folder in current_folders.get(key, [])],
                write,
                marks,
            )
            for key, _ in write.folders:
                self._merge_small_writes(key)

    def _swap(
        self,
        removed_folders: Iterable[str],
        write: Write,
        marks: CommitMetadata | None = None,
    ) -> None:
        old_commit = self._latest()
        removed_folders = set(removed_folders)
        existing = (
            (key, folder)
            for key, subfolders in old_commit.folders.items()
            for folder in subfolders
        )
        folders: dict[str, list[str]] = {}
        for key, folder in [*existing, *write.folders]:
            if folder not in removed_folders:
                folders.setdefault(key, []).append(folder)
        new_commit = _Commit(
            old_commit.version + 1,
            write.schema.jsonValue(),
            folders,
            {**old_commit.marks, **(marks or {})},
            list(self.layout.cluster_by) or old_commit.cluster_by,
        )
        commit_json = json.dumps(asdict(new_commit))
        self._commits.publish_text(_commit_file_name(new_commit.version), commit_json)
        self._last_seen = _Commit(**json.loads(commit_json))
        for name in (
            _get_write_folders(old_commit) - _get_write_folders(new_commit)
        ).intersection(list(self._own_writes)):
            self._own_writes[name] = time.monotonic()

    def _merge_small_writes(self, partition_key: str) -> None:
        """Compact the smaller half of a partition's folders if it has too many."""
        commit = self._last_seen
        folders = commit.folders[partition_key]
        if len(folders) <= MOST_FOLDERS_PER_PARTITION:
            return
        paths = {folder: f"{self.path}/{folder}" for folder in folders}
        by_size = sorted(
            folders, key=lambda name: Folder(self.spark, paths[name]).size_in_bytes()
        )
        smallest = by_size[
            : len(folders) // 2 + 1
        ]  # Large folders are rarely rewritten.
        df = self._scan(commit, [paths[folder] for folder in smallest])
        rebalanced_df = df.hint("rebalance", *self.layout.cluster_by[:1])
        self._swap(smallest, self.write_arranged(self.layout.sort(rebalanced_df)))

    def _scan(self, commit: _Commit, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).to(schema)

    def _latest(self) -> _Commit:
        """Return the latest commit. Versions are contiguous, so no directory listing is needed."""
        with self._lock:
            version, step = self._last_seen.version, 1
            while step:
                if self._commits.has(_commit_file_name(version + step)):
                    version, step = version + step, step * 2
                else:
                    step //= 2
            if version > self._last_seen.version:
                commit_json = self._commits.read_text(_commit_file_name(version))
                self._last_seen = _Commit(**json.loads(commit_json))
            return self._last_seen

    def _paths(
        self, commit: _Commit, partitions: Iterable[PartitionValue] | None
    ) -> list[str]:
        folders = commit.folders
        keys = (
            folders
            if partitions is None
            else set(map(_format_partition_key, partitions))
        )
        return [
            f"{self.path}/{folder}"
            for key in sorted(keys)
            for folder in folders.get(key, [])
        ]


def _get_write_folders(commit: _Commit) -> set[str]:
    return {
        folder.partition("/")[0]
        for subfolders in commit.folders.values()
        for folder in subfolders
    }


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _format_partition_key(value: PartitionValue) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _parse_partition_keys(keys: Iterable[str]) -> list[str | None]:
    return [None if key == _NULL_PARTITION else key for key in sorted(set(keys))]
