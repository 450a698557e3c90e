"""Ingestion of zip archives, which Spark cannot read natively."""

import codecs
import io
import logging
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from kerbtime.schemas import FILE_LINES_SCHEMA
from kerbtime.shipping import ship_library
from kerbtime.sources.filesystem import Folder
from kerbtime.sources.landing import LandedFile, list_landed_files
from kerbtime.sources.literals import create_local_df
from kerbtime.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

ARCHIVE_SUFFIX = ".zip"

_BATCH_LINES = 10_000
_BLOCK_BYTES = 1024 * 1024
# Local file header + central directory header + end of central directory record.
_MIN_ARCHIVE_BYTES = 30 + 46 + 22
_UNPACKED_SCHEMA = (
    "part string, file_name string, piece bigint, block_no bigint, content binary"
)
# OSError is excluded so that file system errors fail the task and trigger a retry.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    RuntimeError,
    ValueError,
)


class RejectedFile(NamedTuple):
    """A landed file that is excluded entirely from a load, with the rejection reason."""

    file_name: str
    reason: str


def prepare_landed_files(
    spark: SparkSession, files: Sequence[LandedFile], strict: bool = False
) -> tuple[list[LandedFile], tuple[RejectedFile, ...]]:
    """Extract archives and return (readable CSV files, rejected files) under their original names.

    An archive must be complete and have exactly one entry with a valid checksum. Files without a
    .csv or .zip extension are also rejected. If `strict`, any rejection raises ValueError.
    """
    csv_files = [file for file in files if file.name.lower().endswith(".csv")]
    archives = [file for file in files if file.name.lower().endswith(ARCHIVE_SUFFIX)]
    rejected = [
        RejectedFile(file.name, "unknown format")
        for file in {*files} - {*csv_files, *archives}
    ]
    if archives:
        unpacked, invalid_archives = _unpack_archives(spark, archives)
        csv_files, rejected = csv_files + unpacked, rejected + invalid_archives
    if strict and rejected:
        raise ValueError(f"refused files: {dict(sorted(rejected))}")
    for rejected_file in rejected:
        logger.warning("refused %s: %s", *rejected_file)
    return csv_files, tuple(sorted(rejected))


def write_landing_archives(archives: DataFrame, landing: str) -> None:
    """Write each (file_name, content) row atomically to a file in the landing folder."""
    folder = Folder(archives.sparkSession, landing)
    folder.create()
    base_uri = folder.uri()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(base_uri)
        for batch in batches:
            for name, content in zip(*batch.columns):
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as file:
                    file.write(content.as_py() or b"")
                filesystem.move(temp_path, f"{path}/{posixpath.basename(name.as_py())}")
            yield batch.select(["file_name"])

    named_archives = archives.filter(isnotnull("file_name")).select(
        "file_name", "content"
    )
    named_archives.mapInArrow(write_batches, "file_name string").write.format(
        "noop"
    ).mode("append").save()


def _unpack_archives(
    spark: SparkSession, archives: Sequence[LandedFile]
) -> tuple[list[LandedFile], list[RejectedFile]]:
    """Extract each archive in one streaming pass to a scratch file for parallel parsing."""
    ship_library(spark)
    folder = new_scratch_path(spark, "unpacked")
    archive_uris = [
        (file.name, Folder(spark, file.plain_path).uri()) for file in archives
    ]
    (
        create_local_df(spark, archive_uris, "file_name string, uri string")
        .mapInArrow(_unpack_batches, _UNPACKED_SCHEMA)
        .sortWithinPartitions("part", "file_name", "piece", "block_no")
        .select("part", "file_name", "piece", col("content").cast("string"))
        .write.partitionBy("part", "file_name", "piece")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    reader = spark.read.schema("value string, file_name string, piece int")
    error_rows = reader.text(f"{folder}/part=verdict").filter("value <> ''").collect()
    errors_by_file = {row.file_name: row.value for row in error_rows}
    unpacked = list_landed_files(spark, f"{folder}/part=lines")
    valid_files = [file for file in unpacked if file.name not in errors_by_file]
    return valid_files, [RejectedFile(*item) for item in errors_by_file.items()]


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(*values: str | int | bytes) -> pa.RecordBatch:
        names = ["part", "file_name", "piece", "block_no", "content"]
        return pa.record_batch([[value] for value in values], names)

    for name, uri in (
        pair for batch in batches for pair in zip(*batch.to_pydict().values())
    ):
        filesystem, path = FileSystem.from_uri(uri)
        error_message = ""
        with filesystem.open_input_file(path) as file:
            try:
                for block_no, block in enumerate(_iter_line_blocks(file)):
                    yield to_record_batch("lines", name, 0, block_no, block)
            except _CORRUPT_ARCHIVE_ERRORS as error:
                error_message = str(error) or "the archive is cut short"
        yield to_record_batch("verdict", name, 0, 0, error_message.encode())


def _iter_line_blocks(file: pa.NativeFile) -> Iterator[bytes]:
    if file.size() < _MIN_ARCHIVE_BYTES:
        raise ValueError("too short for a zip archive with an entry")
    if not zipfile.is_zipfile(file):
        raise ValueError("not a complete zip archive")
    archive = zipfile.ZipFile(file)
    entries = archive.infolist()
    if len(entries) != 1:
        raise ValueError(f"{len(entries)} entries instead of one")
    if entries[0].header_offset < 0:
        raise ValueError("part of the archive is missing")
    with archive.open(entries[0]) as entry:
        yield entry.readline().removeprefix(codecs.BOM_UTF8).removesuffix(b"\n")
        while block := entry.read(_BLOCK_BYTES) + entry.readline():
            yield block.removesuffix(b"\n")


def read_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files in a folder's zip archives as (file_name, line_no, line_text) rows.

    Zip archives are not splittable, so each is streamed by one task with no further processing.
    `write_landing_files` then splits the lines into chunks that can be loaded in parallel.
    """
    archives = Folder(spark, folder)
    base_uri = archives.uri()
    names = [name for name in archives.names() if name.endswith(".zip")]

    def read_member(archive: zipfile.ZipFile, member: str) -> Iterator[pa.RecordBatch]:
        with io.TextIOWrapper(
            archive.open(member), "utf-8-sig", errors="replace"
        ) as stream:
            line_numbers = count(1)
            while lines := list(islice(stream, _BATCH_LINES)):
                yield pa.record_batch(
                    {
                        "file_name": [posixpath.basename(member)] * len(lines),
                        "line_no": list(islice(line_numbers, len(lines))),
                        "line_text": [line.removesuffix("\n") for line in lines],
                    }
                )

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(base_uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with filesystem.open_input_file(f"{path}/{name}") as file:
                archive = zipfile.ZipFile(file)
                for member in archive.namelist():
                    if member.endswith(".csv") and not posixpath.basename(
                        member
                    ).startswith("."):
                        yield from read_member(archive, member)

    names_df = create_local_df(spark, [(name,) for name in names], "name string")
    return names_df.mapInArrow(read_archives, FILE_LINES_SCHEMA)
