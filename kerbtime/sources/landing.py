"""Utilities for the landing folder, which holds CSV files awaiting ingestion.

An entry is either a single file, `NAME` or `NAME.gz`, or a folder `file_name=NAME` that holds the
file in chunks, each starting with the header. Chunking allows parallel writes and reads of a large
file, even when it is compressed. Ingestion first extracts `NAME.zip` archives into such folders.
"""

import re
from dataclasses import dataclass
from functools import cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from kerbtime.sources.filesystem import Folder

LINES_PER_CHUNK = 100_000
CHUNK_FOLDER_PREFIX = "file_name="

_HIDDEN_PREFIXES = ("_", ".")
_COMPRESSION_SUFFIX = r"\.(gz|bz2)$"


@dataclass(frozen=True)
class LandedFile:
    """A landed file's name, without compression suffix, and its glob-escaped path."""

    name: str
    path: str

    @property
    def plain_path(self) -> str:
        """The path without the glob escaping that Spark's readers require."""
        return re.sub(r"\\(.)", r"\1", self.path)


def list_landed_files(
    spark: SparkSession, landing_dir: str, prefix: str = ""
) -> list[LandedFile]:
    """List the files in a landing folder whose names start with `prefix`."""
    folder = Folder(spark, landing_dir)
    files = [
        LandedFile(
            _strip_compression_suffix(entry), f"{folder.path}/{_escape_glob(entry)}"
        )
        for entry in folder.names()
        if not entry.startswith(_HIDDEN_PREFIXES)
    ]
    return [file for file in files if file.name.startswith(prefix)]


def _strip_compression_suffix(entry: str) -> str:
    if entry.startswith(CHUNK_FOLDER_PREFIX):
        return unquote(entry.removeprefix(CHUNK_FOLDER_PREFIX))
    return re.sub(_COMPRESSION_SUFFIX, "", entry)


def _escape_glob(entry: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", entry)


@cache
def landed_file_name() -> Column:
    """Return an expression for the `LandedFile.name` of each row read from a landing folder."""
    entry = substring_index(substring_index("_metadata.file_path", "/", -3), "/", 1)
    encoded_name = substr(entry, lit(len(CHUNK_FOLDER_PREFIX) + 1))
    unchunked_name = regexp_replace(
        _unquote(col("_metadata.file_name")), _COMPRESSION_SUFFIX, ""
    )
    return (
        when(~entry.startswith(CHUNK_FOLDER_PREFIX), unchunked_name).when(
            ~entry.contains("%"), encoded_name
        )
        # Chunk folder names are percent-encoded twice: as a partition value, then as part of a URI.
        .otherwise(_unquote(_unquote(encoded_name)))
    )


def _unquote(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def write_landing_files(
    lines_df: DataFrame,
    landing_dir: str,
    compression: str = "none",
    piece_lines: int = LINES_PER_CHUNK,
) -> None:
    """Write (file_name, line_no, line_text) rows as chunked CSV files in a new landing folder.

    Line 1 of each file is its header. Used to ingest archived or repaired lines.
    """
    chunk_index = floor(greatest(col("line_no") - 2, lit(0)) / piece_lines)
    lines_df = lines_df.select(
        "file_name", chunk_index.alias("piece"), "line_no", "line_text"
    )
    headers_df = lines_df.filter(col("line_no") == 1).drop("piece")
    chunk_headers_df = (
        lines_df.select("file_name", "piece").distinct().join(headers_df, "file_name")
    )
    (
        lines_df.filter(col("line_no") > 1)
        .unionByName(chunk_headers_df)
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "piece")
        .option("maxRecordsPerFile", 0)
        .text(landing_dir, compression=compression)
    )
