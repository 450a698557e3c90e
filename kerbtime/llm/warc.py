"""Read and write WARC files (ISO 28500) using Spark's built-in text source and sink.

Each record is a row with `headers`, a list of (name, value) in file order, and a binary `block`.
Spark handles all file I/O, so any file system works, large uncompressed files are split across
tasks, gzip files are streamed, and task retries do not duplicate output.
"""

import gzip
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    octet_length,
    regexp_replace,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbtime.llm.corpus import prepare
from kerbtime.llm.words import SLICE_BYTES
from kerbtime.sources.filesystem import Folder

Headers = list[tuple[str, str]]
# Headers, block, and the parse error, if any.
Record = tuple[Headers, bytes, str | None]

_HEADERS_TYPE = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
_RECORDS = pa.schema(
    [("headers", _HEADERS_TYPE), ("block", pa.binary()), ("problem", pa.string())]
)
RECORD_SCHEMA = from_arrow_schema(_RECORDS)

# A larger Content-Length is treated as corrupt, to avoid buffering a whole file in memory.
MAX_BLOCK_BYTES = 1024 * 1024 * 1024

_VERSION = b"WARC/1."
_RECORD_START = b"\n" + _VERSION
_BLANK_LINE = b"\r\n\r\n"
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH = re.compile(r"[0-9]{1,18}")
_FILE_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}
_GZIP_LEVEL = 6


def header(name: str) -> Column:
    """Return the first value of a record's header, matching its name case-insensitively."""
    matches = F.filter("headers", lambda field: lower(field["name"]) == name.lower())
    return get(matches, 0)["value"]


def write_warc(records: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write records as WARC 1.1 files in a new folder, one file per task.

    Content-Length is computed from the block, and a null block is written as empty. Null-valued
    headers are omitted, and line breaks in headers become spaces. Unless `compression` is "none",
    each record is a separate gzip member, which allows random access from an index.
    """
    if compression not in _FILE_SUFFIXES:
        raise ValueError(f"compression must be one of {', '.join(_FILE_SUFFIXES)}")
    prepare(records.sparkSession)
    block = coalesce("block", lit(b""))
    headers = F.filter(
        "headers", lambda field: lower(field["name"]) != "content-length"
    )
    lines = transform(
        headers, lambda field: concat(field["name"], lit(": "), field["value"])
    )
    lines = transform(lines, lambda line: regexp_replace(line, "[\r\n]", " "))
    length_header = concat(lit("Content-Length: "), octet_length(block).cast("string"))
    head = concat_ws("\r\n", lit("WARC/1.1"), lines, length_header).cast("binary")
    # The text sink appends a separator to each row, so use it to supply the record's final bytes.
    content = concat(head, lit(_BLANK_LINE), block)
    separator = _BLANK_LINE.decode()
    if compression == "gzip":
        content = arrow_udf(_compress_gzip_members, "binary")(content)
        separator = "\0"
    records.select(content.cast("string")).write.text(folder, "none", lineSep=separator)

    output_dir = Folder(records.sparkSession, folder)
    suffix = _FILE_SUFFIXES[compression]
    for name in output_dir.names("part-"):
        output_dir.move(name, f"{output_dir.path}/{name.removesuffix('.txt')}{suffix}")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed or gzip WARC files into rows of `headers`, `block` and `problem`.

    Files are split at every line that looks like a record start, then reassembled using
    Content-Length. Malformed data is returned as a row with `problem` set, and parsing resumes at
    the next record. A nested archive is reported the same way in the rare case that an input split
    boundary of an uncompressed file falls inside it.
    """
    prepare(spark)
    fragments = spark.read.text(path, lineSep=_RECORD_START.decode()).select(
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        (col("_metadata.file_block_start") == 0).alias("from_start"),
        col("value").cast("binary"),
    )
    return fragments.mapInArrow(
        lambda batches: to_record_batches(_read_splits(batches)), RECORD_SCHEMA
    )


def parse_head(head: bytes) -> tuple[str, Headers]:
    """Parse a WARC or HTTP header section into its start line and header fields."""
    start_line, *lines = _HEADER_CONTINUATION.sub(
        " ", head.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return start_line.strip(), [
        (name.strip(), value.strip()) for name, colon, value in fields if colon
    ]


def index_headers(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def to_record_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of bounded size."""

    def build_batch(rows: list[Record]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=_RECORDS)

    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record[1]) + sum(
            len(name) + len(value) for name, value in record[0]
        )
        if size >= SLICE_BYTES:
            yield build_batch(rows)
            rows, size = [], 0
    if rows:
        yield build_batch(rows)


def _compress_gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record and its trailing blank line as a gzip member, minus the final zero byte.

    The final byte is the most significant byte of the uncompressed size. If it is nonzero, an empty
    member is appended so that the byte removed is always zero.
    """

    def compress_record(record: bytes) -> bytes:
        member = gzip.compress(record + _BLANK_LINE, _GZIP_LEVEL, mtime=0)
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    return pa.array(map(compress_record, records.to_pylist()), pa.binary())


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (_, is_first_split), group in groupby(rows, itemgetter(0, 1)):
        fragments = map(itemgetter(2), group)
        leading = [next(fragments)] if is_first_split else []
        buffer = bytearray()
        for fragment in chain(leading, (_VERSION + fragment for fragment in fragments)):
            buffer += fragment + b"\n"
            yield from _consume_records(buffer, more_to_come=True)
        yield from _consume_records(buffer, more_to_come=False)


def _consume_records(buffer: bytearray, more_to_come: bool) -> Iterator[Record]:
    """Yield and remove records from `buffer`, leaving an incomplete one if more input follows."""
    while buffer and not buffer.isspace():
        next_start = buffer.find(_RECORD_START) + 1 or len(buffer)
        head, blank_line, rest = buffer[:next_start].partition(_BLANK_LINE)
        headers = parse_head(head)[1] if head.startswith(_VERSION) else []
        length = index_headers(headers).get("content-length", "")
        if not (
            blank_line
            and _CONTENT_LENGTH.fullmatch(length)
            and int(length) <= MAX_BLOCK_BYTES
        ):
            yield headers, bytes(buffer[:next_start]), "unreadable head"
            del buffer[:next_start]
            continue
        start = len(head) + len(blank_line)
        end = start + int(length)
        if buffer.startswith(_BLANK_LINE, end):
            yield headers, bytes(buffer[start:end]), None
            del buffer[: end + len(_BLANK_LINE)]
        elif more_to_come and len(buffer) < end + len(_BLANK_LINE):
            return
        else:
            yield headers, bytes(rest), "wrong length"
            del buffer[:next_start]
