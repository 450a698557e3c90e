"""Sharded lookup of many keys per document in a count table that is too large to broadcast.

A join would shuffle one row per word in the corpus and be skewed by common words. Instead,
documents are partitioned into batches and counts into shards. Each batch sends each shard one
request packet of distinct keys and receives their counts in the same order.

Requests can be several times larger than the texts, so a large corpus is processed in waves of
batches, and each wave's shuffle files are cleaned up before the next. Counts are sorted and
compressed once for all waves. Each task holds one shard in memory and streams the requests.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, pmod, xxhash64

from kerbtime.llm.corpus import materialise
from kerbtime.llm.packets import (
    PACKET_SCHEMA,
    split_into_packets,
    repartition_by_shard,
    compress_counts,
    decompress_counts,
    find,
    pack,
    sort_keys,
    unpack,
)
from kerbtime.llm.words import find_run_starts

BATCH_BYTES = 8 * 1024 * 1024
KEYS_PER_SHARD = 500_000
MAX_WAVES = 4
_BYTES_PER_ROW = 16


class BatchProcessor(Protocol):
    """Processor for one batch of documents that requires count lookups."""

    keys: np.ndarray

    def result(self, *counts: np.ndarray) -> pa.Table:
        """Return the batch's output rows, given one count array per table, aligned with `keys`."""


@dataclass(frozen=True)
class ShardedCounts:
    """Sharded lookup table. Each row has a `shard` ID and a chunk of its compressed `counts`."""

    rows: DataFrame
    shards: int


def shard_counts(counts: DataFrame, shards: int) -> ShardedCounts:
    """Partition (`key`, `count`) rows into compressed shards and materialise them."""

    def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, KEYS_PER_SHARD):
            yield pack(shards, 0, *(column.to_numpy() for column in table.columns))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            keys, values = unpack(batches, 2)
            keys, sort_indices = sort_keys(keys)
            compressed = compress_counts(keys, values[sort_indices])
            yield pa.record_batch(
                {"shard": batches[0]["shard"][:1], "counts": [compressed]}
            )

    packets = counts.selectExpr("bigint(key)", "bigint(count)").mapInArrow(
        pack_counts, PACKET_SCHEMA
    )
    sharded = repartition_by_shard(packets, shards).mapInArrow(
        compress, "shard int, counts binary"
    )
    return ShardedCounts(materialise(sharded), shards)


def map_with_counts(
    docs: DataFrame,
    counts: DataFrame,
    num_keys: int,
    processor_factory: Callable[[pa.Table], BatchProcessor],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    also: ShardedCounts | None = None,
) -> DataFrame:
    """Run a processor on each batch of (`doc_id`, `text`) rows with the counts for its keys.

    `counts` has `num_keys` rows of (`key`, `count`); missing keys default to 0. Keys should be
    hashes to avoid skewed shards. `also` is an optional second, larger lookup table. Rows are
    assigned to batches by content hash, so a retried task sends the same requests.
    """
    total_bytes = docs.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_batches = max(parallelism, math.ceil(total_bytes / batch_bytes))
    num_waves = min(num_batches // parallelism, MAX_WAVES)
    shards = (
        also.shards if also else max(parallelism, math.ceil(num_keys / KEYS_PER_SHARD))
    )
    tables = [shard_counts(counts, shards), *([also] if also else [])]
    width = len(tables)
    # Requests use their batch ID as `part`. Count tables use negative values so they sort first.
    count_packets = [
        table.rows.select("shard", lit(part), lit(0), array("counts"))
        for part, table in enumerate(tables, -width)
    ]

    def build_requests(batch: pa.Table) -> pa.Table:
        keys = np.sort(processor_factory(batch).keys)
        return pa.table(
            pack(shards, batch["batch"][0].as_py(), keys[find_run_starts(keys)])
        )

    def process_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        processor = processor_factory(batch)
        ranks = _dense_ranks(*sort_keys(processor.keys))
        key_counts = unpack(responses.sort_by("shard").to_batches(), width)
        return processor.result(*(key_counts.pop(0).take(ranks) for _ in range(width)))

    def group_by_batch(wave: int) -> GroupedData:
        batch_id = (
            pmod(xxhash64("doc_id", "text"), lit(num_batches))
            .cast("int")
            .alias("batch")
        )
        batched_docs = docs.toDF(*docs.columns).select(batch_id, "doc_id", "text")
        return batched_docs.filter(col("batch") % num_waves == wave).groupBy("batch")

    def process_wave(wave: int) -> DataFrame:
        requests = group_by_batch(wave).applyInArrow(build_requests, PACKET_SCHEMA)
        responses = (
            repartition_by_shard(
                reduce(DataFrame.union, count_packets, requests), shards
            )
            .sortWithinPartitions("part")
            .mapInArrow(partial(_lookup_counts, width=width), PACKET_SCHEMA)
        )
        return (
            group_by_batch(wave)
            .cogroup(responses.groupBy("part"))
            .applyInArrow(process_batch, schema)
        )

    return reduce(
        DataFrame.union,
        [materialise(process_wave(wave)) for wave in range(1, num_waves)],
        process_wave(0),
    )


def _lookup_counts(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Replace the keys in one shard's requests with their counts from each of `width` tables."""
    tables = [[] for _ in range(width)]
    for packets in batches:
        parts = packets["part"].to_numpy()
        request_start = np.searchsorted(parts, 0)
        for part, columns in zip(parts[:request_start], packets["columns"]):
            tables[part].append(decompress_counts(columns[0]))
        if not len(requests := packets[request_start:]):
            continue
        keys, sort_indices = sort_keys(*unpack([requests], 1))
        keys, ranks = keys[find_run_starts(keys)], _dense_ranks(keys, sort_indices)
        key_counts = np.zeros((width, len(keys)), np.int64)
        for column, table in zip(key_counts, tables):
            for table_keys, counts in table:
                table_indices, request_indices = find(keys, table_keys)
                column[request_indices] = counts[table_indices]
        headers = (requests[name].to_numpy() for name in ("shard", "part", "size"))
        yield split_into_packets(
            *headers, [column.take(ranks) for column in key_counts]
        )


def _dense_ranks(sorted_keys: np.ndarray, sort_indices: np.ndarray) -> np.ndarray:
    """Return each key's zero-based dense rank, in the original unsorted order."""
    ranks = np.zeros(len(sorted_keys), np.int32)
    ranks[sort_indices[1:]] = np.cumsum(
        sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32
    )
    return ranks


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    batches = iter(batches)
    for first_batch in batches:
        buffer = [first_batch]
        while (
            sum(map(len, buffer)) < min_rows
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
        yield pa.Table.from_batches(buffer)
