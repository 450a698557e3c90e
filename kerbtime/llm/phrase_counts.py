"""Compute exact phrase (n-gram) counts for a corpus, with one pass per phrase length.

A phrase is a context plus the following token, keyed by a 64-bit hash. Each phrase is also the
context of the next token, so the counts at one depth identify the frequent contexts at the next.
Under the root context, end-of-text markers represent the start of a text.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, octet_length

from kerbtime.llm.corpus import select_id_and_text
from kerbtime.llm.count_lookup import BATCH_BYTES, ShardedCounts
from kerbtime.llm.hashing import hash_pairs, hash_words
from kerbtime.llm.key_sieve import BloomFilter
from kerbtime.llm.packets import (
    PACKET_SCHEMA,
    repartition_by_shard,
    compress_counts,
    pack,
    sort_keys,
    unpack,
)
from kerbtime.llm.words import (
    counts_to_offsets,
    byte_lengths,
    find_run_starts,
    slice_by_size,
    split_text_batches,
)

ROOT = 0
END = 1
# Bytes of input text per shard. A shard receives at most one phrase per token at each depth.
SHARD_BYTES = 16 * 1024 * 1024

# Process text in slices of this size so the working set fits in the CPU cache.
_CACHED_BYTES = 256 * 1024
_LEVEL_SCHEMA = (
    "shard int, tokens bigint, phrases bigint, counts binary, origins binary, "
    "frequent array<bigint>"
)


class Tokens:
    """Concatenated token hashes for a batch of texts. Text i has `counts[i]` tokens."""

    def __init__(self, texts: pa.Array):
        word_hashes, offsets = hash_words(pc.ascii_lower(texts))
        self.symbols = np.insert(word_hashes, offsets[1:], END).view(np.int64)
        self.counts = np.diff(offsets) + 1

    @classmethod
    def in_slices(cls, texts: pa.Array) -> Iterator["Tokens"]:
        """Tokenise the texts lazily in cache-sized slices."""
        return (
            cls(texts[rows])
            for rows in slice_by_size(byte_lengths(texts), _CACHED_BYTES)
        )

    def contexts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 0, yield each token's context and whether it lies within its text."""
        contexts = np.full(len(self.symbols), ROOT)
        in_bounds = np.ones(len(self.symbols), bool)
        yield contexts, in_bounds
        starts = counts_to_offsets(self.counts)[:-1]
        while True:
            # An end marker precedes each text; the first text wraps around to the last marker.
            contexts = np.roll(hash_context(contexts) ^ self.symbols, 1)
            yield contexts, in_bounds
            in_bounds = np.roll(in_bounds, 1)
            in_bounds[starts] = False


def hash_context(contexts: np.ndarray) -> np.ndarray:
    """Hash each context. A phrase key is the XOR of this hash and the token hash."""
    return hash_pairs(contexts.view(np.uint64), np.uint64(END)).view(np.int64)


def count_phrases(
    docs: DataFrame,
    max_depth: int,
    min_count: int,
    store: Callable[[DataFrame], DataFrame],
) -> ShardedCounts:
    """Count all words, and all phrases whose context occurs at least `min_count` times.

    Bloom filter false positives may admit a few rarer contexts, which are also counted in full.
    Besides `counts`, each (`shard`, `depth`) row holds the number of `tokens` and distinct
    `phrases`, the `origins` of repeated phrases (their contexts, followed by the parent contexts)
    and the `frequent` contexts.
    """
    texts = select_id_and_text(docs).select("text")
    sc = docs.sparkSession.sparkContext
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shards = max(sc.defaultParallelism, math.ceil(total_bytes / SHARD_BYTES))
    levels = []
    for depth in range(max_depth + 1):
        bloom_filter = (
            BloomFilter(levels[-1].select(explode("frequent"))) if depth else None
        )
        broadcast_filter = sc.broadcast(bloom_filter)
        count_fn = partial(
            _count_batches, depth=depth, sieve=broadcast_filter, shards=shards
        )
        packets = repartition_by_shard(
            texts.mapInArrow(count_fn, PACKET_SCHEMA), shards
        )
        merge_fn = partial(
            _merge_counts,
            depth=depth,
            least=min_count if depth < max_depth else math.inf,
        )
        try:
            level = store(packets.mapInArrow(merge_fn, _LEVEL_SCHEMA))
        finally:
            broadcast_filter.destroy()
        levels.append(level.withColumn("depth", lit(depth)))
    return ShardedCounts(reduce(DataFrame.union, levels), shards)


def _extract_phrases(
    tokens: Tokens, depth: int, sieve: BloomFilter | None
) -> list[np.ndarray]:
    """Return the key, context and parent context of phrases whose context passes the Bloom filter.

    Columns that are always `ROOT` at this depth are omitted.
    """
    if not depth:
        return [hash_context(np.array([ROOT])) ^ tokens.symbols]
    (parents, _), (contexts, in_bounds) = next(
        islice(pairwise(tokens.contexts()), depth - 1, None)
    )
    indices = np.flatnonzero(in_bounds & sieve.passes(contexts))
    contexts = contexts[indices]
    return [
        hash_context(contexts) ^ tokens.symbols[indices],
        contexts,
        parents[indices],
    ][: depth + 1]


def _count_batches(
    batches: Iterator[pa.RecordBatch], depth: int, sieve: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        chunks = (
            _extract_phrases(tokens, depth, sieve.value)
            for tokens in Tokens.in_slices(batch["text"])
        )
        keys, *origins = map(np.concatenate, zip(*chunks))
        keys, indices = sort_keys(keys)
        run_starts = find_run_starts(keys)
        keys, indices, counts = (
            keys[run_starts],
            indices[run_starts],
            np.diff(run_starts, append=len(keys)),
        )
        origins = [column[indices] for column in origins]
        return pack(shards, depth, keys, counts, *origins)

    return map(count_batch, split_text_batches(batches, BATCH_BYTES))


def _merge_counts(
    batches: Iterator[pa.RecordBatch], depth: int, least: float
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    shard = batches[0]["shard"].take([0])
    keys, counts, *origins = unpack(batches, 2 + min(depth, 2))
    batches.clear()
    keys, indices = sort_keys(keys)
    run_starts = find_run_starts(keys)
    keys = keys[run_starts]
    counts = np.add.reduceat(counts[indices], run_starts)

    repeated = np.flatnonzero(counts > 1)
    contexts = np.full((2, len(repeated)), ROOT)
    for row, column in zip(contexts, origins):
        row[:] = column[indices[run_starts[repeated]]]
    is_extendable = (keys[repeated] ^ hash_context(contexts[0]) != END) | (depth == 0)
    yield pa.record_batch(
        {
            "shard": shard,
            "tokens": [counts.sum()],
            "phrases": [len(keys)],
            "counts": [compress_counts(keys, counts)],
            "origins": [contexts.tobytes()],
            "frequent": pa.array(
                [keys[repeated[is_extendable & (counts[repeated] >= least)]]]
            ),
        }
    )
