"""KL divergence between the next-token distributions of each frequent context and its parent.

Estimates use leave-one-out counts. Otherwise every context would appear to diverge by overitting
to the rare words that happened to follow it. Only repeated phrases are needed, since the rest of a
context's total count consists of singletons.

Each phrase is shuffled first to the shard holding its token's count under the parent, then to the
shard of its context. Both keep only their own keys in memory, so the phrases of a common word can
be streamed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbtime.llm.count_lookup import ShardedCounts
from kerbtime.llm.packets import (
    PACKET_SCHEMA,
    repartition_by_shard,
    decompress_counts,
    find,
    unpack_part,
    pack,
    sort_keys,
    unpack,
)
from kerbtime.llm.phrase_counts import ROOT, hash_context
from kerbtime.llm.words import find_run_starts

# Packet types (the `part` column), in the order a shard reads them.
_HELD, _SIZES, _PHRASES = range(3)
_CONTEXTS_SCHEMA = "context bigint, parent bigint, depth bigint, total bigint, kinds bigint, divergence double"

_Batches = Iterator[pa.RecordBatch]


def context_divergences(
    phrases: ShardedCounts, train_tokens: int, discount: float
) -> DataFrame:
    """Compute the Kullback-Leibler `divergence` in nats for each frequent `context`.

    Contexts come from `count_phrases`. Each row also has the context's `parent` and `depth`, and
    its total (`total`) and distinct (`kinds`) next-token counts.
    """
    shards = phrases.shards

    def shuffle_and_sort(packets: DataFrame) -> DataFrame:
        return repartition_by_shard(packets, shards).sortWithinPartitions("part")

    requests = phrases.rows.mapInArrow(
        partial(_route_to_parents, shards=shards), PACKET_SCHEMA
    )
    responses = shuffle_and_sort(requests).mapInArrow(
        partial(_route_to_contexts, shards=shards), PACKET_SCHEMA
    )
    emit_unigrams = partial(
        _emit_root_children, shards=shards, train_tokens=train_tokens
    )
    unigrams = phrases.rows.filter("depth = 0").mapInArrow(emit_unigrams, PACKET_SCHEMA)
    return shuffle_and_sort(responses.union(unigrams)).mapInArrow(
        partial(_compute_divergences, discount=discount), _CONTEXTS_SCHEMA
    )


def _iter_repeated_phrases(levels: _Batches) -> Iterator[tuple]:
    """Yield each stored row's depth, followed by the keys, counts, contexts, parents and
    frequent-context flags of its repeated phrases."""
    for batch in levels:
        columns = (batch[name] for name in ("depth", "counts", "origins", "frequent"))
        for depth, compressed, origins, frequent in zip(*columns):
            keys, counts = decompress_counts(compressed)
            keys = keys[counts > 1]
            counts = counts[counts > 1]
            contexts, parents = np.frombuffer(origins.as_py(), np.int64).reshape(
                2, len(keys)
            )
            is_frequent = np.zeros(len(keys), bool)
            is_frequent[np.searchsorted(keys, frequent.values.to_numpy())] = True
            yield depth.as_py(), keys, counts, contexts, parents, is_frequent


def _emit_root_children(levels: _Batches, shards: int, train_tokens: int) -> _Batches:
    for _, keys, counts, _, _, is_frequent in _iter_repeated_phrases(levels):
        constant_columns = (
            np.full(is_frequent.sum(), value) for value in (1, ROOT, train_tokens)
        )
        yield pack(
            shards, _HELD, keys[is_frequent], counts[is_frequent], *constant_columns
        )


def _route_to_parents(levels: _Batches, shards: int) -> _Batches:
    for depth, keys, counts, contexts, parents, is_frequent in _iter_repeated_phrases(
        levels
    ):
        yield pack(shards, _HELD, keys, counts)
        if depth:
            backoff_keys = keys ^ hash_context(contexts) ^ hash_context(parents)
            context_columns = keys * is_frequent, (depth + 1) * is_frequent
            yield pack(
                shards, _PHRASES, backoff_keys, contexts, counts, *context_columns
            )


def _route_to_contexts(batches: _Batches, shards: int) -> _Batches:
    (shard_keys, shard_counts), remaining = _load_shard_state(batches, 2)
    for packets in remaining:
        backoff_keys, contexts, counts, keys, depths = unpack_part(packets, _PHRASES, 5)
        # A parent count can only be missing if the context was a Bloom filter false positive.
        matched, shard_idx = find(shard_keys, backoff_keys)
        parent_counts = np.zeros_like(counts)
        parent_counts[matched] = shard_counts[shard_idx]
        idx = np.flatnonzero(depths)
        yield pack(
            shards,
            _HELD,
            keys[idx],
            counts[idx],
            depths[idx],
            backoff_keys[idx],
            parent_counts[idx],
        )

        contexts, order = sort_keys(contexts)
        counts = counts[order]
        starts = find_run_starts(contexts)
        sizes = np.add.reduceat(counts, starts), np.diff(starts, append=len(counts))
        yield pack(shards, _SIZES, contexts[starts], *sizes)
        yield pack(shards, _PHRASES, contexts, counts, parent_counts[order])


def _compute_divergences(batches: _Batches, discount: float) -> _Batches:
    (contexts, total, depth, parent, parent_total), remaining = _load_shard_state(
        batches, 5
    )
    num_singletons = total.copy()
    num_distinct = total.copy()
    gain = np.zeros(len(total))
    for packets in remaining:
        context_keys, repeated_total, repeated_distinct = unpack_part(
            packets, _SIZES, 3
        )
        matched, idx = find(contexts, context_keys)
        np.subtract.at(num_singletons, idx, repeated_total[matched])
        np.subtract.at(num_distinct, idx, (repeated_total - repeated_distinct)[matched])

        context_keys, count, parent_count = unpack_part(packets, _PHRASES, 3)
        matched, idx = find(contexts, context_keys)
        count = count[matched]
        parent_prob = (parent_count[matched] - 1) / (parent_total[idx] - 1)
        ratio = (
            (count - 1 - discount) / parent_prob + discount * num_distinct[idx]
        ) / (total[idx] - 1)
        np.add.at(gain, idx, count * np.log(ratio))
    # A singleton only gets backoff probability, so its ratio to the parent is the backoff weight.
    backoff_weight = discount * np.maximum(num_distinct - 1, 1) / (total - 1)
    divergence = (gain + num_singletons * np.log(backoff_weight)) / total
    yield pa.record_batch(
        [contexts, parent, depth, total, num_distinct, divergence],
        ["context", "parent", "depth", "total", "kinds", "divergence"],
    )


def _load_shard_state(
    batches: _Batches, width: int
) -> tuple[list[np.ndarray], _Batches]:
    """Return the shard's `_HELD` columns sorted by key, and an iterator over remaining packets."""
    state_batches, remaining = [], iter(batches)
    for packets in remaining:
        end = np.searchsorted(packets["part"].to_numpy(), _HELD, "right")
        state_batches.append(packets[:end])
        if end < len(packets):
            remaining = chain([packets[end:]], remaining)
            break
    keys, *columns = unpack(state_batches, width)
    keys, order = sort_keys(keys)
    return [keys, *(column[order] for column in columns)], remaining
