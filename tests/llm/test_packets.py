"""Tests for packet serialization round trips and word hash collisions."""

import numpy as np
import pyarrow as pa

from kerbtime.llm.hashing import hash_words
from kerbtime.llm.packets import (
    compress_counts,
    decompress_counts,
    pack,
    sort_keys,
    unpack,
)
from tests.llm.samples import make_edge_case_rows, split_words

KEYS = np.append(
    np.random.default_rng(0).integers(-(2**63), 2**63, 1000),
    [2**63 - 1, 3, 1, 2, 1, 0, -(2**63)],
)


def test_sorts_keys_that_differ_only_in_low_bits():
    keys, indices = sort_keys(KEYS)
    assert keys.tolist() == KEYS[indices].tolist() == sorted(KEYS)
    assert sorted(indices) == list(range(len(KEYS)))


def test_unpacks_packets_with_mixed_integer_widths():
    columns = [
        max_value - np.arange(len(KEYS)) % 100
        for max_value in (255, 256, 2**32 - 1, 2**32, 50)
    ]
    packets = pa.concat_batches([pack(7, 0, KEYS, column) for column in columns])
    assert packets["shard"].to_pylist() == list(range(7)) * len(columns)
    expected = [pair for column in columns for pair in zip(KEYS, column)]
    assert sorted(zip(*unpack([packets[:3], packets[3:], packets[:0]], 2))) == sorted(
        expected
    )


def test_count_compression_round_trips():
    keys = np.sort(KEYS)
    counts = np.arange(len(KEYS)) ** 6
    assert np.array_equal(
        decompress_counts(pa.scalar(compress_counts(keys, counts))), [keys, counts]
    )


def test_hashes_are_equal_iff_words_are_equal():
    similar_words = [
        char * length + suffix
        for char in "a\0"
        for length in range(42)
        for suffix in "ab\0"
    ]
    texts = [
        *(text or "" for _, text in make_edge_case_rows()),
        " ".join(similar_words),
        *similar_words,
        "",
    ]
    hashes, offsets = hash_words(pa.array(["cut off", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
