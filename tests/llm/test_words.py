"""Test the array helpers against reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from kerbtime.llm.hashing import hash_strings
from kerbtime.llm.words import TokenizedTexts, slice_by_size, reduce_sliding_windows
from tests.llm.samples import make_edge_case_rows, generate_text, split_words


def test_splits_words_on_ascii_whitespace():
    texts = [text or "" for _, text in make_edge_case_rows()]
    words = TokenizedTexts(pa.array(["cut off", *texts])[1:])
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.flat.to_pylist() == [
        word for text in texts for word in split_words(text)
    ]


@pytest.mark.parametrize("seed", [0, 42])
def test_hashes_match_xxhash_across_string_lengths(seed):
    texts = [
        generate_text(text_seed, 40)[:length]
        for text_seed in range(4)
        for length in range(70)
    ]
    expected = [xxhash.xxh64_intdigest(text.encode(), seed) for text in texts]
    assert hash_strings(pa.array(texts), seed).tolist() == expected
    assert hash_strings(pa.array(texts)[5:9], seed).tolist() == expected[5:9]


@pytest.mark.parametrize("width", [1, 2, 7, 30, 31])
def test_sliding_minimum(width):
    values = np.random.default_rng(0).integers(0, 1000, 30)
    expected = [min(values[i : i + width]) for i in range(31 - width)]
    assert reduce_sliding_windows(values, width, np.minimum).tolist() == expected


@pytest.mark.parametrize(
    "sizes", [[], [0, 0], [5] * 40, [1, 900, 1], [900, 0, 0], [0, 0, 900]]
)
def test_slices_cover_each_row_exactly_once(sizes):
    rows = list(range(len(sizes)))
    assert [
        row
        for batch_slice in slice_by_size(np.array(sizes, int), 20)
        for row in rows[batch_slice]
    ] == rows
