"""Executor-side helpers for corpus operators that process batches of text as flat word arrays."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from kerbtime.llm.corpus import sanitise_text
from kerbtime.llm.hashing import hash_strings

# Target bytes of text a task processes at a time. A single larger text is processed whole.
SLICE_BYTES = 4 * 1024 * 1024


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace into one flat array of words.

    Text i has `counts[i]` words, stored in `flat[bounds[i]:bounds[i + 1]]`.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.flat = word_lists.flatten()
        self.counts = list_lengths(word_lists)
        self.bounds = counts_to_offsets(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return counts_to_group_ids(self.counts)

    @property
    def distinct(self) -> pa.Array:
        """The distinct words, so that expensive per-word computations run only once."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        """The index of each word in `distinct`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        return hash_strings(self.flat)

    def join(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at `indices` with spaces, using `counts[i]` words for output text i."""
        return pc.binary_join(to_list_array(self.flat.take(indices), counts), " ")

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.flat.dictionary_encode()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand consecutive group sizes into a group index for each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at `starts[i]` and have length `counts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer values between consecutive offsets. Empty groups sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including the first row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists with the lengths in `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def to_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to an array of Python `bytes`."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. Combined subwindows may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield balanced row slices of up to roughly `target_size` each, without splitting a row."""
    if not len(sizes):
        return
    offsets = counts_to_offsets(sizes)
    slice_count = max(1, round(offsets[-1] / target_size))
    boundaries = np.searchsorted(
        offsets, np.arange(slice_count) * (offsets[-1] / slice_count)
    )
    boundaries = np.unique([*boundaries, len(sizes)]).tolist()
    yield from map(slice, boundaries, boundaries[1:])


def split_text_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with up to roughly `target_bytes` of `text` each."""
    for batch in batches:
        for rows in slice_by_size(byte_lengths(batch["text"]), target_bytes):
            yield batch[rows]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF of `return_type`. It receives bounded slices without nulls."""

    @arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_size(byte_lengths(texts))]
        )

    return map_batch(sanitise_text(text))
