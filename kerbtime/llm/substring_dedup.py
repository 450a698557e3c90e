"""Substring deduplication against earlier documents using relative Lempel-Ziv parsing.

Every document is split into reference blocks, and all blocks are indexed (`reference_index`). Each
document is then factorised greedily, from left to right, against the earlier documents' blocks that
the index returns for it. Factors at least one window long are duplicate spans; all other words are
literals and are kept. Hashes only identify candidate matches: each factor is verified word by word.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from kerbtime.llm.corpus import select_id_and_text
from kerbtime.llm.hashing import hash_pairs
from kerbtime.llm.reference_index import build_reference_blocks
from kerbtime.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    byte_lengths,
    sum_by_group,
    list_lengths,
    concat_ranges,
    slice_by_size,
    reduce_sliding_windows,
)

_SPAN_FIELDS = ("start", "end", "source_id", "source_start")
_SPANS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
    f"spans array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_windows: int = 128
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller `doc_id`.

    For each row, returns `doc_id`, `n_words`, `n_removed`, `kept_text` (the remaining words, joined
    by single spaces) and `spans`: the removed word ranges [start, end), which may overlap, each
    with one earlier occurrence. `block_windows` sets the reference block size and does not affect
    the output text.

    Passages are matched against the original input, and repeats within a document are kept. Null
    text has no words. Rows with the same ID are all returned and are not deduplicated against each
    other. Rows with a null ID are neither deduplicated nor used as references. Other columns are
    ignored, and empty input produces empty output.
    """
    if window < 1 or block_windows < 1:
        raise ValueError("window and block_windows must be at least 1")
    texts = select_id_and_text(docs)
    with_id = texts.filter(isnotnull("doc_id"))
    without_id = texts.filter(isnull("doc_id"))
    references = build_reference_blocks(with_id, window, block_windows)
    null_references = lit(None).cast(references.schema["references"].dataType)
    parse = partial(_parse_batches, window=window)
    # Union after parsing so that block extraction and parsing can share one shuffle of the texts.
    parsed = with_id.join(references, "doc_id", "left").mapInArrow(
        parse, _RESULT_SCHEMA
    )
    return parsed.union(
        without_id.withColumn("references", null_references).mapInArrow(
            parse, _RESULT_SCHEMA
        )
    )


class Factoriser:
    """Greedily factorises one text against others. Positions are word offsets across all texts."""

    def __init__(self, words: TokenizedTexts, window: int):
        self._words = words
        self._window = window
        self._hashes = reduce_sliding_windows(words.hashes, window, hash_pairs)
        self._windows = np.maximum(words.counts - window + 1, 0)

    def factors(
        self, target_index: int, reference_indices: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, length, source position) for each factor at least one window long."""
        seeds = concat_ranges(
            self._words.bounds[reference_indices], self._windows[reference_indices]
        )
        seeds = seeds[np.argsort(self._hashes[seeds], kind="stable")]
        seed_hashes = self._hashes[seeds]
        positions = self._words.bounds[target_index] + np.arange(
            self._windows[target_index]
        )
        lower_bounds = np.searchsorted(seed_hashes, self._hashes[positions])
        has_seed = (
            seed_hashes.take(lower_bounds, mode="clip") == self._hashes[positions]
        )
        positions = positions[has_seed]
        lower_bounds = lower_bounds[has_seed]

        i = 0
        while i < len(positions):
            pos = int(positions[i])
            upper_bound = seed_hashes.searchsorted(self._hashes[pos], "right")
            length, source_pos = self._longest_match(
                pos, seeds[lower_bounds[i] : upper_bound]
            )
            if length < self._window:
                i += 1
                continue
            yield pos, length, source_pos
            # Resuming at the match end would miss an overlapping match that ends shortly after it.
            match_end = pos + length
            i = positions.searchsorted(match_end, "right") - 1
            if positions[i] + self._window <= match_end:
                i += 1

    def _longest_match(self, pos: int, candidates: np.ndarray) -> tuple[int, int]:
        """Return the longest match's length and source position. Ties go to the first candidate."""
        hashes = self._words.hashes
        words = self._words.flat
        max_lengths = np.minimum(self._words_from(candidates), self._words_from(pos))
        offsets = np.arange(max_lengths.max())
        is_equal = (
            hashes.take(candidates[:, None] + offsets, mode="clip")
            == hashes[pos + offsets]
        )
        lengths = np.minimum(
            np.logical_and.accumulate(is_equal, axis=1).sum(axis=1), max_lengths
        )
        length = int(lengths.max())
        source_pos = int(candidates[lengths.argmax()])
        is_exact_match = words.slice(pos, length).equals(
            words.slice(source_pos, length)
        )
        return length if is_exact_match else 0, source_pos

    def _words_from(self, positions: np.ndarray | int) -> np.ndarray:
        return self._words.bounds[self._words.owners[positions] + 1] - positions


def _parse_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        references = batch["references"]
        block_bytes = byte_lengths(references.flatten().field("text"))
        reference_bytes = sum_by_group(
            block_bytes, counts_to_offsets(list_lengths(references))
        )
        for row_slice in slice_by_size(byte_lengths(batch["text"]) + reference_bytes):
            yield _parse(batch[row_slice], window)


def _parse(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    num_rows = batch.num_rows
    blocks = batch["references"].flatten()
    block_offsets = counts_to_offsets(list_lengths(batch["references"]))
    block_codes = blocks.field("text").dictionary_encode().indices.to_numpy()
    source_ids = blocks.field("source_id").to_pylist()
    source_starts = blocks.field("source_start").to_pylist()
    words = TokenizedTexts(pa.concat_arrays([batch["text"], blocks.field("text")]))
    factoriser = Factoriser(words, window)

    keep_mask = np.ones(words.bounds[num_rows], bool)
    spans = [[] for _ in range(num_rows)]
    for row in np.flatnonzero(np.diff(block_offsets)):
        block_start, block_end = block_offsets[row : row + 2]
        unique_blocks = block_start + np.sort(
            np.unique(block_codes[block_start:block_end], return_index=True)[1]
        )
        for pos, length, source_pos in factoriser.factors(
            row, num_rows + unique_blocks
        ):
            keep_mask[pos : pos + length] = False
            block = words.owners[source_pos] - num_rows
            source_start = (
                source_starts[block] + source_pos - words.bounds[num_rows + block]
            )
            start = pos - words.bounds[row]
            _add_span(
                spans[row], start, start + length, source_ids[block], source_start
            )

    kept_counts = sum_by_group(keep_mask, words.bounds[: num_rows + 1])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts[:num_rows],
            "n_removed": words.counts[:num_rows] - kept_counts,
            "kept_text": words.join(np.flatnonzero(keep_mask), kept_counts),
            "spans": pa.array(spans, _SPANS_TYPE),
        }
    )


def _add_span(
    spans: list[tuple], start: int, end: int, source_id: int, source_start: int
) -> None:
    """Append a span, or extend the previous one if it was only cut off by a block boundary."""
    if spans:
        last_start, last_end, last_id, last_source_start = spans[-1]
        is_aligned = (
            last_id == source_id
            and source_start - last_source_start == start - last_start
        )
        if is_aligned and start <= last_end:
            spans[-1] = (last_start, end, source_id, last_source_start)
            return
    spans.append((start, end, source_id, source_start))
