"""Index mapping each document to the blocks of earlier documents it shares a window with.

A window is a fixed number of consecutive words. Block b of a document contains the windows starting
from word b * block_windows, so each window is fully contained in one block. Only one earlier block
is needed per window, which keeps the cost linear no matter how often a passage is duplicated.

Emitting every window would shuffle several times the corpus size, so candidates are pruned first:

1. A window's *anchor* is its minimizer: the minimum hash of its shorter n-grams. Equal windows have
   equal anchors. Adjacent windows usually share an anchor and form a *run*, stored as one row.
2. Runs whose anchor appears in no other document are dropped. This removes most of the corpus.
3. A run that appears verbatim in an earlier document references its first occurrence.
4. Only first occurrences with the same anchor but different content are compared window by window.

Each step aggregates before joining, so hot keys are combined map-side and split in the join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
)

from kerbtime.llm.corpus import materialise
from kerbtime.llm.hashing import hash_pairs
from kerbtime.llm.words import (
    TokenizedTexts,
    list_lengths,
    counts_to_group_ids,
    concat_ranges,
    find_run_starts,
    reduce_sliding_windows,
    split_text_batches,
)

_RUNS_SCHEMA = "doc_id bigint, start int, windows int, anchor bigint, content bigint"
_WINDOWS_SCHEMA = "doc_id bigint, start int, content bigint"
_BLOCKS_SCHEMA = "source_id bigint, source_start int, text string"


def build_reference_blocks(
    texts: DataFrame, window: int, block_windows: int
) -> DataFrame:
    """Return `references` (source_id, source_start, text) per `doc_id` that repeats earlier text.

    Together, they cover every window of the document that also occurs in one with a smaller ID.
    """
    first_block = col("source_start") - col("source_start") % block_windows
    last_window = col("source_start") + col("windows") - 1
    block_starts = sequence(first_block, last_window, lit(block_windows))
    required_blocks = materialise(
        _find_earlier_occurrences(texts, window)
        .select("doc_id", "source_id", explode(block_starts).alias("source_start"))
        .distinct()
    )
    window_ranges = required_blocks.select(
        "source_id", "source_start", lit(block_windows)
    ).distinct()
    blocks = _with_texts(
        window_ranges.toDF("doc_id", "start", "windows"), texts
    ).mapInArrow(partial(_extract_blocks, window=window), _BLOCKS_SCHEMA)
    references = collect_set(struct("source_id", "source_start", "text"))
    return (
        required_blocks.join(blocks, ["source_id", "source_start"])
        .groupBy("doc_id")
        .agg(sort_array(references).alias("references"))
    )


def _find_earlier_occurrences(texts: DataFrame, window: int) -> DataFrame:
    """Return the window ranges (`source_id`, `source_start`, `windows`) each `doc_id` repeats."""
    runs = materialise(
        texts.mapInArrow(partial(_extract_anchored_runs, window=window), _RUNS_SCHEMA)
    )
    runs = materialise(
        runs.join(_find_multivalued_keys(runs, "anchor", "doc_id"), "anchor")
    )

    first_occurrence = F.min(struct("doc_id", "start", "windows")).alias("first")
    run_keys = ["anchor", "content"]
    first_runs = materialise(
        runs.groupBy(*run_keys).agg(first_occurrence).select(*run_keys, "first.*")
    )
    repeated_runs = _join_first_occurrences(runs, first_runs, run_keys)

    candidate_runs = first_runs.join(
        _find_multivalued_keys(first_runs, "anchor", "content"), "anchor"
    )
    windows = materialise(
        _with_texts(candidate_runs, texts).mapInArrow(
            partial(_hash_windows, window=window), _WINDOWS_SCHEMA
        )
    )
    first_windows = materialise(
        windows.groupBy("content")
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("start", "doc_id").alias("start"),
            F.max("doc_id").alias("last_id"),
        )
        .filter("doc_id < last_id")
        .select("content", "doc_id", "start", lit(1).alias("windows"))
    )
    return repeated_runs.union(
        _join_first_occurrences(windows, first_windows, ["content"])
    )


def _find_multivalued_keys(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return keys with multiple distinct values, materialised so Spark can split skewed joins."""
    is_multivalued = (F.min(value_col) < F.max(value_col)).alias("varies")
    return materialise(
        df.groupBy(key_col).agg(is_multivalued).filter("varies").select(key_col)
    )


def _join_first_occurrences(
    occurrences: DataFrame, first_occurrences: DataFrame, join_keys: list[str]
) -> DataFrame:
    sources = first_occurrences.withColumnsRenamed(
        {"doc_id": "source_id", "start": "source_start"}
    )
    return (
        occurrences.select("doc_id", *join_keys)
        .join(sources, join_keys)
        .filter("source_id < doc_id")
        .select("doc_id", "source_id", "source_start", "windows")
    )


def _with_texts(window_ranges: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each text to its window ranges, collected into a single `stretches` array."""
    range_list = collect_list(struct("start", "windows")).alias("stretches")
    return texts.join(window_ranges.groupBy("doc_id").agg(range_list), "doc_id")


def _extract_anchored_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    # Longer anchors produce fewer chance matches; shorter ones produce fewer runs.
    anchor_words = max(1, window // 3)
    for batch in split_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        if not len(window_starts):
            continue
        ngram_hashes = reduce_sliding_windows(words.hashes, anchor_words, hash_pairs)
        anchors = reduce_sliding_windows(
            ngram_hashes, window - anchor_words + 1, np.minimum
        )[window_starts]
        run_starts = find_run_starts(anchors, words.owners[window_starts])
        run_hashes = np.add.reduceat(
            reduce_sliding_windows(words.hashes, window, hash_pairs)[window_starts],
            run_starts,
        )
        row_indices = words.owners[window_starts[run_starts]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": (window_starts[run_starts] - words.bounds[row_indices]).astype(
                    np.int32
                ),
                "windows": np.diff(run_starts, append=len(window_starts)).astype(
                    np.int32
                ),
                "anchor": anchors[run_starts].view(np.int64),
                "content": run_hashes.view(np.int64),
            }
        )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        row_indices, starts, counts = _get_window_ranges(batch, words, window)
        row_indices = np.repeat(row_indices, counts)
        starts = concat_ranges(starts, counts)
        window_hashes = reduce_sliding_windows(words.hashes, window, hash_pairs)[
            words.bounds[row_indices] + starts
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts.astype(np.int32),
                "content": window_hashes.view(np.int64),
            }
        )


def _extract_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        row_indices, starts, counts = _get_window_ranges(batch, words, window)
        lengths = counts + window - 1
        yield pa.record_batch(
            {
                "source_id": batch["doc_id"].take(row_indices),
                "source_start": starts,
                "text": words.join(
                    concat_ranges(words.bounds[row_indices] + starts, lengths), lengths
                ),
            }
        )


def _get_window_ranges(
    batch: pa.RecordBatch, words: TokenizedTexts, window: int
) -> tuple[np.ndarray, ...]:
    """Return each range's row index, start offset and window count, clipped to its text."""
    window_ranges = batch["stretches"].flatten()
    row_indices = counts_to_group_ids(list_lengths(batch["stretches"]))
    starts = window_ranges.field("start").to_numpy()
    available = words.counts[row_indices] - window + 1 - starts
    counts = np.minimum(window_ranges.field("windows").to_numpy(), available)
    return row_indices[counts > 0], starts[counts > 0], counts[counts > 0]
