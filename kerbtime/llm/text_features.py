"""Surface features that distinguish prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from kerbtime.llm.hashing import hash_pairs
from kerbtime.llm.words import (
    TokenizedTexts,
    to_bytes,
    to_list_array,
    byte_lengths,
    sum_by_group,
    map_texts,
    find_run_starts,
)

# Each byte class produces one feature: the fraction of the text's bytes in that class.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'():;-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
WORD_FEATURES = (
    "log_words",
    "mean_word_bytes",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "distinct_word_pairs",
    "commonest_word_pair",
)
FEATURES = (*BYTE_CLASSES, *WORD_FEATURES)

# Function words are short, so the short-word ratio substitutes for a stop-word list.
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_BYTE_CLASS_MASK = np.array(
    [
        [byte in byte_class for byte_class in BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)


def text_features(text: Column | str) -> Column:
    """Compute FEATURES over the full text as an array. Null or empty text produces all zeros."""
    return map_texts(
        lambda texts: to_list_array(
            feature_matrix(texts).ravel(), np.full(len(texts), len(FEATURES))
        ),
        text,
        "array<double>",
    )


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of FEATURES per text."""
    byte_arrays = (np.frombuffer(text, np.uint8) for text in to_bytes(texts))
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in byte_arrays], float
    )
    byte_ratios = (
        histograms @ _BYTE_CLASS_MASK / np.maximum(byte_lengths(texts), 1)[:, None]
    )

    words = TokenizedTexts(texts)
    row_indices = words.owners
    word_lengths = byte_lengths(words.flat)
    is_same_text = row_indices[1:] == row_indices[:-1]
    bigram_hashes = hash_pairs(words.hashes[:-1], words.hashes[1:])[is_same_text]
    totals = [
        sum_by_group(word_lengths, words.bounds),
        sum_by_group(
            (word_lengths > 1) & (word_lengths <= _SHORT_WORD_BYTES), words.bounds
        ),
        sum_by_group(word_lengths >= _LONG_WORD_BYTES, words.bounds),
        *_distinct_and_max_counts(row_indices, words.hashes, len(texts)),
        *_distinct_and_max_counts(
            row_indices[1:][is_same_text], bigram_hashes, len(texts)
        ),
    ]
    word_features = np.column_stack(totals) / np.maximum(words.counts, 1)[:, None]
    return np.column_stack([byte_ratios, np.log1p(words.counts), word_features])


def _distinct_and_max_counts(
    row_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    keys = np.sort(row_indices << 32 | (hashes >> 32).view(np.int64))
    run_starts = find_run_starts(keys)
    row_indices = keys[run_starts] >> 32
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, row_indices, np.diff(run_starts, append=len(keys)))
    return np.bincount(row_indices, minlength=num_texts), max_counts
