"""Vectorised 64-bit hashing for jobs that hash every word of a corpus."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The five XXH64 primes, and the input length at which XXH64 switches to processing stripes.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets, including the final end offset."""
    texts = texts.cast(pa.binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(texts: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text's UTF-8 bytes.

    The overhead of an xxhash call far exceeds the cost of hashing a word, so short texts are
    grouped by length and hashed with vectorised arithmetic.
    """
    hashes = np.empty(len(texts), np.uint64)
    if not len(texts):
        return hashes
    data, offsets = string_buffers(texts)
    lengths = np.minimum(np.diff(offsets), _STRIPE_BYTES).astype(np.uint8)
    group_ends = np.cumsum(np.bincount(lengths, minlength=_STRIPE_BYTES))[
        :_STRIPE_BYTES
    ]
    *short_groups, long_rows = np.split(np.argsort(lengths, kind="stable"), group_ends)
    for length, rows in enumerate(short_groups):
        if len(rows):
            hashes[rows] = _hash_short(data, offsets[rows], length, seed)
    long_texts = texts.take(long_rows).cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes[long_rows] = np.fromiter(
        map(xxhash.xxh64_intdigest, long_texts, repeat(seed)), np.uint64
    )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word delimited by ASCII whitespace; return the hashes and per-text offsets.

    Words are read in place, eight bytes at a time, which is far cheaper than splitting the texts.
    """
    # Add spaces to separate the texts and to keep reads past the last word in bounds.
    data, offsets = string_buffers(
        pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
    )
    data = np.append(data, np.full(8, ord(" "), np.uint8))
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    strided_view = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
    first = strided_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    hashes = _avalanche(first + lengths.view(np.uint64) * _P1)
    rows = np.flatnonzero(lengths > 8)
    for offset in range(8, _STRIPE_BYTES, 8):
        remaining = lengths[rows] - offset
        chunk = strided_view[starts[rows] + offset] & _BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[rows] = _avalanche(hashes[rows] + chunk)
        rows = rows[remaining > 8]
    long_words = map(
        slice, starts[rows].tolist(), (starts[rows] + lengths[rows]).tolist()
    )
    hashes[rows] = np.fromiter(
        (xxhash.xxh64_intdigest(data[word]) for word in long_words), np.uint64
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    mixed = first * _P1
    mixed += second
    mixed ^= mixed >> 29
    mixed *= _P2
    return mixed


def _hash_short(
    data: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    def read_uint(width: int, offset: int) -> np.ndarray:
        strided_view = np.ndarray(
            len(data) - offset - width + 1, f"<u{width}", data, offset, (1,)
        )
        return strided_view[starts].astype(np.uint64, copy=False)

    state = np.full(len(starts), (seed + _P5 + length) % 2**64, np.uint64)
    for offset in range(0, length - 7, 8):
        state = (
            _rotate_left(state ^ _rotate_left(read_uint(8, offset) * _P2, 31) * _P1, 27)
            * _P1
            + _P4
        )
    if length % 8 >= 4:
        state = (
            _rotate_left(state ^ read_uint(4, length - length % 8) * _P1, 23) * _P2
            + _P3
        )
    for offset in range(length - length % 4, length):
        state = _rotate_left(state ^ read_uint(1, offset) * _P5, 11) * _P1
    return _avalanche(state)


def _avalanche(state: np.ndarray) -> np.ndarray:
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
