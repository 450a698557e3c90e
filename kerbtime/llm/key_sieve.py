"""A Bloom filter used to avoid shuffling keys that are definitely absent from a table.

It has false positives but no false negatives, so it never affects results. Its size is capped, so
a very large table only raises the false positive rate.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

KEYS_PER_SLOT = 6
MAX_SLOTS = 4 * 1024 * 1024
# Each key sets three bits in its 64-bit slot, selected by the key's 6-bit fields at these offsets.
_SHIFTS = (52, 55, 58)
_HASH_PREFIXES = np.arange(1 << (64 - _SHIFTS[0])) << _SHIFTS[0]
_MASK_BY_PREFIX = np.bitwise_or.reduce(
    [1 << (_HASH_PREFIXES >> shift & 63) for shift in _SHIFTS]
)


class BloomFilter:
    """A Bloom filter built from a single-column DataFrame of 64-bit hashes."""

    def __init__(self, keys: DataFrame):
        # Use a power of two so that slot lookup needs only a bit mask, not a division.
        num_slots = min(1 << (keys.count() // KEYS_PER_SLOT).bit_length(), MAX_SLOTS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
        )
        slot_masks = (
            keys.toDF("key")
            .groupBy(col("key").bitwiseAND(num_slots - 1).cast("int").alias("slot"))
            .agg(bit_or(expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        self._slots = np.zeros(num_slots, np.int64)
        self._slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that the table might contain."""
        bits = _MASK_BY_PREFIX.take((keys.view(np.uint64) >> _SHIFTS[0]).view(np.int64))
        return self._slots.take(keys & (len(self._slots) - 1)) & bits == bits
