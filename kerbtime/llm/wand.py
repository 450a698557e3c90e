"""An inverted index with batched block-max WAND search (Ding and Suel, 2011).

All posting lists are split into blocks at the same entry ids, and each block stores its maximum
impact. A query skips any block whose summed maxima fall below the threshold, without reading its
postings. In the remaining blocks, WAND pivoting skips entries whose score upper bound is below the
threshold. Each (query, block) pair is a *lane*, and all lanes advance in one vectorized step.

Common terms occur in most queries and blocks, so they would dominate the cost of pruning. Their
maxima are stored in a dense matrix, so one matrix multiplication sums them for many queries.
"""

from collections.abc import Iterator

import numpy as np

from kerbtime.llm.words import (
    counts_to_offsets,
    sum_by_group,
    counts_to_group_ids,
    concat_ranges,
    find_run_starts,
    slice_by_size,
)

# Passages have so many terms that a larger block's maxima often reach the threshold by chance.
BLOCK_ENTRIES = 4
# A common term occurs in at least this fraction of blocks, so uses at most 16 dense cells per posting.
COMMON_SHARE = 1 / 16

_CURSOR_BATCH_SIZE = 250_000
# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-7
_FLOAT32_TOLERANCE = 1e-3

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index in which `terms[i]` contributes `impacts[i]` to the score of `entries[i]`."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = BLOCK_ENTRIES,
    ):
        order = np.lexsort((entries, terms))
        terms = terms[order].astype(np.int64)
        self._entries = entries[order].astype(np.int64)
        self._impacts = impacts[order]
        self._size = int(self._entries.max()) + 1
        self._postings = terms * self._size + self._entries
        self._block_count = -(-self._size // block_size)

        block_ids = self._entries // block_size
        self._firsts = find_run_starts(terms, block_ids)
        self._ends = np.append(self._firsts[1:], len(terms))
        self._blocks = block_ids[self._firsts]
        self._maxima = np.maximum.reduceat(self._impacts, self._firsts)
        self._blocks_per_term = np.bincount(terms[self._firsts])
        self._term_starts = counts_to_offsets(self._blocks_per_term)

        self._is_common = self._blocks_per_term >= max(
            COMMON_SHARE * self._block_count, 2
        )
        self._dense_rows = np.cumsum(self._is_common) - 1
        rows, blocks = self._places(np.flatnonzero(self._is_common))
        self._dense_places = np.full(
            (self._is_common.sum(), self._block_count), -1, np.int32
        )
        self._dense_places[rows, self._blocks[blocks]] = blocks
        self._ceilings = np.append(self._maxima * (1 + _FLOAT32_TOLERANCE), 0).astype(
            np.float32
        )
        self._dense_maxima = self._ceilings[self._dense_places]

    def search(self, queries: np.ndarray, terms: np.ndarray, threshold: float) -> Hits:
        """Return (query, entry, score) arrays for all scores at or above a positive threshold.

        Query `queries[i]` contains term `terms[i]`. Pairs must be distinct and sorted by query.
        """
        offsets = np.append(find_run_starts(queries), len(queries))
        query_ids = queries[offsets[:-1]]
        term_counts = np.diff(offsets)
        term_costs = np.where(self._is_common[terms], 1, self._blocks_per_term[terms])
        query_costs = sum_by_group(term_costs, offsets) + sum(self._dense_maxima.shape)
        hits = [(query_ids[:0], self._entries[:0], self._impacts[:0])]
        for batch in slice_by_size(query_costs, _CURSOR_BATCH_SIZE):
            batch_terms = terms[offsets[batch.start] : offsets[batch.stop]]
            for lanes, blocks in self._live_blocks(
                term_counts[batch], batch_terms, threshold
            ):
                for hit_lanes, entries, scores in self._walk(lanes, blocks, threshold):
                    hits.append(
                        (
                            query_ids[batch][hit_lanes // self._block_count],
                            entries,
                            scores,
                        )
                    )
        return tuple(map(np.concatenate, zip(*hits)))

    def impacts(self, terms: np.ndarray, entry: int) -> np.ndarray:
        """Return each term's contribution to the score of one entry."""
        keys = terms.astype(np.int64) * self._size + entry
        indices = np.minimum(
            np.searchsorted(self._postings, keys), len(self._postings) - 1
        )
        return self._impacts[indices] * (self._postings[indices] == keys)

    def _places(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into `terms`, posting block index) arrays for the terms' posting blocks."""
        counts = self._blocks_per_term[terms]
        return counts_to_group_ids(counts), concat_ranges(
            self._term_starts[terms], counts
        )

    def _live_blocks(
        self, term_counts: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (lane, posting block index) for blocks that cannot be pruned.

        `terms` is grouped by query, with `term_counts[i]` consecutive terms for query i.
        """
        queries = counts_to_group_ids(term_counts)
        is_common = self._is_common[terms]
        rows = self._dense_rows[terms[is_common]]
        query_matrix = np.zeros((len(term_counts), len(self._dense_maxima)), np.float32)
        query_matrix[queries[is_common], rows] = 1
        upper_bounds = (query_matrix @ self._dense_maxima).ravel()

        term_indices, blocks = self._places(terms[~is_common])
        lanes = (queries[~is_common] * self._block_count)[term_indices] + self._blocks[
            blocks
        ]
        np.add.at(upper_bounds, lanes, self._ceilings[blocks])
        is_candidate = upper_bounds >= threshold
        selected = np.flatnonzero(is_candidate[lanes])
        lanes, blocks = lanes[selected], blocks[selected]

        candidate_lanes = np.flatnonzero(is_candidate)
        row_counts = np.bincount(queries[is_common], minlength=len(term_counts))
        lane_queries = candidate_lanes // self._block_count
        row_starts = counts_to_offsets(row_counts)[lane_queries]
        row_counts = row_counts[lane_queries]
        for batch in slice_by_size(row_counts + 1, _CURSOR_BATCH_SIZE):
            in_batch = (lanes >= candidate_lanes[batch.start]) & (
                lanes <= candidate_lanes[batch.stop - 1]
            )
            dense_lanes = np.repeat(candidate_lanes[batch], row_counts[batch])
            dense_rows = rows[concat_ranges(row_starts[batch], row_counts[batch])]
            dense_blocks = self._dense_places[
                dense_rows, dense_lanes % self._block_count
            ]
            present = dense_blocks >= 0
            yield np.append(lanes[in_batch], dense_lanes[present]), np.append(
                blocks[in_batch], dense_blocks[present]
            )

    def _walk(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Run WAND within each lane, using one cursor per posting block."""
        cursors = self._firsts[blocks]
        while len(cursors):
            order = np.argsort(lanes * self._size + self._entries[cursors])
            lanes = lanes[order]
            blocks = blocks[order]
            cursors = cursors[order]
            pivots = self._pivots(lanes, blocks, cursors, threshold)
            active = np.flatnonzero(pivots >= 0)
            lanes = lanes[active]
            blocks = blocks[active]
            cursors = cursors[active]
            pivots = pivots[active]

            gaps = np.maximum(pivots - self._entries[cursors], 0)
            cursors = np.searchsorted(self._postings, self._postings[cursors] + gaps)
            on_pivot = (cursors < self._ends[blocks]) & (
                self._entries.take(cursors, mode="clip") == pivots
            )
            lane_starts = find_run_starts(lanes)
            scores = np.add.reduceat(
                self._impacts.take(cursors, mode="clip") * on_pivot, lane_starts
            )
            is_hit = scores >= threshold
            yield lanes[lane_starts[is_hit]], pivots[lane_starts[is_hit]], scores[
                is_hit
            ]

            cursors += on_pivot
            active = np.flatnonzero(cursors < self._ends[blocks])
            lanes = lanes[active]
            blocks = blocks[active]
            cursors = cursors[active]

    def _pivots(
        self,
        lanes: np.ndarray,
        blocks: np.ndarray,
        cursors: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return each sorted cursor's pivot: its lane's first candidate entry, or -1 if none."""
        offsets = np.append(find_run_starts(lanes), len(lanes))
        prefix_sums = np.append(0, np.cumsum(self._maxima[blocks]))
        prefix_ends = np.searchsorted(
            prefix_sums, prefix_sums[offsets[:-1]] + threshold - _ROUNDING_TOLERANCE
        )
        pivot_indices = np.clip(prefix_ends - 1, offsets[:-1], offsets[1:] - 1)
        pivots = np.where(
            prefix_ends <= offsets[1:], self._entries[cursors[pivot_indices]], -1
        )
        return np.repeat(pivots, np.diff(offsets))
