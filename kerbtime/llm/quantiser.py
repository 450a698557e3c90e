"""IVF-PQ: inverted lists with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_DIMENSIONS = 4
CODES_PER_SUBSPACE = 256

_KMEANS_ITERATIONS = 8
_POINTS_PER_CODE = 32
_CALIBRATION_PAIRS = 4096
_DISTANCE_BATCH_SIZE = 1 << 20
# Upper bound on the float32 rounding error in a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ index for unit vectors.

    centroids: one row per inverted list. Each vector is assigned to its nearest centroid's list.
    codebooks: the codewords of each subspace, indexed by code.
    margin: a query probes every list whose boundary with its assigned list is within this distance.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    margin: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, threshold: float, recall: float
    ) -> "Quantiser":
        """Train on unit vectors, targeting `recall` for pairs at cosine similarity `threshold`."""
        rng = np.random.default_rng(0)
        num_subspaces = math.ceil(sample.shape[1] / SUBSPACE_DIMENSIONS)
        points = _pad_or_truncate(sample, num_subspaces * SUBSPACE_DIMENSIONS)
        centroids = _kmeans(points, num_lists, rng)
        subsample = points[: CODES_PER_SUBSPACE * _POINTS_PER_CODE]
        residuals = _split_into_subspaces(
            subsample - centroids[_nearest_centroids(subsample, centroids)]
        )
        codebooks = np.stack(
            [_kmeans(subvectors, CODES_PER_SUBSPACE, rng) for subvectors in residuals]
        )

        queries, neighbours = _sample_pairs_at_cosine(points, threshold, rng)
        list_ids = _nearest_centroids(queries, centroids)
        boundary_distances = _distance_to_boundary(
            queries,
            centroids[list_ids],
            centroids[_nearest_centroids(neighbours, centroids)],
        )
        return cls(centroids, codebooks, float(np.quantile(boundary_distances, recall)))

    @property
    def dimensions(self) -> int:
        """Number of vector dimensions used by the index."""
        return self.centroids.shape[1]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, PQ codes and reconstruction error."""
        points = _pad_or_truncate(vectors, self.dimensions)
        list_ids = _nearest_centroids(points, self.centroids)
        residuals = _split_into_subspaces(points - self.centroids[list_ids])
        codes = np.stack(list(map(_nearest_centroids, residuals, self.codebooks)))
        error_vectors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            list_ids,
            codes.T.astype(np.uint8),
            np.sqrt(np.square(error_vectors).sum(axis=(0, 2))),
        )

    def probes(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row index, list id) pairs to probe, including each vector's assigned list.

        Unlike a fixed probe count, a margin also works in dense regions with many nearby lists.
        """
        sq_distances = _squared_distances(
            _pad_or_truncate(vectors, self.dimensions), self.centroids
        )
        sq_distance_gaps = sq_distances - np.take_along_axis(
            sq_distances, list_ids[:, None], axis=1
        )
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids)
        )
        return np.nonzero(
            sq_distance_gaps
            <= 2 * self.margin * centroid_distances + _ROUNDING_TOLERANCE
        )

    def may_be_within(
        self,
        radius: float,
        queries: np.ndarray,
        list_ids: np.ndarray | int,
        codes: np.ndarray,
        errors: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the (query, encoded vector) pairs that may be within `radius`.

        The distance to a reconstructed vector is summed from the query's centroid and codeword
        lookup tables. The original vector is closer by at most its reconstruction error, so there
        are no false negatives.
        """
        points = _pad_or_truncate(queries, self.dimensions)
        unique_list_ids, inverse = np.unique(
            np.broadcast_to(list_ids, len(codes)), return_inverse=True
        )
        centroids = self.centroids[unique_list_ids]
        residuals = self.codebooks[np.arange(codes.shape[1]), codes].reshape(
            len(codes), -1
        )
        # |q - c - r|² = |q - c|² + (2c + r)·r - 2q·r, so all lists share one q·r lookup table.
        estimates = _squared_distances(centroids, points)[inverse]
        estimates += ((2 * centroids[inverse] + residuals) * residuals).sum(
            axis=1, keepdims=True
        )
        for subvectors, codebook, subspace_codes in zip(
            _split_into_subspaces(points), self.codebooks, codes.T
        ):
            estimates += ((-2 * codebook) @ subvectors.T)[subspace_codes]
        return estimates.T <= np.square(radius + errors) + _ROUNDING_TOLERANCE


def _pad_or_truncate(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `dimensions`. Neither operation increases distances."""
    resized = np.zeros((len(vectors), dimensions), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :dimensions]
    return resized


def _split_into_subspaces(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, SUBSPACE_DIMENSIONS).swapaxes(0, 1)
    )


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    distances = (-2 * rows) @ columns.T
    distances += np.square(rows).sum(axis=1)[:, None]
    distances += np.square(columns).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, math.ceil(len(points) * len(centres) / _DISTANCE_BATCH_SIZE)
    )
    return np.concatenate(
        [_squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = rng.choice(points, min(num_clusters, len(points)), replace=False)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centres)
        sizes = np.bincount(assignments, minlength=len(centres))
        sums = np.column_stack(
            [np.bincount(assignments, coords, len(centres)) for coords in points.T]
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _sample_pairs_at_cosine(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled points with copies rotated towards random points to similarity `cosine`."""
    queries, targets = (rng.choice(points, _CALIBRATION_PAIRS) for _ in range(2))
    orthogonal = targets - queries * (queries * targets).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), _ROUNDING_TOLERANCE
    )
    return queries, cosine * queries + math.sqrt(1 - cosine**2) * orthogonal


def _distance_to_boundary(
    points: np.ndarray, centroids: np.ndarray, other_centroids: np.ndarray
) -> np.ndarray:
    """Return each point's distance to the hyperplane halfway between its two centroids."""
    sq_distance_gaps = np.square(points - other_centroids).sum(axis=1) - np.square(
        points - centroids
    ).sum(axis=1)
    return sq_distance_gaps / np.maximum(
        2 * np.linalg.norm(centroids - other_centroids, axis=1), _ROUNDING_TOLERANCE
    )
