"""Tests for quantised vector search against brute-force pairwise cosine similarity."""

import math

import numpy as np
from pyspark.sql.functions import lit

from kerbtime.llm.embedding_dedup import IndexOptions, find_near_duplicate_vectors
from kerbtime.llm.quantiser import Quantiser
from kerbtime.sources.literals import create_local_df
from tests.llm.samples import CLASHING_COLUMNS, to_multiset, min_component_ids


def embeddings(spark, rows):
    df = create_local_df(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )
    return df.withColumns(
        {name: lit(name) for name in CLASHING_COLUMNS if name != "label"}
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_no_false_positives_and_high_recall_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(1200, 64)))
    above_threshold = rotate_vectors(base_vectors[:400], 0.931, rng)
    below_threshold = rotate_vectors(base_vectors[400:800], 0.929, rng)
    dense_cluster = rotate_vectors(np.tile(base_vectors[-1], (900, 1)), 0.99, rng)
    vectors = np.vstack(
        [base_vectors, above_threshold, below_threshold, dense_cluster]
    ) * rng.uniform(0.1, 9, (2900, 1))
    vectors = vectors.astype(np.float32)
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    options = IndexOptions(max_sample=1500, tile_size=200)
    actual = sorted(
        find_near_duplicate_vectors(embeddings(spark, rows), 0.93, options).collect()
    )

    unit_vectors = normalize_vectors(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    degrees = np.array([row.n_links for row in actual])
    expected_degrees = adjacency.sum(axis=1)
    assert (degrees <= expected_degrees).all()
    assert degrees[:400].sum() >= 0.95 * 400
    assert (degrees[2000:] == expected_degrees[2000:]).all()
    component_ids = min_component_ids(
        list(range(len(unit_vectors))), np.argwhere(np.triu(adjacency)).tolist()
    )
    for row in actual:
        assert row.component_id == (
            component_ids[row.vec_id] if row.n_links else row.vec_id
        )
        assert row.kept == (row.component_id == row.vec_id)


def test_quantiser_prunes_most_pairs_without_false_negatives():
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.normal(size=(2000, 30)))
    quantiser = Quantiser.fit(vectors, 1, 0.93, 0.99)
    _, codes, errors = quantiser.encode(vectors[:300])
    queries = rotate_vectors(vectors[:300], 0.93, rng)
    is_candidate = quantiser.may_be_within(math.sqrt(0.14), queries, 0, codes, errors)
    assert is_candidate.diagonal().all() and is_candidate.mean() < 0.02


def test_quantiser_filters_codes_by_query_distance_across_inverted_lists():
    rng = np.random.default_rng(3)
    vectors = normalize_vectors(rng.normal(size=(2000, 32)))
    quantiser = Quantiser.fit(vectors, 40, 0.93, 0.99)
    list_ids, codes, errors = quantiser.encode(vectors[:300])
    subvectors = [
        codebook[subspace_codes]
        for codebook, subspace_codes in zip(quantiser.codebooks, codes.T)
    ]
    decoded = quantiser.centroids[list_ids] + np.hstack(subvectors)
    margin = 1 + errors - np.linalg.norm(vectors[300:500, None] - decoded, axis=2)
    is_candidate = quantiser.may_be_within(1, vectors[300:500], list_ids, codes, errors)
    assert len(set(list_ids)) > 30 and 0.1 < is_candidate.mean() < 0.9
    assert is_candidate[margin >= 0].all() and not is_candidate[margin < -0.001].any()


def test_handles_transitive_matches_duplicates_and_unmatchable_vectors(spark):
    def make_unit_vector(degrees):
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    cases = [
        ((5, make_unit_vector(0), 1), (3, 3, False)),
        ((4, make_unit_vector(15), 1), (4, 3, False)),
        ((4, make_unit_vector(15), 1), (4, 3, False)),
        ((None, make_unit_vector(15), 1), (4, 3, False)),
        ((3, make_unit_vector(30), 1), (3, 3, True)),
        ((3, make_unit_vector(120), 1), (0, 3, True)),
        ((None, make_unit_vector(200), 1), (0, None, True)),
        ((1, make_unit_vector(0), 2), (0, 1, True)),
        ((2, [*make_unit_vector(0), 0.0], 1), (0, 2, True)),
        ((8, [0.0, 1.0], 3), (1, 8, True)),
        ((9, [-0.0, 1.0], 3), (1, 8, False)),
        ((6, make_unit_vector(0), None), (0, 6, True)),
        ((7, make_unit_vector(0), None), (0, 7, True)),
        *(
            ((10 + n, vector, 1), (0, 10 + n, True))
            for n, vector in enumerate(invalid_vectors)
        ),
    ]
    actual = find_near_duplicate_vectors(embeddings(spark, [row for row, _ in cases]))
    assert to_multiset(actual) == to_multiset(
        (row[0], *expected) for row, expected in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_matches_high_dimensional_outliers_without_increasing_index_dimension(spark):
    dimensions_expr = "sequence(1, if(id < 2, 300000, 48))"
    near_duplicates = spark.range(0, 3000, 1, 3).selectExpr(
        "id AS vec_id",
        f"transform({dimensions_expr}, at -> hash(id div 2, at) + hash(id, at) / 100D) AS embedding",
        "0 AS label",
    )
    actual = find_near_duplicate_vectors(
        near_duplicates, 0.93, IndexOptions(max_sample_values=20_000)
    )
    assert sorted(actual.collect()) == [
        (n, 1, n - n % 2, n % 2 == 0) for n in range(3000)
    ]
