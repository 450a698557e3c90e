"""Test SimHash grouping against a brute-force comparison of reference fingerprints."""

import random
from itertools import combinations

import pytest
import xxhash

from kerbtime.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from kerbtime.sources.literals import create_local_df
from tests.llm.samples import (
    to_multiset,
    documents,
    min_component_ids,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)


def reference_simhash(text):
    words = split_lowercase_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def find_hamming_pairs(values, max_distance):
    pairs = combinations(range(len(values)), 2)
    return [
        (a, b) for a, b in pairs if (values[a] ^ values[b]).bit_count() <= max_distance
    ]


def test_groups_match_brute_force_reference(spark):
    near_duplicates = [
        (100 - n, f"{generate_text(1, 600)} {generate_text(2, 3 * n)}")
        for n in range(40)
    ]
    rows = [
        *near_duplicates,
        *((200 + n, generate_text(3, 50)) for n in range(30)),
        *make_edge_case_rows(),
    ]
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    assert len(find_hamming_pairs(fingerprints, 3)) > len(
        find_hamming_pairs(fingerprints, 2)
    )
    expected = zip(
        ids,
        map(signed, fingerprints),
        min_component_ids(ids, find_hamming_pairs(fingerprints, 3)),
    )
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows))
    ) == to_multiset(expected)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_spanning_edges_are_valid_and_preserve_connected_components(spark, distance):
    rng = random.Random(distance)

    def flip_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    neighbours = [flip_bits(centre, rng.randint(1, 5)) for centre in centres]
    dense_cluster = [
        flip_bits(centres[2], rng.randint(1, 6), range(44, 64)) for _ in range(200)
    ]
    fingerprints = sorted({*centres, *neighbours, *dense_cluster})
    df = create_local_df(spark, zip(map(signed, fingerprints)), "fingerprint bigint")
    edge_rows = find_spanning_edges(df, len(fingerprints), distance).collect()
    edges = {
        tuple(sorted(fingerprints.index(vertex % 2**64) for vertex in edge))
        for edge in edge_rows
    }
    reference_edges = find_hamming_pairs(fingerprints, distance)
    assert len(edges) == len(edge_rows) and edges <= set(reference_edges)
    assert min_component_ids(fingerprints, edges) == min_component_ids(
        fingerprints, reference_edges
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 60) for seed in range(4))
    expected_rows = [(3, text_a), (3, text_b), (None, text_c), (8, text_d), (5, None)]
    duplicate_rows = [
        (3, text_a),
        (4, text_a.replace(" ", "\n")),
        (None, text_c),
        (None, text_d),
        (6, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows)
    )
    assert to_multiset(deduplicated_df) == to_multiset(documents(spark, expected_rows))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
