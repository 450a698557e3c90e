"""Near-duplicate detection using SimHash and a meet-in-the-middle search over Hamming balls.

Two fingerprints within distance r share a variant about r/2 from each. Every distinct fingerprint
emits its variants, the variants are shuffled, and collisions are verified to produce edges. A
variant can only be generated by fingerprints in its own small Hamming ball, which bounds the rows
per shuffle key no matter how many duplicates a text has.

A fingerprint's variants take more space than a typical text. Two parity checks therefore partition
them into classes, which are shuffled one at a time to cut disk usage to a quarter.
"""

import math
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from kerbtime.llm.corpus import (
    document_key,
    select_id_and_text,
    materialise,
    materialise_and_count,
    unique_column_name,
)
from kerbtime.llm.hashing import hash_strings
from kerbtime.llm.words import (
    TokenizedTexts,
    map_texts,
    counts_to_group_ids,
    concat_ranges,
)
from kerbtime.operators.graphs import connected_components

BITS = 64
SHINGLE_SEED = 42
# Beyond this distance, a fingerprint has too many variants for the method to be practical.
MAX_HAMMING_DISTANCE = 6
VARIANTS_PER_TASK = 4_000_000

# Flipping bit i XORs a value's parity class with i % 4, so the classes are balanced.
_PARITY_CHECKS = np.array([0xAAAAAAAAAAAAAAAA, 0xCCCCCCCCCCCCCCCC], np.uint64).view(
    np.int64
)
_CLASSES = 2 ** len(_PARITY_CHECKS)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, after lowercasing
    A-Z. A text shorter than a shingle counts as one shingle. Null or wordless texts hash to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(
        partial(_fingerprints, shingle_words=shingle_words), text, "bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each (`doc_id`, `text`) row.

    Fingerprints are connected if at most `max_distance` bits differ, and `component_id` is the
    smallest ID in the connected component. Texts without words all have fingerprint zero. Duplicate
    rows are preserved. Rows with a null ID are matched normally, and `component_id` is null only if
    every member's ID is null. Other columns are ignored, and empty input produces empty output.
    """
    doc_fingerprints, canonical_keys = _fingerprint_and_group(
        docs, shingle_words, max_distance
    )
    canonical_key = col("first")
    return doc_fingerprints.join(canonical_keys, "fingerprint").select(
        "doc_id",
        "fingerprint",
        when(~canonical_key["unnamed"], canonical_key["id"]).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with all its columns.

    The row with the smallest ID is kept, once even if it is duplicated. Null IDs sort last.
    """
    _, canonical_keys = _fingerprint_and_group(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy_no")
    keys_to_keep = canonical_keys.select(col("first").alias(key_col)).distinct()
    return (
        docs.withColumn(key_col, document_key())
        .join(keys_to_keep, key_col, "semi")
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )


def find_spanning_edges(
    fingerprints: DataFrame, num_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full similarity graph.

    The input has `num_fingerprints` distinct values. Each `fingerprint` emits all variants within
    h = max_distance // 2. For an odd distance, one of two matching fingerprints has a 1 in most of
    the differing bits, so the remaining step only needs the variants that clear h + 1 bits.

    Instead of being connected pairwise, fingerprints that collide on a variant connect to its hub,
    the smallest fingerprint within h of it. Collisions that are not on a shortest path between two
    fingerprints duplicate one that is, and are dropped.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    simhash, variant, hub = map(col, ("fingerprint", "variant", "hub"))

    variants_per_fingerprint = sum(
        math.comb(BITS if n <= inner_radius else BITS // 2, n)
        for n in range(outer_radius + 1)
    )
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        math.ceil(
            num_fingerprints * variants_per_fingerprint / _CLASSES / VARIANTS_PER_TASK
        ),
    )
    repartitioned = fingerprints.select(simhash).repartition(num_partitions, simhash)

    def generate_variants(radius: int, parity_class: int) -> DataFrame:
        masks, indices_by_class = _build_hamming_masks(radius)
        # Parity is additive, so only one class of masks maps a fingerprint to the target class.
        mask_indices = indices_by_class[_parity_class(simhash).bitwiseXOR(parity_class)]
        # Shuffle the mask index rather than the variant: it takes two bytes instead of eight.
        mask = masks[col("mask_no")]
        return (
            repartitioned.select(simhash, explode(mask_indices).alias("mask_no"))
            .filter(
                (bit_count(mask) <= inner_radius) | (simhash.bitwiseAND(mask) == mask)
            )
            .repartition(num_partitions, simhash.bitwiseXOR(mask))
            .select(simhash, simhash.bitwiseXOR(mask).alias("variant"))
        )

    def find_candidate_pairs(parity_class: int) -> DataFrame:
        hubs = (
            generate_variants(inner_radius, parity_class)
            .groupBy(variant)
            .agg(F.min(simhash).alias("hub"))
        )
        on_shortest_path = (
            simhash.bitwiseXOR(variant).bitwiseAND(hub.bitwiseXOR(variant)) == 0
        )
        return materialise(
            generate_variants(outer_radius, parity_class)
            .join(hubs.hint("shuffle_hash"), "variant")
            .filter((simhash != hub) & on_shortest_path)
            .select(least(simhash, hub).alias("a"), greatest(simhash, hub).alias("b"))
        )

    candidates = reduce(
        DataFrame.union, map(find_candidate_pairs, range(_CLASSES))
    ).distinct()
    return candidates.filter(bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance)


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `fingerprint` and, per fingerprint, its group's canonical key (`first`)."""
    doc_fingerprints = materialise(
        select_id_and_text(docs).select(
            "doc_id",
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    vertices, num_vertices = materialise_and_count(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(
        find_spanning_edges(vertices, num_vertices, max_distance)
    )
    connected = materialise(
        vertices.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    component_keys = connected.groupBy("component").agg(F.min("key").alias("leader"))
    assignments = connected.join(materialise(component_keys), "component").select(
        "fingerprint", "leader"
    )
    canonical_keys = vertices.join(assignments, "fingerprint", "left")
    return doc_fingerprints, materialise(
        canonical_keys.select("fingerprint", coalesce("leader", "key").alias("first"))
    )


def _parity_class(value: Column) -> Column:
    checks = enumerate(_PARITY_CHECKS.tolist())
    return sum(bit_count(value.bitwiseAND(check)) % 2 * 2**bit for bit, check in checks)


def _build_hamming_masks(radius: int) -> tuple[Column, Column]:
    """Return constant columns: all 64-bit masks with <= `radius` bits set, and indices by class."""
    bit_combinations = [
        bits for count in range(radius + 1) for bits in combinations(range(BITS), count)
    ]
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    indices_by_class = [[] for _ in range(_CLASSES)]
    for index, bits in enumerate(bit_combinations):
        indices_by_class[reduce(xor, bits, 0) % _CLASSES].append(index)
    return (
        from_json(lit(str(masks.view(np.int64).tolist())), "array<bigint>"),
        from_json(lit(str(indices_by_class)), "array<array<int>>"),
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes, row_indices = _shingle_hashes(words, shingle_words)
    shingle_counts = np.bincount(row_indices, minlength=len(texts))
    majority_bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(
            row_indices << 8 | byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bits.append(2 * (histogram @ _BITS_OF_BYTE) > shingle_counts[:, None])
    packed = np.packbits(np.hstack(majority_bits), axis=1, bitorder="little")
    return pa.array(packed.view(np.int64).ravel())


def _shingle_hashes(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle and the row index of its text."""
    shingle_counts = np.maximum(words.counts - width + 1, 0)
    num_starts = max(len(words.flat) - width + 1, 0)
    shifted = (words.flat[shift : shift + num_starts] for shift in range(width))
    window_hashes = hash_strings(
        pc.binary_join_element_wise(*shifted, " "), SHINGLE_SEED
    )

    short_rows = np.flatnonzero((words.counts > 0) & (shingle_counts == 0))
    short_texts = words.join(
        concat_ranges(words.bounds[short_rows], words.counts[short_rows]),
        words.counts[short_rows],
    )
    hashes = window_hashes[
        concat_ranges(words.bounds[:-1], shingle_counts)
    ], hash_strings(short_texts, SHINGLE_SEED)
    return np.concatenate(hashes), np.concatenate(
        [counts_to_group_ids(shingle_counts), short_rows]
    )
