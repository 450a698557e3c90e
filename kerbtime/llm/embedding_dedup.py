"""Near-duplicate detection for embeddings using product quantisation (PQ).

Exact duplicates are counted and collapsed into one node. Each node is stored as a database vector
in one inverted list, and queries that list and its neighbours. Column names call these roles
`resident` and `visitor`. Queries are shuffled as PQ codes only. Lookup-table distances between the
codes and the database vectors select candidates, and only the candidates' vectors are fetched for
reranking by exact cosine similarity. Long lists are split into tiles of bounded size. Each tile
emits its candidate nodes, then their link counts and components, so pairs are never materialised
as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from kerbtime.llm.corpus import bounded_sample, prepare, materialise
from kerbtime.llm.quantiser import Quantiser
from kerbtime.llm.words import (
    to_list_array,
    counts_to_offsets,
    list_lengths,
    concat_ranges,
)
from kerbtime.operators.graphs import connected_components
from kerbtime.sources.literals import create_local_df

_SAMPLE_PER_LIST = 8
_VECTOR_BATCH_SIZE = 1024
_LIST_KEYS = ("label", "length", "list_no")
_TILE_KEYS = (*_LIST_KEYS, "visitor_part", "resident_part")
_CANDIDATES_SCHEMA = "list_no int, visitor_part bigint, resident_part bigint, node bigint, visits boolean"
_MATCHES_SCHEMA = "node bigint, links bigint, joined_to bigint"


@dataclass(frozen=True)
class IndexOptions:
    """Options for building and searching the index.

    max_sample, max_sample_values: maximum number of vectors, and of total elements, used to fit
        the quantiser. Only vectors of the most common length are sampled; all are indexed.
    recall: target recall of probing for pairs exactly at the threshold.
    lists: number of inverted lists; defaults to the square root of the largest label's size.
    tile_size: approximate maximum number of queries, and of database vectors, per tile.
    """

    max_sample: int = 100_000
    max_sample_values: int = 10_000_000
    recall: float = 0.99
    lists: int | None = None
    tile_size: int = 1024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Link (`vec_id`, `embedding`, `label`) rows with the same label and cosine >= threshold.

    Returns one row per input row with `vec_id`, `n_links`, `component_id` (the smallest id in its
    connected component) and `kept` (whether the two ids are equal). Every link is verified exactly,
    but a few may be missed.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths never link. Duplicate rows are all returned
    and link to each other. A row with a null id links normally, but is kept only if every id in its
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    prepare(embeddings.sparkSession)
    df = embeddings.select(col("vec_id").cast("bigint"), "embedding", "label")
    valid_df = df.filter(_is_valid_vector())
    nodes = materialise(
        valid_df.groupBy("label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
        .withColumns({**_digest_columns(), "length": size("embedding")})
    )
    matches = materialise(_search_neighbours(nodes, threshold, options))

    edges = matches.filter("node <> joined_to").selectExpr(
        "node AS a", "joined_to AS b"
    )
    linked_nodes = materialise(
        matches.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(nodes.select("node", "first_id"), "node")
        .join(connected_components(edges), "node")
    )
    canonical_ids = materialise(
        linked_nodes.groupBy("component").agg(F.min("first_id").alias("leader"))
    )
    node_results = nodes.join(
        linked_nodes.join(canonical_ids, "component").drop("first_id"), "node", "left"
    )
    row_keys = valid_df.withColumns(_digest_columns()).select(
        "vec_id", *_digest_columns()
    )
    valid_results = row_keys.join(node_results, list(_digest_columns())).select(
        "vec_id",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("leader", "first_id").alias("component_id"),
    )
    invalid_results = df.filter(~_is_valid_vector()).select("vec_id", lit(0), "vec_id")
    return valid_results.union(invalid_results).withColumn(
        "kept", equal_null("vec_id", "component_id")
    )


def _digest_columns() -> dict[str, Column]:
    """Return a 128-bit key for joining rows to nodes without shuffling their vectors again."""
    return {
        "draw": xxhash64("label", "embedding"),
        "check": xxhash64("embedding", "label"),
    }


def _is_valid_vector() -> Column:
    all_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    any_nonzero = exists("embedding", lambda value: value != 0)
    return coalesce(isnotnull("label") & all_finite & any_nonzero, lit(False))


def _search_neighbours(
    nodes: DataFrame, threshold: float, options: IndexOptions
) -> DataFrame:
    """Return the link count and local component root (`joined_to`) per tile and linked `node`."""
    spark = nodes.sparkSession
    sizes = nodes.groupBy("label", "length").count()
    length_stats = sizes.groupBy("length").agg(
        F.max("count"), F.sum("count").alias("nodes")
    )
    most_common = length_stats.orderBy(desc("nodes"), "length").first()
    if most_common is None:
        return create_local_df(spark, [], _MATCHES_SCHEMA)
    dimensions, max_label_size, _ = most_common
    eligible_df = nodes.filter(col("length") == dimensions).select("draw", "embedding")
    limit = min(options.max_sample, math.ceil(options.max_sample_values / dimensions))
    sample_table = bounded_sample(eligible_df, limit, "draw")
    sample = _normalise_vectors(sample_table["embedding"].combine_chunks(), dimensions)
    num_lists = options.lists or max(
        1, min(math.isqrt(max_label_size), len(sample) // _SAMPLE_PER_LIST)
    )
    quantiser = Quantiser.fit(sample, num_lists, threshold, options.recall)
    quantiser_bc = spark.sparkContext.broadcast(quantiser)

    @arrow_udf("home int, codes binary, error float, probes array<int>")
    def encode(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(_index(vectors, quantiser_bc.value)))

    def select_candidates(tile: pa.Table) -> pa.Table:
        return _select_candidates(tile, quantiser_bc.value, threshold)

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank(tile, threshold)

    indexed = materialise(
        nodes.withColumn("index", encode("embedding")).select(*nodes.columns, "index.*")
    )
    tiles = _assign_tiles(indexed, options.tile_size).groupBy(*_TILE_KEYS)
    candidates = materialise(tiles.applyInArrow(select_candidates, _CANDIDATES_SCHEMA))
    vectors = nodes.select("node", "label", "length", "draw", "copies", "embedding")
    return (
        candidates.join(vectors, "node")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(rerank, _MATCHES_SCHEMA)
    )


def _assign_tiles(indexed: DataFrame, tile_size: int) -> DataFrame:
    """Assign rows to tiles so that each query-database pair in a list is in exactly one tile."""
    common_columns = ["label", "length", "node", "draw"]
    probed_list = explode("probes").alias("list_no")
    queries = indexed.select(*common_columns, "home", "codes", "error", probed_list)
    db_vectors = indexed.select(
        *common_columns, "embedding", col("home").alias("list_no")
    )
    db_count = count_if(expr("home = list_no"))
    list_sizes = materialise(
        queries.groupBy(*_LIST_KEYS)
        .agg(count("*").alias("visitors"), db_count.alias("residents"))
        .filter("visitors > 1 AND residents > 0")
    )

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        side_parts, other_parts = (
            ceil(col(f"{name}s") / tile_size) for name in (side, other_side)
        )
        return df.join(list_sizes, list(_LIST_KEYS)).select(
            *df.columns,
            lit(side == "visitor").alias("visits"),
            pmod("draw", side_parts).alias(f"{side}_part"),
            explode(sequence(lit(0), other_parts - 1)).alias(f"{other_side}_part"),
        )

    return replicate_to_tiles(queries, "visitor", "resident").unionByName(
        replicate_to_tiles(db_vectors, "resident", "visitor"), allowMissingColumns=True
    )


def _normalise_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalise valid vectors in double precision, then truncate or zero-pad to `dimensions`."""
    lengths = list_lengths(vectors)
    starts = counts_to_offsets(lengths)[:-1]
    values = vectors.flatten().to_numpy().astype(float)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(np.square(values), starts)), lengths)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        concat_ranges(0, lengths) < dimensions
    ]
    return matrix


def _index(vectors: pa.Array, quantiser: Quantiser) -> Iterator[pa.StructArray]:
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        unit_vectors = _normalise_vectors(
            vectors[start : start + _VECTOR_BATCH_SIZE], quantiser.dimensions
        )
        assigned_lists, codes, errors = quantiser.encode(unit_vectors)
        rows, probed_lists = quantiser.probes(unit_vectors, assigned_lists)
        probes = to_list_array(probed_lists.astype(np.int32), np.bincount(rows))
        fields = [
            assigned_lists.astype(np.int32),
            [row.tobytes() for row in codes],
            errors,
            probes,
        ]
        yield pa.StructArray.from_arrays(fields, ["home", "codes", "error", "probes"])


def _select_candidates(
    tile: pa.Table, quantiser: Quantiser, threshold: float
) -> pa.Table:
    """Return the query and database rows that may match within the tile, based on PQ codes."""
    projected = tile.select(
        [column.split()[0] for column in _CANDIDATES_SCHEMA.split(",")]
    )
    query_rows, db_rows, pair_mask = _build_comparison_mask(tile)
    if not pair_mask.any():
        return projected[:0]
    queries = tile.take(query_rows)
    db_vectors = tile["embedding"].take(db_rows).combine_chunks()
    pair_mask &= quantiser.may_be_within(
        math.sqrt(2 - 2 * threshold),
        _normalise_vectors(db_vectors, quantiser.dimensions),
        queries["home"].to_numpy(),
        np.frombuffer(b"".join(queries["codes"].to_pylist()), np.uint8).reshape(
            len(query_rows), -1
        ),
        queries["error"].to_numpy(),
    ).T
    candidate_rows = query_rows[pair_mask.any(axis=1)], db_rows[pair_mask.any(axis=0)]
    return projected.take(np.concatenate(candidate_rows))


def _rerank(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidates by exact cosine; return their link counts and component roots."""
    query_rows, db_rows, pair_mask = _build_comparison_mask(tile)
    unit_vectors = _normalise_vectors(
        tile["embedding"].combine_chunks(), tile["length"][0].as_py()
    )
    src, dst = np.nonzero(
        pair_mask & (unit_vectors[query_rows] @ unit_vectors[db_rows].T >= threshold)
    )
    src, dst = query_rows[src], db_rows[dst]

    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(node_idx[src], copies[dst], len(nodes))
    link_counts += np.bincount(node_idx[dst], copies[src], len(nodes))
    roots = _find_component_roots(len(nodes), node_idx[src], node_idx[dst])
    matches = {
        "node": nodes,
        "links": link_counts.astype(np.int64),
        "joined_to": nodes[roots],
    }
    return pa.table(matches).filter(link_counts > 0)


def _build_comparison_mask(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's query and database row indices, and a mask of the pairs to compare.

    Only the node with the lower hash (`draw`) queries the other, so each link is counted once.
    """
    is_query, hashes, nodes = (
        tile[name].to_numpy() for name in ("visits", "draw", "node")
    )
    query_rows = np.flatnonzero(is_query)
    db_rows = np.flatnonzero(~is_query)
    tie_break = (hashes[query_rows, None] == hashes[db_rows]) & (
        nodes[query_rows, None] < nodes[db_rows]
    )
    return query_rows, db_rows, (hashes[query_rows, None] < hashes[db_rows]) | tie_break


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
