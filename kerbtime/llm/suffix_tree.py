"""Document scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Tokens are a text's words with A-Z lowercased, followed by an end-of-sequence (EOS) token. Each node
is a context of the last few tokens; its parent is that context without its oldest token, and the
root is the empty context. A context is kept if it is frequent and its next-token distribution
diverges from its parent's. Each token is scored using the longest kept context that precedes it.

The frequency threshold is an absolute count, so the tree grows with the corpus. Nodes and
next-token counts are stored as tables, built one depth at a time and looked up by shard. Tasks hold
only a Bloom filter, which saves lookups without affecting results. Words and contexts are
identified by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from kerbtime.llm.corpus import select_id_and_text, materialise, working_tables
from kerbtime.llm.count_lookup import BATCH_BYTES, ShardedCounts, map_with_counts
from kerbtime.llm.divergence import context_divergences
from kerbtime.llm.key_sieve import BloomFilter
from kerbtime.llm.phrase_counts import ROOT, Tokens, count_phrases
from kerbtime.llm.words import counts_to_offsets, sum_by_group

# Additive smoothing at the root, applied to each training token and one out-of-vocabulary token.
ROOT_PSEUDO_COUNT = 0.5

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class TreeOptions:
    """Hyperparameters for building and smoothing the tree.

    max_depth: maximum context length in tokens; the start of a text counts as one token.
    min_count: minimum number of tokens a context must precede.
    min_divergence: minimum gain over the parent context's predictions, in nats per token.
    discount: amount subtracted from each observed token count and redistributed according to the
        parent's distribution (absolute discounting).
    """

    max_depth: int = 4
    min_count: int = 8
    min_divergence: float = 0.02
    discount: float = 0.9

    def __post_init__(self):
        if not (self.min_count >= 2 and 0 < self.discount < 1):
            raise ValueError("needs min_count >= 2 and 0 < discount < 1")


@dataclass(frozen=True)
class SuffixTree:
    """A trained probabilistic suffix tree.

    nodes: each `context`, with the total (`total`) and distinct (`kinds`) count of its next tokens.
    counts: how often each word followed each frequent context.
    sieve: Bloom filter over the contexts of all nodes.
    train_tokens: number of training tokens, including EOS tokens.
    train_kinds: number of distinct training tokens.
    """

    nodes: DataFrame
    counts: ShardedCounts
    sieve: BloomFilter
    train_tokens: int
    train_kinds: int
    options: TreeOptions

    def score(self, docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        `score` is the log10 probability of the text, and `base_score` is the same under the root
        (unigram) model alone. `n_known` counts the tokens seen in training. Null text is treated as
        empty and still has an EOS token. Null and duplicate IDs pass through, other columns are
        ignored, and empty input produces empty output.
        """
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(self.sieve)
        options = self.options
        root_total = self.train_tokens + ROOT_PSEUDO_COUNT * (self.train_kinds + 1)
        return map_with_counts(
            select_id_and_text(docs),
            self.nodes.selectExpr("context AS key", "kinds AS count"),
            self.nodes.count(),
            lambda batch: _Scorer(batch, broadcast_filter.value, root_total, options),
            _SCORES_SCHEMA,
            batch_bytes,
            also=self.counts,
        )


def train_suffix_tree(
    docs: DataFrame, options: TreeOptions = TreeOptions()
) -> SuffixTree:
    """Train a suffix tree on every token in `text`, using exact counts.

    Null text is treated as empty, and duplicate rows are each counted. With empty input, the root
    contains only the out-of-vocabulary token, so every text has probability 1.
    """
    with working_tables(docs.sparkSession) as materialise_temp:
        ngrams = count_phrases(
            docs, options.max_depth, options.min_count, materialise_temp
        )
        root = ngrams.rows.filter("depth = 0").agg(
            lit(ROOT).cast("bigint").alias("context"),
            coalesce(F.sum("tokens"), lit(0)).alias("total"),
            coalesce(F.sum("phrases"), lit(0)).alias("kinds"),
        )
        _, train_tokens, vocab_size = root.first()
        frequent_contexts = materialise_temp(
            context_divergences(ngrams, train_tokens, options.discount)
        )
        retained_levels = (
            level.select(root.columns)
            for level in _prune_contexts(frequent_contexts, options)
        )
        nodes = materialise(reduce(DataFrame.union, retained_levels, root))
        counts = ShardedCounts(
            materialise(ngrams.rows.select("shard", "counts")), ngrams.shards
        )
    bloom_filter = BloomFilter(nodes.select("context"))
    return SuffixTree(nodes, counts, bloom_filter, train_tokens, vocab_size, options)


def _prune_contexts(
    frequent_contexts: DataFrame, options: TreeOptions
) -> list[DataFrame]:
    """Return, per depth, the frequent contexts that diverge or have a descendant that does."""
    retained_levels = []
    for depth in range(options.max_depth, 0, -1):
        level = frequent_contexts.filter(col("depth") == depth)
        should_keep = col("divergence") >= options.min_divergence
        if retained_levels:
            child_counts = (
                retained_levels[-1].groupBy(col("parent").alias("context")).count()
            )
            level = level.join(child_counts, "context", "left")
            should_keep = should_keep | (col("count") > 0)
        retained_levels.append(level.filter(should_keep))
    return retained_levels


class _Scorer:
    """Scores a batch of documents, given the distinct next-token and total counts of its `keys`.

    The n-gram ending at a token is the next token's context one level deeper, and its count is that
    node's total, so a single key serves both lookups.
    """

    def __init__(
        self,
        batch: pa.Table,
        sieve: BloomFilter,
        root_total: float,
        options: TreeOptions,
    ):
        self._ids = batch["doc_id"]
        self._root_total = root_total
        self._discount = options.discount
        self._slices, keys = [], []
        for tokens in Tokens.in_slices(batch["text"].combine_chunks()):
            levels = []
            filter_hits = np.ones(len(tokens.symbols), bool)
            contexts_by_depth = islice(tokens.contexts(), 1, options.max_depth + 2)
            for depth, (contexts, in_bounds) in enumerate(contexts_by_depth):
                lookup_mask = np.roll(filter_hits, 1)
                positions = np.flatnonzero(
                    filter_hits & in_bounds & (depth < options.max_depth)
                )
                filter_hits = np.zeros_like(filter_hits)
                filter_hits[positions] = sieve.passes(contexts[positions])
                lookup_mask |= filter_hits
                keys.append(contexts.compress(lookup_mask))
                levels.append((lookup_mask, filter_hits))
            self._slices.append((tokens.counts, levels))
        self.keys = np.concatenate(keys)
        self._cuts = np.cumsum([len(part) for part in keys])[:-1]

    def result(self, distinct_counts: np.ndarray, counts: np.ndarray) -> pa.Table:
        lookup_results = zip(
            np.split(distinct_counts, self._cuts), np.split(counts, self._cuts)
        )
        slice_results = [
            self._score(lengths, levels, list(islice(lookup_results, len(levels))))
            for lengths, levels in self._slices
        ]
        column_names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
        return pa.table(
            [self._ids, *map(np.concatenate, zip(*slice_results))], column_names
        )

    def _score(
        self, lengths: np.ndarray, levels: list, lookup_results: list
    ) -> tuple[np.ndarray, ...]:
        """Compute the output columns for one slice. Each level has two masks: tokens whose contexts
        were looked up, and tokens whose contexts have all passed the Bloom filter."""
        unigram_counts = np.roll(lookup_results[0][1], -1)
        base_probs = (unigram_counts + ROOT_PSEUDO_COUNT) / self._root_total
        probs = base_probs.copy()
        ngram_counts = np.zeros_like(unigram_counts)
        positions = np.arange(len(base_probs))
        for depth in range(1, len(levels)):
            (_, filter_hits), (distinct_counts, totals) = (
                levels[depth - 1],
                lookup_results[depth - 1],
            )
            # Bloom filter false positives have a distinct count of zero.
            true_hits = np.flatnonzero(filter_hits[positions] & (distinct_counts > 0))
            hit_positions = positions[true_hits]
            positions = np.flatnonzero(levels[depth][0])
            ngram_counts[positions - 1] = lookup_results[depth][1]
            discounted = np.maximum(ngram_counts[hit_positions] - self._discount, 0)
            probs[hit_positions] = (
                discounted
                + self._discount * distinct_counts[true_hits] * probs[hit_positions]
            ) / totals[true_hits]
        offsets = counts_to_offsets(lengths)
        log_probs = (
            np.add.reduceat(np.log10(column), offsets[:-1])
            for column in (base_probs, probs)
        )
        return lengths, sum_by_group(unigram_counts > 0, offsets), *log_probs
