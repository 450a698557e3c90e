"""Test the suffix tree against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from kerbtime.llm.suffix_tree import TreeOptions, train_suffix_tree
from tests.llm.samples import (
    to_multiset,
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    with_read_counter,
)

OPTIONS = TreeOptions(max_depth=3)


def generate_second_order_text(seed):
    """Generate text in which predicting the word after `then` requires a two-word context."""
    rng = random.Random(seed)
    phrases = rng.choices(["Red then stop", "green then go"], k=15)
    return " ".join(f"{phrase} {generate_text(rng.random(), 2)}" for phrase in phrases)


def iter_token_contexts(text):
    """Yield each token with its contexts, ordered from empty to longest."""
    tokens = [None, *split_lowercase_words(text), None]
    for i in range(1, len(tokens)):
        depths = range(min(i, OPTIONS.max_depth) + 1)
        yield tokens[i], [tuple(tokens[i - depth : i]) for depth in depths]


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for token, contexts in (
            pair for text in texts for pair in iter_token_contexts(text)
        ):
            for context in contexts:
                self.after[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        min_count = OPTIONS.min_count
        frequent = (
            context
            for context, total in self.totals.items()
            if context and total >= min_count
        )
        diverging = (
            c for c in frequent if self.divergence(c) >= OPTIONS.min_divergence
        )
        self.kept = {
            context[start:] for context in diverging for start in range(len(context))
        }

    def divergence(self, context):
        counts = self.after[context]
        total = self.totals[context]
        gain = 0
        for token, count in counts.items():
            backoff_mass = OPTIONS.discount * (len(counts) - (count == 1))
            parent_prob = (self.after[context[1:]][token] - 1) / (
                self.totals[context[1:]] - 1
            )
            discounted_ratio = (
                (count - 1 - OPTIONS.discount) / parent_prob if count > 1 else 0
            )
            gain += count * math.log((discounted_ratio + backoff_mass) / (total - 1))
        return gain / total

    def score(self, text):
        unigrams = self.after[()]
        n_tokens = 0
        n_known = 0
        base_score = 0
        score = 0
        for token, contexts in iter_token_contexts(text):
            prob = (unigrams[token] + 0.5) / (
                self.totals[()] + 0.5 * (len(unigrams) + 1)
            )
            n_tokens = n_tokens + 1
            n_known = n_known + (token in unigrams)
            base_score = base_score + math.log10(prob)
            for context in filter(self.kept.__contains__, contexts):
                counts = self.after[context]
                discounted_count = max(counts[token] - OPTIONS.discount, 0)
                prob = (
                    discounted_count + OPTIONS.discount * len(counts) * prob
                ) / self.totals[context]
            score += math.log10(prob)
        return n_tokens, n_known, base_score, score


@pytest.fixture(scope="module")
def training():
    return [
        *((n, generate_second_order_text(n)) for n in range(80)),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def tree(spark, training):
    return train_suffix_tree(documents(spark, training), OPTIONS)


def test_contexts_and_scores_match_reference(spark, training, tree):
    reference = ReferenceSuffixTree(text for _, text in training)
    assert ("red", "then") in reference.kept and tree.nodes.count() == len(
        reference.kept
    ) + 1
    assert tree.train_tokens == reference.totals[()]

    rows = [
        *training,
        (500, generate_second_order_text(500)),
        (501, "never seen then go"),
    ]
    scored = tree.score(documents(spark, rows), batch_bytes=10_000).collect()
    expected = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    sorted_results = (
        sorted(result, key=lambda row: (str(row[0]), row[3]))
        for result in (scored, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-10
        )


def test_min_count_threshold_is_independent_of_corpus_size(spark):
    texts = [
        "tick tock " * 60_000,
        *["red then stop", "green then go"] * 8,
        *["blue so wait"] * 7,
    ]
    reference = ReferenceSuffixTree(texts)
    docs = documents(spark, enumerate(texts))
    assert ("red", "then") in reference.kept and ("blue",) not in reference.kept

    model = train_suffix_tree(docs, OPTIONS)
    scores = [row.score for row in sorted(model.score(docs).collect())]
    assert scores == pytest.approx(
        [reference.score(text)[3] for text in texts], rel=1e-10
    )
    assert model.nodes.count() == len(reference.kept) + 1


def test_saturated_key_filter_does_not_change_results(
    spark, training, tree, monkeypatch
):
    monkeypatch.setattr("kerbtime.llm.key_sieve.MAX_SLOTS", 1)
    docs = documents(spark, training)
    unfiltered_tree = train_suffix_tree(docs, OPTIONS)
    assert to_multiset(unfiltered_tree.nodes) == to_multiset(tree.nodes)
    assert to_multiset(unfiltered_tree.score(docs)) == to_multiset(tree.score(docs))


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, tree):
    words = generate_second_order_text(700).split()
    shuffled_words = random.Random(0).sample(words, len(words))
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(shuffled_words))])
    original, shuffled = sorted(tree.score(docs).collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    # Thirty tokens have a probability near 1 given their context and below 0.1 without it.
    assert original.score > original.base_score + 30
    assert shuffled.score < shuffled.base_score


def test_empty_corpus_yields_only_the_unknown_token(spark):
    empty_tree = train_suffix_tree(documents(spark, []))
    assert empty_tree.score(documents(spark, [])).collect() == []
    assert empty_tree.score(documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_training_scans_input_once_for_size_and_once_per_depth(spark):
    docs, rows_read = with_read_counter(
        documents(spark, [(n, generate_second_order_text(n)) for n in range(10)])
    )
    train_suffix_tree(docs, TreeOptions(max_depth=1))
    assert rows_read.value == 3 * 10


def test_splitting_shards_across_arrow_batches_does_not_change_results(
    spark, training, tree
):
    docs = documents(spark, training)
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    expected = to_multiset(tree.score(docs))
    original_batch_size = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 3)
    try:
        small_batch_tree = train_suffix_tree(docs, OPTIONS)
        assert to_multiset(small_batch_tree.nodes) == to_multiset(tree.nodes)
        assert to_multiset(small_batch_tree.score(docs)) == expected
    finally:
        spark.conf.set(conf_key, original_batch_size)
