"""Test the pairwise ranking model and evaluate its quality classifier on held-out documents."""

import numpy as np
import pytest

from kerbtime.llm.logistic import sigmoid
from kerbtime.llm.quality import (
    RankingOptions,
    fit_ranking,
    train_on_preferences,
    train_quality_classifier,
)
from kerbtime.sources.literals import create_local_df
from tests.llm.samples import to_multiset, documents, make_edge_case_rows, generate_text


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int").selectExpr(
        "*", "'x' AS label"
    )


def make_preferences_df(spark, rows):
    df = create_local_df(spark, rows, "winner_id bigint, loser_id bigint")
    return df.selectExpr("*", "'x' AS winner")


def is_good(number):
    return number % 5 > 0


def make_sample_text(number):
    """Return clean text for a good document, otherwise one of three corrupted variants."""
    text = generate_text(number, 40 + number * 7 % 200)
    corrupted = text.upper(), text.replace(" ", "### "), f"{text[:20]} " * 30
    return text if is_good(number) else corrupted[number % 3]


def test_strengths_are_recovered_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (2000, 2))
    true_strengths = 2 * features[:, 0] - 3 * np.abs(features[:, 1])
    first, second = rng.integers(0, 2000, (2, 30_000))
    first_wins = rng.random(30_000) < sigmoid(
        true_strengths[first] - true_strengths[second]
    )
    winners = np.where(first_wins, first, second)
    losers = np.where(first_wins, second, first)
    ranking = fit_ranking(features, winners, losers, 0.01)
    assert np.std(ranking.strengths(features) - true_strengths) < 0.1


def test_classifies_held_out_documents_despite_label_noise(spark):
    corpus = documents(
        spark, [*((n, make_sample_text(n)) for n in range(500)), *make_edge_case_rows()]
    )
    noisy_labels = [(n, int(is_good(n) != (n % 61 == 7))) for n in range(400)]
    edge_case_labels = [
        (None, 1),
        (450, None),
        (451, 0),
        (451, 1),
        (7777, 0),
        *noisy_labels[:9],
    ]
    options = RankingOptions(max_labelled=300, pairs=5000)
    classifier = train_quality_classifier(
        corpus, labels(spark, noisy_labels + edge_case_labels), options
    )

    held_out_rows = [(n, make_sample_text(n)) for n in range(1000, 1300)]
    accepted = to_multiset(classifier.keep_accepted(documents(spark, held_out_rows)))
    expected = to_multiset(
        documents(spark, [row for row in held_out_rows if is_good(row[0])])
    )
    assert (accepted - expected).total() + (expected - accepted).total() <= 6

    scores = (
        documents(spark, make_edge_case_rows())
        .select("text", classifier.score("text"))
        .collect()
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        len(set(scores)) == len(dict(scores)) and dict(scores)[None] == dict(scores)[""]
    )


def test_reject_share_quantile_is_computed_over_all_documents(spark):
    corpus = documents(spark, [(n, make_sample_text(n)) for n in range(400)])
    labels_df = labels(spark, [(n, int(is_good(n))) for n in range(60)])
    classifier = train_quality_classifier(
        corpus, labels_df, RankingOptions(reject_share=0.5)
    )
    assert classifier.rejected_share == pytest.approx(0.5, abs=0.01)
    assert classifier.keep_accepted(corpus).count() == round(
        400 * (1 - classifier.rejected_share)
    )


def test_model_trained_on_pairwise_preferences_ranks_held_out_documents(spark):
    corpus = documents(spark, [(n, make_sample_text(n)) for n in range(400)])
    pairs = [(n, 5 * (n * 7 % 60)) for n in range(300) if is_good(n)]
    flipped_pairs = [(loser, winner) for winner, loser in pairs[::40]]
    classifier = train_on_preferences(
        corpus, make_preferences_df(spark, pairs * 2 + flipped_pairs), 0.2
    )
    assert classifier.rejected_share == pytest.approx(0.2, abs=0.01)
    held_out_ids = range(1000, 1300)
    accepted_df = classifier.keep_accepted(
        documents(spark, [(n, make_sample_text(n)) for n in held_out_ids])
    )
    assert (
        len(
            {row.doc_id for row in accepted_df.collect()}
            ^ set(filter(is_good, held_out_ids))
        )
        <= 6
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_ignores_preferences_with_invalid_or_ambiguous_ids(spark, rows):
    docs = documents(spark, rows)
    invalid_df = make_preferences_df(
        spark, [(9004, None), (9004, 9004), (9004, 7777), (9008, 9004)]
    )
    assert to_multiset(
        train_on_preferences(docs, invalid_df, 0.5).keep_accepted(docs)
    ) == to_multiset(docs)


@pytest.mark.parametrize(
    "rows, verdicts", [([], [(1, 0)]), (make_edge_case_rows(), [(9004, 0), (9005, 0)])]
)
def test_accepts_all_documents_without_preference_pairs(spark, rows, verdicts):
    docs = documents(spark, rows)
    classifier = train_quality_classifier(docs, labels(spark, verdicts))
    assert to_multiset(classifier.keep_accepted(docs)) == to_multiset(docs)
