"""Tests for block-max WAND against brute-force scoring, and for detecting benchmark leaks."""

import numpy as np
import pytest

from kerbtime.llm.decontamination import (
    LeakOptions,
    to_question_answer_pairs,
    drop_contaminated,
    find_leaks,
)
from kerbtime.llm.wand import BlockMaxIndex
from kerbtime.sources.literals import create_local_df
from tests.llm.samples import to_multiset, documents, make_edge_case_rows, generate_text

QUESTIONS = [generate_text(7000 + n, 20) for n in range(40)]
ANSWERS = [generate_text(8000 + n, 30) for n in range(40)]
LONG_QUESTION = generate_text(7500, 400)


def items(spark, rows=None):
    edge_cases = [(50, LONG_QUESTION, None), (51, None, None), (52, "ba de", "")]
    edge_cases.append((None, generate_text(1, 30), ""))
    default_rows = [
        *zip(range(40), QUESTIONS, ANSWERS),
        (0, QUESTIONS[0], ANSWERS[0]),
        *edge_cases,
    ]
    schema = "item_id bigint, question string, answer string"
    df = create_local_df(spark, default_rows if rows is None else rows, schema)
    return df.selectExpr("*", "1 AS terms")


def whole(item_id):
    return f"{QUESTIONS[item_id]} {ANSWERS[item_id]}"


@pytest.mark.parametrize("block_entries", [1, 8, 1000])
@pytest.mark.parametrize("threshold", [0.5, 2.5])
def test_wand_matches_brute_force_threshold_search(block_entries, threshold):
    rng = np.random.default_rng(block_entries)
    term_probs = 1 / np.arange(1, 81)[:, None] ** 0.7
    impacts = rng.random((80, 101)) * (rng.random((80, 101)) < term_probs)
    impacts[-1, -1] = 0.7
    query_term_mask = (rng.random((80, 300)) < term_probs).T
    terms, entries = np.nonzero(impacts)
    index = BlockMaxIndex(terms, entries, impacts[terms, entries], block_entries)

    queries, entries, scores = index.search(*np.nonzero(query_term_mask), threshold)
    expected_scores = query_term_mask @ impacts
    assert len(scores) > 100
    assert to_multiset(zip(queries, entries)) == to_multiset(
        np.argwhere(expected_scores >= threshold)
    )
    assert scores == pytest.approx(expected_scores[queries, entries])


@pytest.mark.parametrize("common_terms, rare_terms", [(40, 0), (0, 1500), (40, 1500)])
def test_wand_is_exact_on_large_index_with_common_and_rare_terms(
    common_terms, rare_terms
):
    rng = np.random.default_rng(0)
    term_probs = np.repeat([0.5, 0.002], [common_terms, rare_terms])[:, None]
    shape = len(term_probs), 3000
    impacts = rng.random(shape) * (rng.random(shape) < term_probs)
    impacts[-1, -1] = 0.7
    query_term_mask = rng.random((120, len(term_probs))) < 0.5
    expected_scores = query_term_mask @ impacts
    threshold = np.quantile(expected_scores, 0.9) + 1e-9
    terms, entries = np.nonzero(impacts)
    index = BlockMaxIndex(terms, entries, impacts[terms, entries])

    queries, entries, scores = index.search(*np.nonzero(query_term_mask), threshold)
    assert to_multiset(zip(queries, entries)) == to_multiset(
        np.argwhere(expected_scores >= threshold)
    )
    assert np.allclose(scores, expected_scores[queries, entries])


def test_detects_injected_items_regardless_of_position_and_index_sharding(spark):
    edited_words = whole(2).split()
    edited_words[10::15] = ["changed"] * 3
    contaminated_texts = {
        (1, 1): whole(1).upper().replace(" ", ",\n"),
        (2, 2): f"{generate_text(2, 90)} {' '.join(edited_words)}",
        (3, 3): f"{generate_text(3, 90)} {QUESTIONS[3]} other words",
        (4, 4): f"other words {ANSWERS[4]}",
        (5, 50): f"{generate_text(5, 10)} {LONG_QUESTION}",
        (6, 6): f"{generate_text(6, 20_000)} {whole(6)}",
        (None, None): generate_text(1, 30),
        **{
            (100 + n, 0): f"{generate_text(n + 9, n)} {whole(0)} {generate_text(9, 70)}"
            for n in range(0, 140, 7)
        },
    }
    clean_rows = [
        (20, " ".join(sorted(whole(7).split()))),
        (21, " ".join(whole(8).split()[:10])),
        *((300 + n, generate_text(300 + n, 500)) for n in range(50)),
        *make_edge_case_rows(),
    ]
    docs = documents(
        spark,
        [
            *((id_pair[0], text) for id_pair, text in contaminated_texts.items()),
            *clean_rows,
        ],
    )

    leaks = find_leaks(docs, items(spark)).collect()
    assert to_multiset(leak[:2] for leak in leaks) == to_multiset(contaminated_texts)
    leaks_by_doc = {leak.doc_id: leak for leak in leaks}
    assert all(
        leaks_by_doc[doc_id].score == 1 for doc_id in (1, 5, 6, *range(100, 240, 7))
    )
    overlaps = [leaks_by_doc[n][3:] for n in (1, 3, 4, 5)]
    assert overlaps == [(1, 1, 1), (0.4, 1, 0), (0.6, 0, 1), (1, 1, None)]
    assert to_multiset(
        find_leaks(docs, items(spark), LeakOptions(shard_words=900))
    ) == to_multiset(leaks)


def test_long_ngram_match_is_a_leak_regardless_of_score(spark):
    short_item = whole(9).split()
    long_item = LONG_QUESTION.split()
    excerpts = [
        long_item[100:299],
        long_item[51:64],
        short_item[15:28],
        short_item[-13:],
    ]
    too_short = [
        short_item[15:27],
        short_item[27:39],
        [*short_item[14:26], "changed", *short_item[27:38]],
    ]
    docs = documents(spark, enumerate(map(" ".join, excerpts + too_short))).coalesce(1)

    leaks = sorted(find_leaks(docs, items(spark)).collect())
    assert [leak[:2] for leak in leaks] == [(0, 50), (1, 50), (2, 9), (3, 9)]
    assert leaks[0].score == 1 and leaks[1].score < LeakOptions().min_score
    assert to_multiset(
        find_leaks(docs, items(spark), LeakOptions(min_score=0.001))
    ) == to_multiset(leaks)
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, items(spark)).collect()
    ) == [4, 5, 6]


def test_detects_question_when_answer_dominates_term_weights(spark):
    rare_answer_item = (0, QUESTIONS[0], " ".join(f"rare{n}" for n in range(44)))
    benchmark = items(
        spark, [rare_answer_item, *zip(range(1, 40), QUESTIONS[1:], ANSWERS[1:])]
    )
    edited_words = QUESTIONS[0].split()
    edited_words[10] = "changed"
    docs = documents(
        spark,
        [
            (1, QUESTIONS[0]),
            (2, " ".join(edited_words)),
            (3, " ".join(edited_words[:15])),
        ],
    )

    leaks = sorted(find_leaks(docs, benchmark).collect())
    assert [(*leak[:2], leak.question_overlap) for leak in leaks] == [
        (1, 0, 1),
        (2, 0, 0.95),
    ]
    assert leaks[0].score == 1


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    contaminated_rows = [
        (9008, whole(1)),
        (None, whole(2)),
        (1, whole(3)),
        (1, whole(3)),
    ]
    clean_df = drop_contaminated(
        documents(spark, contaminated_rows + make_edge_case_rows()), items(spark)
    )
    assert to_multiset(clean_df) == to_multiset(documents(spark, make_edge_case_rows()))


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert find_leaks(documents(spark, []), items(spark)).collect() == []
    assert (
        find_leaks(documents(spark, make_edge_case_rows()), items(spark, [])).collect()
        == []
    )


def test_splits_text_into_question_and_answer(spark):
    texts = enumerate(["Given. Why? So. It is.", "One. Two.\nThree.", "Alone.", None])
    qa_pairs = to_question_answer_pairs(
        create_local_df(spark, texts, "item_id bigint, text string")
    )
    assert [row[1:] for row in qa_pairs.collect()] == [
        ("Given. Why?", " So. It is."),
        ("One. Two.", "\nThree."),
        ("Alone.", ""),
        ("", ""),
    ]
