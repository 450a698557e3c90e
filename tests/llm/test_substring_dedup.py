"""Test relative Lempel-Ziv deduplication against a brute-force sliding-window reference."""

import random
import re

import pytest

from kerbtime.llm.corpus import materialise
from kerbtime.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def reference_substring_dedup(rows, window):
    doc_words = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in doc_words if row[0] is not None):
        for i in range(len(words) - window + 1):
            first_doc_by_window.setdefault(tuple(words[i : i + window]), doc_id)
    for doc_id, words in doc_words:
        removed_positions = set()
        for i in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[tuple(words[i : i + window])] < doc_id
            ):
                removed_positions.update(range(i, i + window))
        retained_words = (
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), " ".join(retained_words)


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def test_removes_only_repeated_passages_of_at_least_fifty_words(spark):
    rows = [
        (1, make_numbered_words(0, 60)),
        (2, make_numbered_words(20, 75)),
        # The first factor covers 60 words; the other 15 match only with a lookback.
        (3, make_numbered_words(0, 75)),
        (4, f"x {make_numbered_words(5, 54)} y"),
        (5, f"z {make_numbered_words(5, 55)} y"),
        (6, f"{make_numbered_words(100, 160)} {make_numbered_words(100, 160)}"),
        (7, make_numbered_words(1000, 1700)),
        (8, make_numbered_words(1000, 1700).replace(" ", " \n")),
        (9, "again " * 3000),
        (10, "again " * 4000),
        *(
            (
                100 + n,
                f"{generate_text(n, 30)} {make_numbered_words(500, 560 + n)} {generate_text(-n, 30)}",
            )
            for n in range(60)
        ),
        (None, make_numbered_words(0, 60)),
        (9500, f"{generate_text(9009, 70)} {generate_text(9011, 30_000)}"),
        *make_edge_case_rows(),
    ]
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert to_multiset(
        [row[name] for name in COLUMNS] for row in actual
    ) == to_multiset(reference_substring_dedup(rows, 50))
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in actual}
    assert spans[3] == [(0, 60, 1, 0), (25, 75, 2, 5)]
    assert (spans[4], spans[5], spans[6]) == ([], [(1, 51, 1, 5)], [])
    assert spans[8] == [(0, 700, 7, 0)]


@pytest.mark.parametrize(
    "window, block_windows, letters", [(12, 1, "ab"), (7, 5, "abc")]
)
def test_overlapping_repeats_match_reference(spark, window, block_windows, letters):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices(letters, k=rng.randrange(70)))) for n in range(80)]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), window, block_windows
    )
    assert to_multiset(deduplicated_df.select(*COLUMNS)) == to_multiset(
        reference_substring_dedup(rows, window)
    )


def test_block_and_parse_stages_reuse_text_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = materialise(
        documents(
            session, [(1, make_numbered_words(0, 60)), (2, make_numbered_words(0, 70))]
        )
    )
    deduplicated_df = remove_repeated_passages(docs)
    assert sorted(row.n_removed for row in deduplicated_df.collect()) == [0, 60]
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", plan), plan


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
