"""Test the pipeline and queries on a synthetic corpus. The email address in it is fictitious."""

import hashlib
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbtime.llm import queries
from kerbtime.llm.corpus import materialise
from kerbtime.llm.vocabulary import read_ranks
from tests.llm.samples import documents, make_edge_case_rows, generate_text, split_words
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_tokens import make_tiktoken_encoder

BENCHMARK_ITEM = generate_text(999, 40)
CLEAN_DOCS = {n: generate_text(n, 100 + 2 * n) for n in range(100)}
LOW_QUALITY_DOCS = {
    n: generate_text(n, 2 * n - 100).upper().replace(" ", "!! ")
    for n in range(100, 140)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[50], 201: CLEAN_DOCS[51].replace(" ", "  ", 1)}
CONTAMINATED_DOCS = {
    300: f"{generate_text(300, 80)} {BENCHMARK_ITEM} {generate_text(301, 80)}"
}
PII_DOCS = {400: f"jo@example.org {generate_text(400, 200)}"}
ALL_DOCS = CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    # Invert every label in the held-out fold; this must not affect the results.
    quality_labels = [
        int((n not in LOW_QUALITY_DOCS) == (assign_fold(n) != 0)) for n in ALL_DOCS
    ]
    texts = list(ALL_DOCS.values())
    tables = {
        "documents": {
            "doc_id": list(ALL_DOCS),
            "text": texts,
            "n_chars": list(map(len, texts)),
        },
        "labels": {"doc_id": list(ALL_DOCS), "quality": quality_labels},
        "benchmark": {
            "item_id": [7, 8],
            "text": [BENCHMARK_ITEM, generate_text(998, 30)],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    encode = make_tiktoken_encoder(read_ranks(queries.VOCABULARY))
    expected_docs = CLEAN_DOCS | {400: f"[EMAIL] {generate_text(400, 200)}"}
    expected_rows = [
        (n, encode(text), len(encode(text)), True) for n, text in expected_docs.items()
    ]
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == expected_rows


@pytest.mark.parametrize(
    "rows, left", [(make_edge_case_rows(), [13, 9, 9, 9, 9]), ([], [0] * 5)]
)
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, folder, rows, left):
    docs = input_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    for (name, stage), expected_count in zip(corpus_pipeline.STAGES, left, strict=True):
        docs = materialise(stage(spark, docs, folder))
        assert docs.count() == expected_count, name
        assert name == "tokens" or docs.dtypes == input_df.dtypes


def test_encode_and_decode_share_one_python_udf_call(spark, folder, capsys):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokens_df = corpus_pipeline.tokenise(spark, docs, folder)
    for df in (tokens_df, queries.token_round_trip(spark, folder)):
        df.explain()
        (plan_node,) = re.findall("ArrowEvalPython .*", capsys.readouterr().out)
        assert plan_node.count("pythonUDF") == 1


def test_queries_report_digests_and_folds(spark, folder):
    def collect_by_id(query):
        return {row.doc_id: row for row in query(spark, folder).collect()}

    passages = collect_by_id(queries.repeated_passages)
    assert passages[201][1:4] == (202, 202, sha256(""))
    assert passages[51][1:4] == (202, 0, sha256(CLEAN_DOCS[51]))

    groups = collect_by_id(queries.near_duplicate_documents)
    assert all(
        groups[n].fingerprint == f"{reference_simhash(CLEAN_DOCS[n]):016x}"
        for n in CLEAN_DOCS
    )

    scores = collect_by_id(queries.language_model_scores)
    train_tokens = sum(
        len(split_words(text)) + 1
        for n, text in ALL_DOCS.items()
        if assign_fold(n) != 1
    )
    assert all(scores[n].held_out == (assign_fold(n) == 1) for n in ALL_DOCS)
    assert {row.train_tokens for row in scores.values()} == {train_tokens}

    token_ids = make_tiktoken_encoder(read_ranks(queries.VOCABULARY))(CLEAN_DOCS[0])
    digests = sha256(" ".join(map(str, token_ids))), sha256(CLEAN_DOCS[0])
    assert collect_by_id(queries.token_round_trip)[0] == (0, len(token_ids), *digests)

    pii = collect_by_id(queries.personal_data)
    assert pii[400] == (400, 1, 0, 0, 0, sha256("email:0:14"), "email:0:14")
    assert pii[0] == (0, 0, 0, 0, 0, sha256(""), "")

    quality = collect_by_id(queries.quality_scores)
    assert all(quality[n].held_out == (assign_fold(n) == 0) for n in ALL_DOCS)
    assert {n for n in ALL_DOCS if not quality[n].predicted} == set(LOW_QUALITY_DOCS)

    assert collect_by_id(queries.word_piece_counts)[0].n_words == 100
    assert [row[:2] for row in collect_by_id(queries.benchmark_leaks).values()] == [
        (300, 7)
    ]
