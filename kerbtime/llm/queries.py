"""Queries that run each corpus operator on a data directory with its production settings.

When an operator returns full texts or ID lists, the query reports their SHA-256 instead, so that
two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from kerbtime.llm.byte_bpe import ByteBpe
from kerbtime.llm.corpus import assign_fold, read_table
from kerbtime.llm.decontamination import to_question_answer_pairs, find_leaks
from kerbtime.llm.embedding_dedup import find_near_duplicate_vectors
from kerbtime.llm.pii import find_personal_data
from kerbtime.llm.pii_rules import VALIDATED_PATTERNS
from kerbtime.llm.quality import QualityClassifier, train_quality_classifier
from kerbtime.llm.simhash import find_near_duplicate_groups
from kerbtime.llm.substring_dedup import remove_repeated_passages
from kerbtime.llm.suffix_tree import train_suffix_tree
from kerbtime.llm.token_counts import PieceAutomaton, count_tokens
from kerbtime.llm.vocabulary import read_ranks
from kerbtime.operators.planning import with_columns_once

VOCABULARY = "byte_bpe_50k.tiktoken"

# Each model holds out one fold of the documents for evaluation.
FOLDS = 5
QUALITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents and summarise the result per document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=50
    )
    text_hash = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash, "spans")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance <= 3)."""
    docs = read_table(spark, sf_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 4 of the 5 folds."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(LANGUAGE_MODEL_TEST_FOLD)
    tree = train_suffix_tree(docs.filter(~is_held_out))
    return tree.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's edges and group within its label, at cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.93
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document to byte-level BPE token IDs and decode it again."""
    bpe = ByteBpe(spark, read_ranks(VOCABULARY, tokenizers))
    docs = read_table(spark, sf_dir, "documents")
    ids = col("coded.ids")
    return docs.select("doc_id", bpe.round_trip("text").alias("coded")).select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's validated PII counts by type, along with all detected spans."""

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in VALIDATED_PATTERNS),
        sha2(format_spans(F.filter("spans", lambda span: span["certain"])), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score (0 to 1) and whether it meets the threshold."""
    docs = read_table(spark, sf_dir, "documents")
    classifier = quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    scored = with_columns_once(
        docs.select("doc_id", "text"), score=classifier.score("text")
    )
    return scored.select(
        "doc_id",
        _in_fold(QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= classifier.accept_at).cast("int").alias("predicted"),
    )


def word_piece_counts(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    automaton = PieceAutomaton.marking_starts(read_ranks(VOCABULARY, tokenizers))
    return count_tokens(read_table(spark, sf_dir, "documents"), automaton)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document leaks the item."""
    items = to_question_answer_pairs(read_table(spark, sf_dir, "benchmark"))
    return find_leaks(read_table(spark, sf_dir, "documents"), items)


def quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train the quality classifier on `docs`, excluding labels in the test fold."""
    return train_quality_classifier(docs, labels.filter(~_in_fold(QUALITY_TEST_FOLD)))


def _in_fold(fold: int) -> Column:
    return assign_fold(FOLDS).eqNullSafe(fold)
