"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenise.

Each stage takes the session, the previous stage's output, and the data directory containing the
`labels` and `benchmark` tables. All stages except the last preserve their input columns, whatever
their names. Every stage processes the full text, treats null text as an empty string, and returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from kerbtime.llm.byte_bpe import ByteBpe
from kerbtime.llm.corpus import read_table, materialise, sanitise_text
from kerbtime.llm.decontamination import to_question_answer_pairs, drop_contaminated
from kerbtime.llm.pii import redact_personal_data
from kerbtime.llm.queries import VOCABULARY, quality_classifier
from kerbtime.llm.simhash import drop_near_duplicates
from kerbtime.llm.vocabulary import read_ranks


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. No-op unless good and bad labels exist."""
    return quality_classifier(docs, read_table(spark, sf_dir, "labels")).keep_accepted(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per SimHash group, choosing the smallest id even if it is duplicated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text leaks a benchmark item, regardless of its id."""
    return drop_contaminated(
        docs, to_question_answer_pairs(read_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. No rows are dropped."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and an encode/decode round-trip flag per row."""
    bpe = ByteBpe(spark, read_ranks(VOCABULARY))
    return docs.select("doc_id", "text", bpe.round_trip("text").alias("coded")).select(
        "doc_id",
        col("coded.ids").alias("token_ids"),
        size("coded.ids").cast("bigint").alias("n_tokens"),
        (col("coded.decoded") == sanitise_text("text").cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
