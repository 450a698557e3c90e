"""Shared Spark helpers for corpus operators: session config, input columns and scratch tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from kerbtime.session import configure_session
from kerbtime.shipping import ship_library
from kerbtime.sources.filesystem import Folder
from kerbtime.sources.scratch import materialize, new_scratch_path

# Spark's default batch sizes assume small rows. These suit documents; user settings take priority.
DOCUMENT_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 1024 * 1024),
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
_SAMPLE_HASH_RANGE = 2**52
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> None:
    """Configure a session for operators that run Python code on the executors."""
    configure_session(spark)
    for key, value in DOCUMENT_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    ship_library(spark)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table `table_name` from `data_dir`."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitised `text` to avoid collisions with intermediate columns."""
    prepare(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("bigint"), sanitise_text("text").alias("text")
    )


def document_key(digest: Column | None = None) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate IDs.

    The key sorts by ID, nulls last. If `text` has been dropped, pass its `xxhash64` as `digest`.
    """
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("unnamed"),
        coalesce(doc_id, lit(0)).alias("id"),
        (xxhash64(sanitise_text("text")) if digest is None else digest).alias("digest"),
    )


def assign_fold(num_folds: int) -> Column:
    """Return a zero-based fold: CRC-32 of the ID string modulo `num_folds`; null for a null ID."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it matches no column in `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory and clean up its upstream shuffle files."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialise` whose output is deleted when the context exits."""
    temp_dir = Folder(spark, new_scratch_path(spark, "work"))
    table_names = []

    def materialise_temp(df: DataFrame) -> DataFrame:
        table_names.append(f"step-{len(table_names)}")
        path = f"{temp_dir.path}/{table_names[-1]}"
        with _shuffle_cleanup(spark):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialise_temp
    finally:
        for name in table_names:
            temp_dir.remove(name)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialise_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise `df` and count its rows in a single pass."""
    observation = Observation()
    return (
        materialise(df.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> pa.Table:
    """Collect up to `limit` rows for model fitting, taking those with the lowest hash of `keys`."""
    key_hash = pmod(xxhash64(*keys), lit(_SAMPLE_HASH_RANGE))
    # Prefilter by hash so that each task does not have to send `limit` rows.
    is_candidate = key_hash < _SAMPLE_HASH_RANGE * min(
        1.0, (2 * limit + 100) / max(df.count(), 1)
    )
    return df.filter(is_candidate).orderBy(key_hash).limit(limit).toArrow()
