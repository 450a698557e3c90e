"""Tests that temporary tables and packed lookups keep disk usage and shuffles bounded."""

import time
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa

from kerbtime.llm.corpus import (
    bounded_sample,
    select_id_and_text,
    materialise,
    working_tables,
)
from kerbtime.llm.count_lookup import map_with_counts
from tests.llm.samples import documents, with_read_counter


def test_materialise_cleans_up_upstream_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    counts = spark.range(1000).groupBy("id").count()
    materialised_df = materialise(counts)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= files_before
    assert materialised_df.count() == counts.count() == 1000


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 40, "id")
        for num_partitions in (1, 7)
    ]
    assert samples[0].num_rows == 40 and samples[0] == samples[1]


def test_lookup_returns_counts_and_shuffles_texts_once(spark):
    class DocIdLookup:
        def __init__(self, batch):
            self.keys = batch["doc_id"].to_numpy()

        def result(self, counts):
            return pa.table({"key": self.keys, "count": counts})

    texts = materialise(
        select_id_and_text(
            documents(spark, [(n % 50 - 20, str(n)) for n in range(100)])
        )
    )
    counts = spark.range(-10, 10).selectExpr("id AS key", "id * id AS count")
    actual = map_with_counts(
        texts, counts, 20, DocIdLookup, "key bigint, count bigint", batch_bytes=100
    )
    expected = [(key, key * key * (-10 <= key < 10)) for key in range(-20, 30)]
    assert sorted(actual.collect()) == sorted(expected * 2)
    assert "ReusedExchange" in actual._jdf.queryExecution().executedPlan().toString()


def test_lookup_scans_count_table_once_across_multiple_passes(spark):
    class DocIdLookup:
        def __init__(self, batch):
            self.keys = batch["doc_id"].to_numpy()

        def result(self, counts):
            return pa.table({"key": self.keys, "count": counts})

    texts = select_id_and_text(documents(spark, [(n, str(n)) for n in range(100)]))
    counts, rows_read = with_read_counter(
        spark.range(100).selectExpr("id AS key", "id << 33 AS count")
    )
    actual = map_with_counts(
        texts, counts, 100, DocIdLookup, "key bigint, count bigint", batch_bytes=50
    )
    assert sorted(actual.collect()) == [(key, key << 33) for key in range(100)]
    assert rows_read.value == 100


def test_working_tables_are_deleted_on_exit_and_materialised_tables_persist(spark):
    with working_tables(spark) as write_temp_table:
        temp_df = write_temp_table(spark.range(10))
        files = [Path(urlsplit(file).path) for file in temp_df.inputFiles()]
        materialised_df = materialise(temp_df)
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialised_df.count() == 10
