"""Test table storage and the shared scratch directory."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from kerbtime.plans.maintenance import compact
from kerbtime.sources.filesystem import Folder
from kerbtime.sources.layout import TableLayout
from kerbtime.sources.literals import create_local_df
from kerbtime.sources.publishing import publish_table
from kerbtime.sources.scratch import materialize, get_checkpoint_dir
from kerbtime.sources.table import Table
from tests.samples import collect_sorted_rows, collect_sorted_values

APRIL, MAY = date(2017, 4, 1), date(2017, 5, 1)
SCHEMA = "month date, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "table"), TableLayout("month"), SCHEMA)
    seeded_table.append(
        create_local_df(spark, [(APRIL, 1), (MAY, 2), (None, 3)], SCHEMA),
        {"load_no": 1},
    )
    return seeded_table


def test_unwritten_table_is_empty_with_schema_and_raises_without(spark, tmp_path):
    assert Table(spark, str(tmp_path), schema=SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_replace_partitions_preserves_other_partitions_and_earlier_snapshots(
    spark, table
):
    snapshot_df = table.read()
    table.replace_partitions(create_local_df(spark, [(MAY, 20)], SCHEMA), [MAY, None])
    assert collect_sorted_rows(table.read()) == [("2017-04-01", 1), ("2017-05-01", 20)]
    assert collect_sorted_values(snapshot_df, "value") == [1, 2, 3]


def test_failed_write_leaves_rows_and_commit_metadata_unchanged(spark, table):
    failing_df = table.read().withColumn("value", raise_error("lost").cast("bigint"))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, {"load_no": 2})
    reopened = Table(spark, table.path)
    assert collect_sorted_values(reopened.read(), "value") == [1, 2, 3]
    assert reopened.marks() == {"load_no": 1}


def test_new_reader_finds_latest_commit(spark, table):
    empty_write = table.write(table.read([]))
    for load_no in range(2, 40):
        table.commit(empty_write, marks={"load_no": load_no})
        assert Table(spark, table.path).marks() == {"load_no": load_no}


def test_append_matches_columns_by_name_and_rejects_type_changes(spark, table):
    table.append(
        create_local_df(
            spark, [("new", 4, MAY)], "note string, VALUE bigint, month date"
        )
    )
    assert collect_sorted_rows(table.read([MAY]), "value", "note") == [
        (2, None),
        (4, "new"),
    ]
    with pytest.raises(ValueError, match="type"):
        table.append(create_local_df(spark, [(MAY, 0.5)], "month date, value double"))


def test_superseded_and_uncommitted_writes_are_listed_but_not_deleted(spark, table):
    assert table.unused_folders() == []
    table.write(table.read())
    table.replace(create_local_df(spark, [(MAY, 9)], SCHEMA))
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True, True]
    assert collect_sorted_values(table.read(), "value") == [9]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_folders_per_partition_stay_bounded_across_appends(spark, table, monkeypatch):
    monkeypatch.setattr("kerbtime.sources.table.MOST_FOLDERS_PER_PARTITION", 4)
    for value in range(4, 16):
        table.append(create_local_df(spark, [(MAY, value)], SCHEMA), {"load_no": value})
        assert len(table.folders([MAY])) <= 4
    assert collect_sorted_values(table.read(), "value") == list(range(1, 16))
    assert table.marks() == {"load_no": 15}


def test_expiry_deletes_only_own_superseded_writes_after_retention_period(spark, table):
    later_run = Table(spark, table.path, table.layout)
    later_run.replace(create_local_df(spark, [(MAY, 8)], SCHEMA))
    earlier_run_folders = later_run.unused_folders()
    later_run.replace(create_local_df(spark, [(MAY, 9)], SCHEMA))
    pending_write = later_run.write(create_local_df(spark, [(APRIL, 10)], SCHEMA))
    later_run.expire_own_writes(3600)
    assert len(later_run.unused_folders()) == 3

    later_run.expire_own_writes(0)
    later_run.commit(pending_write)
    assert later_run.unused_folders() == earlier_run_folders
    assert collect_sorted_values(table.read(), "value") == [9, 10]


def test_compaction_preserves_table_layout(spark, table, tmp_path):
    unpartitioned = Table(spark, str(tmp_path / "plain"))
    for _ in range(2):
        unpartitioned.append(table.read())
    for path in (unpartitioned.path, table.path):
        compact(Table.open(spark, path))
    assert len(unpartitioned.read().inputFiles()) == 1
    assert collect_sorted_values(unpartitioned.read(), "value") == [1, 1, 2, 2, 3, 3]
    assert collect_sorted_values(table.read([MAY]), "value") == [2]


def test_published_parquet_matches_table_after_crash_and_retry(spark, table, tmp_path):
    def publish():
        return publish_table(table, str(tmp_path / "public"), "values")

    def fail_on_draft_move(folder, name, target, original_move=Folder.move):
        if name.startswith("_drafts"):
            raise ConnectionError
        original_move(folder, name, target)

    assert sorted(pq.read_table(publish())["value"].to_pylist()) == [1, 2, 3]
    table.replace(create_local_df(spark, [(MAY, 9)] * 2, SCHEMA))
    with patch.object(Folder, "move", fail_on_draft_move), pytest.raises(
        ConnectionError
    ):
        publish()
    assert (
        pq.read_table(publish()).to_pylist()
        == [{"value": 9, "month": "2017-05-01"}] * 2
    )
    files_before = set(tmp_path.rglob("*"))
    publish()
    assert set(tmp_path.rglob("*")) == files_before

    table.replace(table.read([]))
    assert pq.read_table(publish()).to_pydict() == {"month": [], "value": []}
