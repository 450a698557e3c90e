"""Test incremental loads and table maintenance with late rows, reruns and partial failures."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from kerbtime.models.intermediate import arrival_delays
from kerbtime.models.layouts import DASHBOARD_ORDER, DELAYS_LAYOUT
from kerbtime.models.staging import stage_bus_records
from kerbtime.plans import incremental
from kerbtime.plans.maintenance import compact, deduplicate_records
from kerbtime.plans.running_totals import RouteWeatherMeans, StopHistory
from kerbtime.sources.filesystem import Folder
from kerbtime.sources.landing import list_landed_files
from kerbtime.sources.literals import create_local_df
from kerbtime.sources.table import Table
from tests.samples import (
    HEADER,
    NOON,
    to_csv_line,
    make_raw_record,
    make_record,
    make_records_df,
    collect_sorted_rows,
    unreadable,
    parse_utc,
    collect_sorted_values,
    write_lines,
)

IN_APRIL, IN_MAY = NOON, "2017-05-02 09:00:00"


def create_delays_table(spark, base_dir, *records):
    table = Table(spark, str(base_dir / "delays"), DELAYS_LAYOUT)
    table.append(arrival_delays(stage_bus_records(make_records_df(spark, *records))))
    return table


def test_incremental_append_adds_no_rows_when_high_water_mark_is_null(spark, tmp_path):
    table = create_delays_table(
        spark, tmp_path, make_record(delay=1, recorded_at_time=None)
    )
    incremental.append_new_delays(table, make_records_df(spark, make_record(delay=2)))
    assert collect_sorted_values(table.read(), "delay_seconds") == [1]


def test_late_row_rewrites_only_its_monthly_partition(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), DELAYS_LAYOUT, incremental.MONTHLY_DELAYS_SCHEMA
    )
    first_load_df = make_records_df(
        spark, make_record(IN_APRIL, 1), make_record(IN_MAY, 2)
    )
    incremental.overwrite_affected_months(table, first_load_df, 1)
    may_folders = table.folders(["2017-05-01"])
    incremental.overwrite_affected_months(
        table, make_records_df(spark, make_record(IN_APRIL, 3)), 2
    )
    assert table.folders(["2017-05-01"]) == may_folders

    incremental.overwrite_affected_months(table, first_load_df, 1)
    assert collect_sorted_rows(table.read(), "delay_seconds", "written_by_load") == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]


def test_upsert_does_not_overwrite_newer_load_with_older(spark, tmp_path):
    layout = incremental.KEYED_DELAYS_LAYOUT
    schema = incremental.KEYED_DELAYS_SCHEMA
    table = Table(spark, str(tmp_path), layout, schema)
    for records in (
        [make_record(delay=-5, load_no=2), make_record(delay=-3, load_no=2)],
        [make_record(delay=60)],
    ):
        incremental.upsert_delays(table, make_records_df(spark, *records))
    assert collect_sorted_rows(
        table.read(), "delay_seconds", "load_no", "first_load_no"
    ) == [(-3, 2, 1)]


def test_upsert_does_not_read_other_daily_partitions(spark, tmp_path):
    layout = incremental.KEYED_DELAYS_LAYOUT
    schema = incremental.KEYED_DELAYS_SCHEMA
    table = Table(spark, str(tmp_path), layout, schema)
    first_load = (
        make_record(delay=1),
        make_record(delay=2, vehicle_ref="V2"),
        make_record("2017-04-04 08:00:00", 3),
    )
    incremental.upsert_delays(table, make_records_df(spark, *first_load))
    with unreadable(table.folders(["2017-04-04"])):
        incremental.upsert_delays(
            table, make_records_df(spark, make_record(delay=9, load_no=2))
        )
    assert collect_sorted_values(table.read(), "delay_seconds") == [2, 3, 9]


def test_backfill_of_earlier_month_is_idempotent(spark, tmp_path):
    table = create_delays_table(spark, tmp_path, make_record(IN_MAY, 1))
    may_folders = table.folders()
    write_lines(
        tmp_path / "landing/bus_1704.csv",
        HEADER,
        *[to_csv_line(make_raw_record(IN_APRIL, 2))] * 2,
    )
    for _ in range(2):
        incremental.backfill_delays(
            table, list_landed_files(spark, str(tmp_path / "landing"))
        )
    assert collect_sorted_values(table.read(), "delay_seconds") == [1, 2, 2]
    assert table.folders(["2017-05-01"]) == may_folders


def test_stop_history_merge_is_idempotent_and_rejects_out_of_order_loads(
    spark, tmp_path
):
    history = StopHistory(spark, str(tmp_path))
    for load_no, lat in ((1, 40.0), (3, 42.0), (3, 42.0), (1, 40.0)):
        history.merge(
            make_records_df(spark, make_record(vehicle_location_latitude=lat)), load_no
        )
    versions = collect_sorted_rows(
        history.read(), "valid_from_load", "valid_to_load", "positions", "stop_lat"
    )
    assert versions == [(1, 3, 1, pytest.approx(40)), (3, None, 2, pytest.approx(41))]
    with pytest.raises(ValueError, match="older"):
        history.merge(make_records_df(spark, make_record()), 2)


def test_route_weather_means_merge_is_idempotent_after_crash_between_commits(
    spark, tmp_path
):
    schema = "record_date_time timestamp, weather string"
    weather_df = create_local_df(spark, [(parse_utc(NOON), None)], schema)
    loads = {n: make_records_df(spark, make_record(delay=10 * n)) for n in (1, 2, 3)}
    failing_means = RouteWeatherMeans(spark, str(tmp_path))
    failing_means.merge(loads[1], 1, weather_df)
    failing_means.cells.commit = Mock(side_effect=ConnectionError)
    with pytest.raises(ConnectionError):
        failing_means.merge(loads[2], 2, weather_df)

    means = RouteWeatherMeans(spark, str(tmp_path))
    for load_no in (2, 2, 3):
        means.merge(loads[load_no], load_no, weather_df)
    changes = collect_sorted_rows(
        means.change_log.read(), "load_no", "average_delay", "previous_average"
    )
    assert changes == [(1, 10, None), (2, 15, 10), (3, 20, 15)]


def test_deduplicate_records_returns_number_of_duplicates_removed(spark, tmp_path):
    duplicates = [
        make_record(vehicle_ref=None, load_no=load_no) for load_no in (3, 2, 3)
    ]
    target = Table(spark, str(tmp_path))
    assert (
        deduplicate_records(make_records_df(spark, *duplicates, make_record()), target)
        == 2
    )
    assert collect_sorted_rows(target.read(), "copies", "first_load_no") == [
        (1, 1),
        (3, 2),
    ]


def test_compaction_splits_hot_key_across_balanced_sorted_files(spark, tmp_path):
    uniform_records = [
        make_record(next_stop_point_name=f"STOP {n}") for n in range(1000)
    ]
    table = create_delays_table(
        spark, tmp_path, *uniform_records, *[make_record()] * 2000
    )
    rows_before = collect_sorted_rows(table.read())
    compact(
        table,
        target_file_bytes=Folder(spark, table.folders()[0]).size_in_bytes() // 4 + 1,
    )

    assert collect_sorted_rows(table.read()) == rows_before
    files = [
        pq.ParquetFile(Path(urlsplit(uri).path)).read()
        for uri in table.read().inputFiles()
    ]
    assert len(files) == 4
    for file in files:
        assert file.num_rows < 1200
        assert file.equals(
            file.sort_by([(name, "ascending") for name in DASHBOARD_ORDER])
        )


def test_interrupted_compaction_loses_no_rows(spark, tmp_path):
    table = create_delays_table(
        spark, tmp_path, make_record(IN_APRIL, 1), make_record(IN_MAY, 2)
    )
    table.commit = Mock(side_effect=ConnectionError)
    with pytest.raises(ConnectionError):
        compact(table)
    assert collect_sorted_values(Table(spark, table.path).read(), "delay_seconds") == [
        1,
        2,
    ]
