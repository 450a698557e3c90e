"""Test warehouse builds, including reruns, test-run mode and failures."""

from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name

from kerbtime.models import sql
from kerbtime.plans.queries import build_warehouse_test_run
from kerbtime.plans.warehouse import BuildFailed, BuildOptions, Warehouse
from kerbtime.reports.queries import delay_by_line
from kerbtime.sources.landing import list_landed_files
from tests.comparison import run_sql
from tests.samples import (
    HEADER,
    NOON,
    after,
    to_csv_line,
    make_raw_record,
    make_record,
    make_records_df,
    collect_sorted_rows,
    collect_sorted_values,
    make_weather_dfs,
    write_lines,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def sources(spark, *records):
    return {
        "bus_records": make_records_df(spark, *records),
        **make_weather_dfs(spark, {NOON: "mist"}),
    }


def test_incremental_build_appends_delays_and_full_refresh_replaces_them(
    spark, warehouse
):
    first, late, newer = (
        make_record(after(NOON, offset), delay)
        for offset, delay in ((9, 1), (0, 2), (20, 3))
    )
    build = warehouse.build(sources(spark, first))
    assert list(build.statuses.values()) == ["built"] * 10
    assert warehouse.table("delay_facts").partitions() == ["2017-04-01"]
    assert warehouse.table("city_weather_hourly").partitions() == ["2017-04-03"]
    assert not warehouse.table("stage_bus_records").exists()

    updated_sources = sources(spark, first, late, newer)
    warehouse.build(updated_sources)
    assert collect_sorted_values(spark.table("delay_facts"), "delay_seconds") == [
        1,
        1,
        3,
    ]
    warehouse.build(updated_sources, BuildOptions(full_refresh=True))
    assert collect_sorted_values(spark.table("delay_facts"), "delay_seconds") == [
        1,
        2,
        3,
    ]


def test_model_failure_skips_only_downstream_models(spark, warehouse):
    invalid_sources = sources(spark, make_record())
    invalid_sources["humidity"] = invalid_sources["humidity"].drop("datetime")
    with pytest.raises(BuildFailed) as exc_info:
        warehouse.build(invalid_sources)
    assert {
        name: status
        for name, status in exc_info.value.statuses.items()
        if status != "built"
    } == {
        "stage_humidity": "failed",
        "city_weather_hourly": "skipped",
        "delay_facts": "skipped",
        "mart_line_stop_weekday": "skipped",
        "mart_line_weather": "skipped",
    }
    assert warehouse.table("arrival_delays").read().count() == 1


def test_full_builds_are_isolated_from_test_runs(spark, warehouse):
    source_dfs = sources(
        spark, *(make_record(after(NOON, 150 - n), n) for n in range(150))
    )
    warehouse.adopt(source_dfs)
    test_build = warehouse.build(source_dfs, BuildOptions(test_run=True))
    assert test_build.models["delay_facts"].count() == 100
    assert collect_sorted_rows(delay_by_line(spark, warehouse.folder)) == [
        ("B1", 150, 74.5)
    ]
    full_build = warehouse.build(source_dfs)
    assert collect_sorted_values(
        full_build.models["delay_facts"], "delay_seconds"
    ) == list(range(150))
    warehouse.build(source_dfs, BuildOptions(test_run=True))
    assert spark.table("delay_facts").count() == 150
    assert collect_sorted_rows(delay_by_line(spark, warehouse.folder)) == [
        ("B1", 150, 74.5)
    ]


def test_each_staging_model_is_a_100_row_subset_in_test_run(spark, odd_dir):
    rows = collect_sorted_rows(
        build_warehouse_test_run(spark, odd_dir), "model_name", "record_id"
    )
    row_counts = Counter(model for model, _ in rows)
    assert list(row_counts.values()) == [100] * 4
    for name in row_counts:
        full_id_counts = Counter(
            run_sql(getattr(sql, name.upper()), odd_dir)["record_id"].to_pylist()
        )
        assert (
            Counter(record_id for model, record_id in rows if model == name)
            <= full_id_counts
        )


def test_each_route_is_written_to_one_file_even_with_shuffle_join_on_stops(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    monkeypatch.setattr("kerbtime.plans.warehouse.broadcast_if_small", lambda df: df)
    records = [
        make_record(published_line_name=f"B{line}", next_stop_point_name=f"STOP {stop}")
        for line in range(6)
        for stop in range(30)
    ]
    build = Warehouse(session, str(tmp_path)).build(sources(session, *records))
    facts_df = build.models["delay_facts"]
    assert len(facts_df.inputFiles()) > 1
    assert facts_df.select("bus_line_id", input_file_name()).distinct().count() == 6


def test_backfill_adds_earlier_month_already_ingested_by_refresh(
    spark, warehouse, tmp_path
):
    bus_dir = tmp_path / "buses"
    weather_dir = tmp_path / "weather"
    may_timestamp = "2017-05-01 12:00:00"
    for name in ("temperature", "humidity", "weather_description"):
        write_lines(
            weather_dir / f"{name}.csv",
            "datetime,New York",
            f"{NOON},1",
            f"{may_timestamp},1",
        )
    write_lines(
        bus_dir / "bus_1705.csv", HEADER, to_csv_line(make_raw_record(may_timestamp, 5))
    )
    warehouse.refresh(str(bus_dir), str(weather_dir))
    write_lines(
        bus_dir / "bus_1704.csv", HEADER, *[to_csv_line(make_raw_record(NOON, 4))] * 2
    )
    incremental_build = warehouse.refresh(str(bus_dir), str(weather_dir))
    assert 4 not in collect_sorted_values(
        incremental_build.models["delay_facts"], "delay_seconds"
    )

    for _ in range(2):
        warehouse.backfill(list_landed_files(spark, str(bus_dir), "bus_1704"))
    models = warehouse.build().models
    assert collect_sorted_values(models["delay_facts"], "delay_seconds").count(4) == 2
    assert collect_sorted_values(models["mart_line_weather"], "average_delay") == [4, 5]
