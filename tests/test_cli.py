"""End-to-end CLI tests, from source files to query results."""

import zipfile

import pytest

from kerbtime.catalog import QUERIES
from kerbtime.cli import main
from tests.samples import (
    HEADER,
    NOON,
    to_csv_line,
    make_feed_df,
    make_message,
    make_raw_record,
    collect_sorted_rows,
    write_lines,
)

MAY_TIMESTAMP = "2017-05-01 12:00:00"


def kerbtime(*arguments):
    main([str(argument) for argument in arguments])


def test_list_describes_every_query(capsys):
    kerbtime("list")
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_run_rejects_unsupported_query_options(spark, small_dir, capsys):
    with pytest.raises(SystemExit):
        kerbtime("run", "delay_by_line", small_dir, "--start", "MARKET")
    assert "takes no start" in capsys.readouterr().err


def test_run_prints_row_counts_when_writing_output(spark, small_dir, tmp_path, capsys):
    kerbtime("run", "clean_feed_rows", small_dir, "--output", tmp_path / "clean")
    assert (
        f"kept: {spark.read.parquet(str(tmp_path / 'clean')).count()}"
        in capsys.readouterr().out
    )


def test_end_to_end_from_zip_archive_to_dashboard(spark, tmp_path, capsys):
    bus_dir, weather_dir, warehouse_dir = (
        tmp_path / name for name in ("buses", "weather", "warehouse")
    )
    with zipfile.ZipFile(tmp_path / "delivery.zip", "w") as archive:
        archive.writestr(
            "bus_1704.csv", f"{HEADER}\n{to_csv_line(make_raw_record(NOON, 60))}\n"
        )
        archive.writestr(
            "bus_1705.csv",
            f"{HEADER}\n{to_csv_line(make_raw_record(MAY_TIMESTAMP, 180))}\n",
        )
    for name, reading in {
        "temperature": 290,
        "humidity": 70,
        "weather_description": "fog",
    }.items():
        lines = [f"{hour},{reading}" for hour in (NOON, MAY_TIMESTAMP)]
        write_lines(weather_dir / f"{name}.csv", "datetime,New York", *lines)

    kerbtime("unzip", tmp_path, bus_dir)
    kerbtime("load-buses", bus_dir, warehouse_dir, "--months", 5)
    kerbtime("load-weather", weather_dir, warehouse_dir)
    kerbtime("build", warehouse_dir)
    kerbtime("backfill", bus_dir, warehouse_dir, 4)
    kerbtime("load-buses", bus_dir, warehouse_dir)
    kerbtime("compact", warehouse_dir / "arrival_delays")
    kerbtime("compact", warehouse_dir / "bus_records")
    kerbtime("refresh", bus_dir, weather_dir, warehouse_dir)
    stdout = capsys.readouterr().out
    for already_loaded in ("new files", "bus_records", "humidity"):
        assert f"{already_loaded}: LoadReport(files=0" in stdout

    output_dir = tmp_path / "answer"
    kerbtime(
        "run",
        "dashboard_selection",
        warehouse_dir,
        "--lines",
        "B1",
        "--output",
        output_dir,
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir)), "month_name", "average_delay"
    ) == [
        ("Apr", 60),
        ("May", 180),
    ]

    kerbtime("publish", warehouse_dir)
    published_df = spark.read.parquet(
        str(warehouse_dir / "published/mart_line_weather")
    )
    assert collect_sorted_rows(published_df, "average_delay") == [(60,), (180,)]

    kerbtime(
        "sql", warehouse_dir, "SELECT city, weather FROM stage_weather_description"
    )
    assert "|NewYork|fog" in capsys.readouterr().out

    feed_dir = tmp_path / "feed"
    stream_dir = tmp_path / "live"
    make_feed_df(spark, make_message(1, MAY_TIMESTAMP, 45)).write.parquet(str(feed_dir))
    kerbtime(
        "stream", "enriched_delays", feed_dir, stream_dir, "--warehouse", warehouse_dir
    )
    kerbtime("show", stream_dir / "table")
    assert "fog" in capsys.readouterr().out
