"""Test streaming jobs with late messages, duplicates and restarts after mid-batch crashes."""

from unittest.mock import patch

import pytest

from kerbtime.plans import ingest
from kerbtime.plans.warehouse import Warehouse
from kerbtime.sources.csv_files import stream_bus_files
from kerbtime.sources.landing import list_landed_files
from kerbtime.sources.table import Table
from kerbtime.streaming.appends import ArrivalDelays, FileIngest
from kerbtime.streaming.feed import stream_feed
from kerbtime.streaming.totals import DailyLineDelay, DelayAlerts, MonthlyMart
from kerbtime.streaming.vehicles import ApproachMatches, VehicleSpells, VehicleStatus
from tests.samples import (
    HEADER,
    NOON,
    after,
    to_csv_line,
    make_feed_df,
    make_message,
    make_raw_record,
    collect_sorted_rows,
    unreadable,
    collect_sorted_values,
    make_weather_dfs,
    write_lines,
)


class FeedSimulator:
    """Delivers messages to a job, restarting it for each delivery to simulate scheduled runs."""

    def __init__(self, spark, base_dir, kind):
        self._spark, self._kind = spark, kind
        self._landing = str(base_dir / "landing")
        self._folder = str(base_dir / "job")

    def deliver(self, *messages):
        make_feed_df(self._spark, *messages).coalesce(1).write.parquet(
            self._landing, mode="append"
        )
        return self._run()

    def deliver_with_stops(self, *messages):
        """Like `deliver`, but crash and restart the job after each table's first commit."""
        original_commit = Table.commit
        crashed_paths = set()

        def commit_then_crash(table, *args, **kwargs):
            original_commit(table, *args, **kwargs)
            if table.path not in crashed_paths:
                crashed_paths.add(table.path)
                raise ConnectionError("power cut")

        with patch.object(Table, "commit", commit_then_crash):
            with pytest.raises(Exception, match="power cut"):
                self.deliver(*messages)
            while f"{self._folder}/table" not in crashed_paths:
                with pytest.raises(Exception, match="power cut"):
                    self._run()
        return self._run()

    def _run(self):
        job = self._kind(self._spark, self._folder)
        job.catch_up(stream_feed(self._spark, self._landing))
        return job


def test_each_landed_file_is_loaded_and_counted_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    line = to_csv_line(make_raw_record())
    for name in ("a.csv", "b.csv"):
        write_lines(landing_dir / name, HEADER, line, line, f"{line},one too many")
        job = FileIngest(spark, str(tmp_path / "job"))
        job.catch_up(stream_bus_files(spark, str(landing_dir)))
    assert collect_sorted_values(job.read(), "file_name") == [
        "a.csv",
        "a.csv",
        "b.csv",
        "b.csv",
    ]
    assert job.rows_loaded() == 4


def test_deduplicates_messages_regardless_of_lateness(spark, tmp_path):
    feed = FeedSimulator(spark, tmp_path, ArrivalDelays)
    next_year = "2018-04-01 00:00:00"
    feed.deliver_with_stops(
        make_message(1, delay=5),
        make_message(2, delay=5),
        make_message(3, next_year, 7),
    )
    job = feed.deliver(
        make_message(4, delay=5, received=next_year),
        make_message(5, delay=5, distance_from_stop="5.00"),
        make_message(6, delay=5, distance_from_stop="6"),
    )
    assert collect_sorted_values(job.read(), "delay_seconds") == [5, 5, 7]


def test_late_message_updates_its_month_and_batch_replay_is_idempotent(spark, tmp_path):
    feed = FeedSimulator(spark, tmp_path, MonthlyMart)
    feed.deliver(make_message(1, delay=10), make_message(2, "2017-05-01 10:00:00", 7))
    job = feed.deliver_with_stops(make_message(3, delay=30))
    assert collect_sorted_rows(
        job.read(), "date_month", "arrivals", "average_delay"
    ) == [
        ("2017-04-01", 2, 20),
        ("2017-05-01", 1, 7),
    ]


def test_later_messages_retract_alerts(spark, tmp_path):
    feed = FeedSimulator(spark, tmp_path, DelayAlerts)
    job = feed.deliver_with_stops(
        *(make_message(feed_id, delay=301) for feed_id in range(5))
    )
    assert collect_sorted_rows(job.read(), "period_start", "arrivals") == [
        (after(NOON, seconds), 5) for seconds in (-1200, -600, 0)
    ]
    job = feed.deliver(make_message(5, after(NOON, 600)))
    assert collect_sorted_values(job.read(), "period_start") == [after(NOON, -1200)]


def test_daily_window_is_emitted_once_on_close(spark, tmp_path):
    feed = FeedSimulator(spark, tmp_path, DailyLineDelay)
    close_time = "2017-04-04 02:00:00"
    job = feed.deliver(
        make_message(1, delay=10),
        make_message(2, delay=20, received=after(close_time, -1)),
    )
    assert job.read().count() == 0

    job = feed.deliver_with_stops(
        make_message(3, delay=999, received=close_time), make_message(4, close_time, 7)
    )
    assert collect_sorted_rows(job.read()) == [("2017-04-03", "B1", 2, 30, 15)]
    assert job.late_arrivals() == 1
    job.close_remaining_days()
    assert collect_sorted_rows(job.read()) == [
        ("2017-04-03", "B1", 2, 30, 15),
        ("2017-04-04", "B1", 1, 7, 7),
    ]


def test_older_messages_do_not_overwrite_newer_vehicle_status(spark, tmp_path):
    feed = FeedSimulator(spark, tmp_path, VehicleStatus)
    feed.deliver_with_stops(
        make_message(1, after(NOON, 60), arrival_proximity_text="approaching"),
        make_message(2, delay=5, vehicle_ref="V2"),
    )
    job = feed.deliver(make_message(3, NOON, 40), make_message(4, after(NOON, -60), 99))
    assert collect_sorted_rows(
        job.read(), "vehicle_ref", "feed_id", "bus_status", "last_delay_seconds"
    ) == [
        ("V1", 1, "approaching", 40),
        ("V2", 2, "at stop", 5),
    ]


def test_late_message_merges_sessions_across_midnight(spark, tmp_path):
    feed = FeedSimulator(spark, tmp_path, VehicleSpells)
    midnight = "2017-04-04 00:00:00"
    start = after(midnight, -1800)
    end = after(midnight, 1800)
    assert (
        feed.deliver(make_message(1, start, 10), make_message(2, end, 20))
        .read()
        .count()
        == 2
    )
    job = feed.deliver_with_stops(
        make_message(3, midnight, arrival_proximity_text="approaching")
    )
    assert collect_sorted_rows(job.read()) == [("V1", start, end, 3, 15)]


def test_approach_matches_earliest_arrival_regardless_of_delivery_order(
    spark, tmp_path
):
    feed = FeedSimulator(spark, tmp_path, ApproachMatches)
    midnight = "2017-05-01 00:00:00"
    approach_fields = {
        "at": after(midnight, -100),
        "arrival_proximity_text": "approaching",
    }
    outside_window = make_message(2, after(midnight, 501), vehicle_ref="V2")
    feed.deliver(make_message(1, after(midnight, 500)), outside_window)
    job = feed.deliver(
        make_message(3, **approach_fields),
        make_message(4, **approach_fields, vehicle_ref="V2"),
    )
    assert collect_sorted_rows(job.read(), "feed_id", "error_seconds") == [
        (3, -600),
        (4, None),
    ]
    job = feed.deliver_with_stops(make_message(5, after(midnight, 20)))
    assert collect_sorted_rows(job.read(), "feed_id", "error_seconds") == [
        (3, -120),
        (4, None),
    ]


@pytest.mark.parametrize("kind", [ArrivalDelays, MonthlyMart, VehicleSpells])
def test_late_message_does_not_read_other_daily_partitions(spark, tmp_path, kind):
    feed = FeedSimulator(spark, tmp_path, kind)
    job = feed.deliver(make_message(1, "2017-04-20 12:00:00"))
    other_day_folders = {folder for table in job.tables() for folder in table.folders()}
    with unreadable(other_day_folders):
        job = feed.deliver(make_message(2, NOON))
    assert other_day_folders < {
        folder for table in job.tables() for folder in table.folders()
    }
    assert job.read().count() == 2


def test_message_from_new_vehicle_does_not_rewrite_existing_sessions(spark, tmp_path):
    feed = FeedSimulator(spark, tmp_path, VehicleSpells)
    folders_before = set(feed.deliver(make_message(1)).table.folders())
    assert folders_before < set(
        feed.deliver(make_message(2, vehicle_ref="V2")).table.folders()
    )


def test_mixed_streaming_and_batch_ingestion_loads_each_file_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    records_table = warehouse.table("bus_records")

    def run_stream(job_name):
        stream_df = stream_bus_files(spark, str(landing_dir))
        FileIngest(spark, str(tmp_path / job_name), records_table).catch_up(stream_df)

    write_lines(landing_dir / "a.csv", HEADER, to_csv_line(make_raw_record(delay=10)))
    ingest.load_new_bus_files(list_landed_files(spark, str(landing_dir)), records_table)
    for name, delay in (("b", 20), ("c", 60)):
        write_lines(
            landing_dir / f"{name}.csv",
            HEADER,
            to_csv_line(make_raw_record(delay=delay)),
        )
        run_stream(name)
    assert (
        ingest.get_pending_files(
            list_landed_files(spark, str(landing_dir)), records_table
        )
        == []
    )
    loads = collect_sorted_rows(records_table.read(), "file_name", "load_no")
    assert loads == [("a.csv", 1), ("b.csv", 2), ("c.csv", 3)]

    warehouse.adopt(make_weather_dfs(spark, {NOON: "mist"}))
    assert collect_sorted_values(
        warehouse.build().models["mart_line_weather"], "average_delay"
    ) == [30]
    write_lines(landing_dir / "d.csv.zip", "packed", "bytes")
    with pytest.raises(Exception, match="only CSV"):
        run_stream("c")
