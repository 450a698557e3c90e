"""Tests for CSV ingestion. The malformed lines used here are synthetic."""

import gzip
import io
import zipfile

import pyarrow.parquet as pq
import pytest

from kerbtime.models.cleaning import ClockRules
from kerbtime.plans import ingest
from kerbtime.plans.ingest import LoadReport
from kerbtime.plans.quarantine import quarantine_lines
from kerbtime.plans.queries import ingest_bus_archives
from kerbtime.plans.warehouse import Warehouse
from kerbtime.schemas import BUS_FIELDS, FILE_LINES_SCHEMA
from kerbtime.sources.archives import read_archive_lines
from kerbtime.sources.landing import list_landed_files, write_landing_files
from kerbtime.sources.literals import create_local_df
from tests.samples import (
    HEADER,
    NOON,
    to_csv_line,
    make_raw_record,
    collect_sorted_rows,
    collect_sorted_values,
    write_lines,
)

VALID_LINE = to_csv_line(make_raw_record())
SPECIAL_CHARS_STOP = 'THE "OLD" MILL, NORTH\\'
MIXED_LINES = [
    HEADER,
    VALID_LINE.replace("MARKET", "MARKET (east,west)"),
    f"{VALID_LINE},",
    VALID_LINE.rpartition(",")[0],
    "",
    to_csv_line(make_raw_record(recorded_at_time="#N/A")),
    to_csv_line(make_raw_record(recorded_at_time="soon")),
    to_csv_line(make_raw_record(scheduled_arrival_time="26:40")),
    to_csv_line(make_raw_record(next_stop_point_name=SPECIAL_CHARS_STOP)),
]


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def records(warehouse):
    return warehouse.table("bus_records")


def make_lines_df(spark, file_name, lines):
    rows = [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]
    return create_local_df(spark, rows, FILE_LINES_SCHEMA)


def test_load_skips_or_pads_malformed_lines_and_reports_counts(spark, landing, records):
    write_lines(landing / "bus_1704.csv", *MIXED_LINES)
    assert ingest.load_bus_files(
        list_landed_files(spark, str(landing)), records
    ) == LoadReport(
        files=1,
        rows_loaded=3,
        too_many_fields=2,
        without_times=2,
        unreadable_recorded_times=1,
        unreadable_clocks=1,
    )
    assert collect_sorted_rows(
        records.read(), "scheduled_arrival_time", "next_stop_point_name"
    ) == [
        (None, "MARKET"),
        (None, "MARKET"),
        (NOON, SPECIAL_CHARS_STOP),
    ]


def test_quarantine_records_reason_for_each_malformed_line(spark, warehouse):
    lines_table = warehouse.table("lines")
    counts_table = warehouse.table("counts")
    quarantine_lines(
        make_lines_df(spark, "bus_1704.csv", MIXED_LINES), lines_table, counts_table
    )
    assert collect_sorted_rows(
        lines_table.read(), "line_no", "reason", "field_count"
    ) == [
        (2, "too_many_fields", 18),
        (3, "too_many_fields", 18),
        (4, "no_scheduled_time", 16),
        (5, "blank", 0),
        (6, "no_recorded_time", 17),
        (7, "bad_recorded_time", 17),
        (8, "bad_clock", 17),
    ]
    assert ("bus_1704.csv", "too_many_fields", 2) in collect_sorted_rows(
        counts_table.read()
    )


def test_failed_strict_load_commits_nothing(spark, landing, records):
    write_lines(landing / "bus_1704.csv", *MIXED_LINES)
    with pytest.raises(Exception, match="26:40"):
        ingest.load_bus_files(
            list_landed_files(spark, str(landing)), records, ClockRules(strict=True)
        )
    assert not records.exists()


def test_monthly_load_selects_plain_and_gzip_files_and_allows_reloads(landing, records):
    write_lines(landing / "bus_1704 a+b.csv", HEADER, VALID_LINE)
    write_lines(landing / "bus_1705.csv", HEADER, VALID_LINE)
    (landing / "bus_1704.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\n{VALID_LINE}\r\n".encode())
    )
    for _ in range(2):
        reports = ingest.load_bus_months(str(landing), [4, 9], records)
        assert reports == {4: LoadReport(files=2, rows_loaded=2), 9: LoadReport()}
    assert collect_sorted_rows(records.read(), "load_no", "file_name") == [
        (load_no, name)
        for load_no in (1, 2)
        for name in ("bus_1704 a+b.csv", "bus_1704.csv")
    ]


def test_interrupted_load_resumes_without_rereading_committed_files(
    spark, landing, warehouse, records, monkeypatch
):
    file_names = ["a.csv", "b.csv", "c.csv"]
    for name in file_names:
        write_lines(landing / name, HEADER, VALID_LINE, VALID_LINE)
    files = list_landed_files(spark, str(landing))
    original_commit = records.commit

    def fail_after_first_commit(*args, **kwargs):
        if records.exists():
            raise ConnectionError
        original_commit(*args, **kwargs)

    monkeypatch.setattr(records, "commit", fail_after_first_commit)
    with pytest.raises(ConnectionError):
        ingest.load_new_bus_files(files, records, files_per_load=1)

    (landing / "a.csv").unlink()
    reopened_table = warehouse.table("bus_records")
    assert ingest.load_new_bus_files(files, reopened_table) == LoadReport(
        files=2, rows_loaded=4
    )
    assert ingest.load_new_bus_files(files, reopened_table) == LoadReport()
    assert collect_sorted_values(reopened_table.read(), "file_name") == sorted(
        file_names * 2
    )


def test_large_file_is_split_into_chunks_that_load_as_one_file(spark, landing, records):
    lines_df = make_lines_df(spark, "bus 50%.csv", [HEADER, *[VALID_LINE] * 25])
    write_landing_files(lines_df, str(landing), compression="gzip", piece_lines=10)
    assert len(list(landing.rglob("*.gz"))) == 3
    report = ingest.load_bus_files(list_landed_files(spark, str(landing)), records)
    assert report == LoadReport(files=1, rows_loaded=25)
    assert set(collect_sorted_values(records.read(), "file_name")) == {"bus 50%.csv"}


def test_read_archive_lines_reads_only_csv_members(spark, tmp_path):
    archive_dir = tmp_path / "new archives"
    archive_dir.mkdir()
    lines = [HEADER, "café", "", *map(str, range(12_000))]
    with zipfile.ZipFile(
        archive_dir / "april.zip", "w", zipfile.ZIP_DEFLATED
    ) as archive:
        archive.writestr("export/bus_1704.csv", "\r\n".join(lines))
        archive.writestr("notes.txt", "not a table")
    expected = [
        ("bus_1704.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(read_archive_lines(spark, str(archive_dir))) == expected


def test_weather_load_matches_existing_city_columns_by_name(spark, landing, warehouse):
    def load_humidity(*lines):
        write_lines(landing / "humidity.csv", *lines)
        return ingest.load_weather(spark, str(landing), warehouse.table, ["humidity"])[
            "humidity"
        ]

    report = load_humidity(
        "datetime,New York,Boston", "first,1,NA", "short,2", "long,1,2,3", ""
    )
    assert report == LoadReport(files=1, rows_loaded=2, too_many_fields=1)
    load_humidity('datetime,"Washington, D.C.",BOSTON,newyork', "second,5,4,3")
    humidity_df = warehouse.table("humidity").read()
    assert humidity_df.columns == ["datetime", "NewYork", "Boston", "Washington,D.C."]
    assert collect_sorted_rows(humidity_df) == [
        ("first", 1, None, None),
        ("second", 3, 4, 5),
        ("short", 2, None, None),
    ]
    with pytest.raises(ValueError, match="equal after cleaning"):
        load_humidity("datetime,New York,NewYork")


def test_missing_weather_file_fails_before_anything_is_loaded(
    spark, landing, warehouse
):
    write_lines(landing / "humidity.csv", "datetime,Boston", "first,1")
    with pytest.raises(FileNotFoundError, match="temperature"):
        ingest.load_weather(spark, str(landing), warehouse.table)
    assert not warehouse.table("humidity").exists()


def test_weather_load_is_idempotent(spark, landing, warehouse):
    write_lines(landing / "humidity.csv", "datetime,Boston", "first,1")
    for rows_loaded in (1, 0):
        reports = ingest.load_weather(
            spark, str(landing), warehouse.table, ["humidity"]
        )
        assert reports["humidity"].rows_loaded == rows_loaded
    assert warehouse.table("humidity").read().count() == 1


def make_zip_bytes(*contents):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, content in enumerate(contents):
            archive.writestr(f"export/{index}", content)
    return buffer.getvalue()


def test_weather_files_are_deduplicated_by_content_across_paths_and_formats(
    spark, tmp_path, warehouse
):
    def load_humidity(dir_name, file_name, content):
        (tmp_path / dir_name).mkdir(exist_ok=True)
        (tmp_path / dir_name / file_name).write_bytes(content)
        reports = ingest.load_weather(
            spark, str(tmp_path / dir_name), warehouse.table, ["humidity"]
        )
        return reports["humidity"].rows_loaded, len(reports["humidity"].refused)

    csv_bytes = b"datetime,Boston\nfirst,1\nfirst,1\n"
    assert load_humidity("a", "humidity.csv.zip", make_zip_bytes(csv_bytes)) == (2, 0)
    assert load_humidity("b", "humidity.csv", csv_bytes) == (0, 0)
    assert load_humidity("b", "humidity.csv", csv_bytes.replace(b"1", b"2")) == (2, 0)
    assert load_humidity("c", "humidity.csv.zip", b"Not found") == (0, 1)


def test_corrupt_and_unsupported_files_are_fully_rejected_and_stay_pending(
    spark, landing, records
):
    csv_text = f"\ufeff{HEADER}\r\n" + "\r\n".join([VALID_LINE] * 9000)
    invalid_files = {
        "checksum.csv.zip": make_zip_bytes(csv_text).replace(b"MARKET", b"MARKED", 1),
        "cut.csv.zip": make_zip_bytes(csv_text)[:-30],
        "empty.csv.zip": make_zip_bytes(),
        "headless.csv.zip": make_zip_bytes(csv_text)[50:],
        "nothing.csv.zip": b"",
        "sheet.xlsx": csv_text.encode(),
        "two.csv.zip": make_zip_bytes(csv_text, csv_text),
    }
    write_lines(landing / "plain.csv", HEADER, VALID_LINE)
    for name, content in {
        **invalid_files,
        "sound [1] 5%.csv.zip": make_zip_bytes(csv_text),
    }.items():
        (landing / name).write_bytes(content)
    files = list_landed_files(spark, str(landing))

    with pytest.raises(ValueError, match="refused"):
        ingest.load_bus_files(files, records, strict=True)
    assert not records.exists()
    report = ingest.load_new_bus_files(files, records)
    assert (report.files, report.rows_loaded, report.unreadable_clocks) == (2, 9001, 0)
    assert [name for name, reason in report.refused if reason] == list(invalid_files)
    assert [file.name for file in ingest.get_pending_files(files, records)] == list(
        invalid_files
    )
    assert set(collect_sorted_values(records.read(), "file_name")) == {
        "plain.csv",
        "sound [1] 5%.csv.zip",
    }


def test_archive_ingestion_matches_loading_extracted_files(
    spark, small_dir, tmp_path, records
):
    (tmp_path / "plain").mkdir()
    for row in pq.read_table(f"{small_dir}/bus_archives.parquet").to_pylist():
        if zipfile.is_zipfile(content := io.BytesIO(row["content"])):
            archive = zipfile.ZipFile(content)
            if len(members := archive.namelist()) == 1 and archive.testzip() is None:
                (tmp_path / "plain" / row["file_name"][:-4]).write_bytes(
                    archive.read(members[0])
                )
    assert ingest.load_bus_files(
        list_landed_files(spark, str(tmp_path / "plain")), records
    ).rows_loaded
    expected_df = records.read().selectExpr(
        "file_name || '.zip' AS file_name", *BUS_FIELDS
    )
    assert collect_sorted_rows(
        ingest_bus_archives(spark, small_dir)
    ) == collect_sorted_rows(expected_df)
