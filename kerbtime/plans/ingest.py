"""Ingest bus and weather CSV files into the source tables.

Each load scans, cleans and writes in a single pass without a shuffle, collecting its metrics in the
same pass. Zip archives are extracted first. Corrupt archives and files of unknown format are
rejected entirely and not marked as processed; a `strict` load fails on them before writing any data.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, to_json, xxhash64

from kerbtime.models.cleaning import ClockRules, clean_bus_rows, clean_weather_rows
from kerbtime.schemas import BUS_FIELDS, WEATHER_VARIABLES, to_ddl
from kerbtime.session import configure_session, map_concurrently
from kerbtime.sources.archives import ARCHIVE_SUFFIX, RejectedFile, prepare_landed_files
from kerbtime.sources.csv_files import read_bus_files, read_weather_file
from kerbtime.sources.landing import LandedFile, list_landed_files
from kerbtime.sources.table import CommitMetadata, Table

logger = logging.getLogger(__name__)

# Bus file names start with this prefix, followed by the two-digit month.
BUS_FILE_PREFIX = "bus_17"
FILES_PER_LOAD = 1000

# Each row records its source file and the number of the load that appended it.
LOADED_SCHEMA = to_ddl({"file_name": "string", **BUS_FIELDS, "load_no": "bigint"})


@dataclass(frozen=True)
class LoadReport:
    """Load metrics: files read, rows loaded and dropped, parse failures and rejected files."""

    files: int = 0
    rows_loaded: int = 0
    too_many_fields: int = 0
    without_times: int = 0
    unreadable_recorded_times: int = 0
    unreadable_clocks: int = 0
    refused: tuple[RejectedFile, ...] = ()

    def __add__(self, other: "LoadReport") -> "LoadReport":
        return LoadReport(
            *(left + right for left, right in zip(astuple(self), astuple(other)))
        )


def drop_overlong_records(df: DataFrame, observation: Observation | str) -> DataFrame:
    """Drop records flagged `too_many_fields`, observing the dropped and `well_formed` counts."""
    is_overlong = col("too_many_fields")
    metrics = count_if(is_overlong).alias("too_many_fields"), count_if(
        ~is_overlong
    ).alias("well_formed")
    return (
        df.observe(observation, *metrics).filter(~is_overlong).drop("too_many_fields")
    )


class BusFileScan:
    """A scan of bus files that exposes the cleaned `rows`, with `file_name`, and their metrics."""

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[LandedFile],
        clocks: ClockRules = ClockRules(),
    ):
        configure_session(spark)
        self.files = files
        self._parsing = Observation()
        self._cleaning = Observation()
        records_df = drop_overlong_records(read_bus_files(spark, files), self._parsing)
        self.rows = clean_bus_rows(records_df, clocks, self._cleaning)

    def report(self) -> LoadReport:
        """Return the scan metrics. Only available after `rows` has been written."""
        metrics = dict(
            self._cleaning.get, too_many_fields=self._parsing.get["too_many_fields"]
        )
        return LoadReport(
            files=len(self.files), rows_loaded=metrics.pop("kept"), **metrics
        )


def load_bus_files(
    files: Sequence[LandedFile],
    table: Table,
    clocks: ClockRules = ClockRules(),
    strict: bool = False,
) -> LoadReport:
    """Append records from bus files as a single load, without deduplication.

    The load is atomic: if it fails, e.g. on an invalid scheduled time with strict `clocks`, no rows
    are added.
    """
    return _load_groups({"bus files": files}, table, clocks, strict)[0]


def month_files(
    spark: SparkSession, landing_dir: str, month: int, prefix: str = BUS_FILE_PREFIX
) -> list[LandedFile]:
    """List the bus files for the given month."""
    return list_landed_files(spark, landing_dir, f"{prefix}{month:02d}")


def load_bus_months(
    landing_dir: str,
    months: Iterable[int],
    table: Table,
    prefix: str = BUS_FILE_PREFIX,
    clocks: ClockRules = ClockRules(),
    strict: bool = False,
) -> dict[int, LoadReport]:
    """Append the files for the given months as a single load and return a report per month."""
    months = list(dict.fromkeys(months))
    files_by_month = {
        f"month {month}": month_files(table.spark, landing_dir, month, prefix)
        for month in months
    }
    return dict(zip(months, _load_groups(files_by_month, table, clocks, strict)))


def load_new_bus_files(
    files: Sequence[LandedFile],
    table: Table,
    files_per_load: int = FILES_PER_LOAD,
    clocks: ClockRules = ClockRules(),
    strict: bool = False,
) -> LoadReport:
    """Load each file exactly once, even across job restarts.

    Each batch of files is marked as processed in the same commit that appends its rows, so an
    interruption loses at most the work on the current batch.
    """
    pending_files = get_pending_files(files, table)
    report = LoadReport()
    for start in range(0, len(pending_files), files_per_load):
        report += load_bus_files(
            pending_files[start : start + files_per_load], table, clocks, strict
        )
    return report


def build_file_markers(files: Iterable[LandedFile], table: Table) -> CommitMetadata:
    """Build commit metadata that adds `files` to the table's processed files."""
    file_names = (file.name.removesuffix(ARCHIVE_SUFFIX) for file in files)
    return {"files": sorted({*table.marks().get("files", []), *file_names})}


def get_processed_files(table: Table) -> set[str]:
    """Return the names of files ingested by batch or streaming loads, without archive suffixes."""
    metadata = table.marks()
    return set(metadata.get("files", [])).union(
        *metadata.get("streamed_files", {}).values()
    )


def get_pending_files(files: Iterable[LandedFile], table: Table) -> list[LandedFile]:
    """Return the files that have not yet been committed to the table."""
    processed_files = get_processed_files(table)
    return [
        file
        for file in files
        if file.name.removesuffix(ARCHIVE_SUFFIX) not in processed_files
    ]


def assign_next_load_no(
    df: DataFrame, table: Table
) -> tuple[DataFrame, CommitMetadata]:
    """Return `df` with the table's next `load_no`, along with the matching commit metadata."""
    load_no = table.marks().get("load_no", 0) + 1
    return df.withColumn("load_no", lit(load_no).cast("bigint")), {"load_no": load_no}


def _load_groups(
    file_groups: Mapping[str, Sequence[LandedFile]],
    table: Table,
    clocks: ClockRules,
    strict: bool,
) -> list[LoadReport]:
    """Append named groups of files as a single load and return a report per group."""
    prepared_groups = {
        name: prepare_landed_files(table.spark, files, strict)
        for name, files in file_groups.items()
    }
    readable_groups = {
        name: files for name, (files, _) in prepared_groups.items() if files
    }
    scans = {
        name: BusFileScan(table.spark, files, clocks)
        for name, files in readable_groups.items()
    }
    if scans:
        combined_df = reduce(DataFrame.union, (scan.rows for scan in scans.values()))
        file_markers = build_file_markers(
            (file for scan in scans.values() for file in scan.files), table
        )
        load_df, load_marker = assign_next_load_no(combined_df, table)
        table.append(load_df, {**file_markers, **load_marker})
    reports = {
        name: LoadReport(refused=rejected_files)
        for name, (_, rejected_files) in prepared_groups.items()
    }
    for name, scan in scans.items():
        reports[name] += scan.report()
    return [_log_load_report(table, name, report) for name, report in reports.items()]


def load_weather(
    spark: SparkSession,
    landing_dir: str,
    get_table: Callable[[str], Table],
    variables: Iterable[str] = tuple(WEATHER_VARIABLES),
    strict: bool = False,
) -> dict[str, LoadReport]:
    """Append each `<variable>.csv` or `.csv.zip` file to the wide table for that variable.

    City columns are matched to existing ones by name, ignoring case and order. Deliveries reuse
    file names, so files are deduplicated by content hash: a duplicate is skipped regardless of its
    location or compression, while a modified file is appended in full.
    """
    variables = list(dict.fromkeys(variables))
    variable_by_file = {
        f"{v}.csv{suffix}": v for v in variables for suffix in ("", ARCHIVE_SUFFIX)
    }
    landed_files = [
        file
        for file in list_landed_files(spark, landing_dir)
        if file.name in variable_by_file
    ]
    if missing := sorted(
        {*variables} - {variable_by_file[file.name] for file in landed_files}
    ):
        raise FileNotFoundError(f"{landing_dir} has no file for {missing}")
    readable_files, rejected_files = prepare_landed_files(spark, landed_files, strict)

    def load_variable(variable: str) -> LoadReport:
        table = get_table(variable)
        variable_rejects = tuple(
            file
            for file in rejected_files
            if variable_by_file[file.file_name] == variable
        )
        files = (
            file for file in readable_files if variable_by_file[file.name] == variable
        )
        reports = (_load_weather_file(file, variable, table) for file in files)
        return _log_load_report(
            table, variable, sum(reports, LoadReport(refused=variable_rejects))
        )

    return dict(zip(variables, map_concurrently(spark, load_variable, variables)))


def _load_weather_file(file: LandedFile, variable: str, table: Table) -> LoadReport:
    raw_df = read_weather_file(table.spark, file)
    observation = Observation()
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38)")
    content_hash = "{}:{}".format(*raw_df.agg(count("*"), F.sum(row_hash)).first())
    loaded_hashes = table.marks().get("deliveries", [])
    if content_hash in loaded_hashes:
        return LoadReport()
    reading_type = WEATHER_VARIABLES.get(variable, "double")
    cleaned_df = clean_weather_rows(
        drop_overlong_records(raw_df, observation), reading_type
    )
    table.append(cleaned_df, {"deliveries": [*loaded_hashes, content_hash]})
    return LoadReport(
        1, observation.get["well_formed"], observation.get["too_many_fields"]
    )


def _log_load_report(table: Table, source_name: str, report: LoadReport) -> LoadReport:
    logger.info("loaded %s into %s: %s", source_name, table.path, report)
    return report
