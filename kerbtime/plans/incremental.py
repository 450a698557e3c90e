"""Five strategies for incrementally updating a delays table as loads arrive.

append_new_delays          cheapest; misses late rows and duplicates those at the high-water mark
overwrite_affected_months  handles late rows and is idempotent; rewrites the affected months
upsert_delays              keeps the latest row for each report and stop
backfill_delays            loads the files of a skipped month exactly once
rebuild_months             recomputes the months of selected records from the records table
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from kerbtime.functions.numbers import sort_key
from kerbtime.functions.times import format_time, month_start, parse_time
from kerbtime.models.intermediate import DELAY_FIELDS, arrival_delays
from kerbtime.models.layouts import RECORD_DATE
from kerbtime.models.staging import stage_bus_records
from kerbtime.operators.merges import merge_by_key, get_partition_values
from kerbtime.plans.ingest import BusFileScan, build_file_markers, get_pending_files
from kerbtime.schemas import to_ddl
from kerbtime.sources.archives import prepare_landed_files
from kerbtime.sources.landing import LandedFile
from kerbtime.sources.layout import TableLayout
from kerbtime.sources.table import Table

APPENDED_DELAYS_SCHEMA = to_ddl({**DELAY_FIELDS, "run_load_no": "bigint"})
MONTHLY_DELAYS_SCHEMA = to_ddl(
    {
        **DELAY_FIELDS,
        "date_month": "date",
        "load_no": "bigint",
        "written_by_load": "bigint",
    }
)
KEYED_DELAYS_SCHEMA = (
    "record_id string, bus_stop_id string, record_date_time timestamp, "
    "delay_seconds bigint, load_no bigint, first_load_no bigint"
)
KEYED_DELAYS_LAYOUT = TableLayout("record_date", RECORD_DATE, ("record_id",))

_REPORT_KEY = ("record_id", "bus_stop_id", "record_date_time")


def get_load_numbers(records: DataFrame) -> list[int]:
    """Return the distinct load numbers in a records table, oldest first."""
    return sorted(get_partition_values(records, "load_no"))


def filter_by_load(records: DataFrame, load_no: int) -> DataFrame:
    """Return the records appended by the given load."""
    return records.filter(col("load_no") == load_no)


def get_records_as_of_load(records: DataFrame, load_no: int) -> DataFrame:
    """Return the records from all loads up to and including `load_no`."""
    return records.filter(col("load_no") <= load_no)


def get_high_water_mark(table: Table) -> str | None:
    """Return a delays table's latest record timestamp as a string. Reads only the latest month."""
    months = [month for month in table.partitions() if month is not None]
    if not months:
        return None
    return (
        table.read([max(months)]).agg(format_time(F.max("record_date_time"))).first()[0]
    )


def append_new_delays(
    table: Table, records: DataFrame, run_load_no: int | None = None
) -> None:
    """Append arrivals at or after the high-water mark, or all arrivals if the table is empty."""
    if table.partitions():
        # Valid timestamps sort lexicographically, and a string filter lets the scan skip old files.
        is_new = col("recorded_at_time") >= lit(get_high_water_mark(table)).cast(
            "string"
        )
        records = records.filter(is_new & parse_time("recorded_at_time").isNotNull())
    delays = arrival_delays(stage_bus_records(records))
    if run_load_no is not None:
        delays = delays.withColumn("run_load_no", lit(run_load_no).cast("bigint"))
    table.append(delays)


def overwrite_affected_months(table: Table, records: DataFrame, load_no: int) -> None:
    """Overwrite each month partition with arrivals in this load, including the null partition.

    Rows keep their `load_no`. Each month is rewritten as its existing rows from other loads plus
    this load's arrivals, so older records are not restaged and a load can be rerun at any time.
    """
    latest_loads = dict(table.marks().get("newest_load", {}))
    current_load = written_by = lit(load_no).cast("bigint")
    for month in table.partitions():
        if (latest := latest_loads.get(str(month), load_no)) > load_no:
            written_by = when(col("date_month").eqNullSafe(month), latest).otherwise(
                written_by
            )

    incoming = arrival_delays(stage_bus_records(records)).withColumns(
        {"date_month": month_start("record_date_time"), "load_no": current_load}
    )
    written = table.write(incoming.withColumn("written_by_load", written_by))
    months = written.partitions()
    if table.folders(months):
        # Existing rows are already clustered by month and route, so no shuffle is needed.
        existing = table.read(months).filter(col("load_no") != load_no)
        existing = table.layout.sort(existing.withColumn("written_by_load", written_by))
        written += table.write_arranged(existing)

    for month in map(str, months):
        latest_loads[month] = max(load_no, latest_loads.get(month, load_no))
    table.commit(written, months, {"newest_load": latest_loads})


def upsert_delays(table: Table, records: DataFrame) -> None:
    """Upsert the arrivals in `records` into a table keyed by record and stop.

    Keeps the row from the latest load, breaking ties by the largest delay. This is independent of
    merge order, so late or replayed loads never overwrite newer rows. A record's ID incorporates
    its timestamp, so each key stays in one daily partition and only the load's days are rewritten.
    """
    arrivals = arrival_delays(
        stage_bus_records(records, keep=["load_no"]), keep=["load_no"]
    )
    incoming = arrivals.select(
        *_REPORT_KEY, "delay_seconds", "load_no", col("load_no").alias("first_load_no")
    )
    merge_by_key(table, incoming, _REPORT_KEY, _deduplicate_reports)


def _deduplicate_reports(rows: DataFrame) -> DataFrame:
    load_then_delay = sort_key(col("load_no"), col("delay_seconds"))
    return rows.groupBy(*_REPORT_KEY).agg(
        max_by("delay_seconds", load_then_delay).alias("delay_seconds"),
        F.max("load_no").alias("load_no"),
        F.min("first_load_no").alias("first_load_no"),
    )


def backfill_delays(table: Table, files: list[LandedFile]) -> None:
    """Append arrivals from bus files regardless of age, skipping files that are already loaded."""
    pending, _ = prepare_landed_files(table.spark, get_pending_files(files, table))
    if pending:
        records = BusFileScan(table.spark, pending).rows
        table.append(
            arrival_delays(stage_bus_records(records)),
            build_file_markers(pending, table),
        )


def rebuild_months(table: Table, records: DataFrame, condition: Column) -> None:
    """Rebuild from all `records` each month in which those matching `condition` have arrivals.

    Arrivals after the high-water mark are left for the next append, because advancing the mark
    would make it skip the records in between. This operation is idempotent.
    """
    arrivals = arrival_delays(stage_bus_records(records.filter(condition)))
    months = get_partition_values(arrivals, month_start("record_date_time"))
    if not months or not table.partitions():
        return
    raw_time = col("recorded_at_time")
    is_valid = parse_time("recorded_at_time").isNotNull()
    # Filter on the raw timestamp string so the scan can skip files from other months.
    within_mark = raw_time <= lit(get_high_water_mark(table)).cast("string")
    month_filters = [
        (
            ~is_valid
            if month is None
            else raw_time.startswith(str(month)[:7]) & within_mark & is_valid
        )
        for month in months
    ]
    rebuilt = arrival_delays(
        stage_bus_records(records.filter(reduce(or_, month_filters)))
    )
    table.replace_partitions(rebuilt, months)
