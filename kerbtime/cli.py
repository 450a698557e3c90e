"""Load bus and weather files, build the warehouse, and run reports and streams over it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from kerbtime.catalog import QUERIES, STREAMS
from kerbtime.functions.clock import DEFAULT_TOLERANCE_HOURS
from kerbtime.models.cleaning import ClockRules
from kerbtime.models.intermediate import DEFAULT_CITY
from kerbtime.models.lineage import Lineage
from kerbtime.operators.metrics import GRAINS
from kerbtime.plans import ingest, maintenance
from kerbtime.plans.warehouse import BuildOptions, Warehouse
from kerbtime.reports.dashboard import Selection
from kerbtime.schemas import WEATHER_VARIABLES
from kerbtime.session import build_session
from kerbtime.sources.archives import read_archive_lines
from kerbtime.sources.csv_files import stream_bus_files
from kerbtime.sources.dataset import Dataset
from kerbtime.sources.landing import list_landed_files, write_landing_files
from kerbtime.sources.table import Table
from kerbtime.streaming.appends import EnrichedDelays, FileIngest
from kerbtime.streaming.feed import stream_feed

# Options of the run command that go to the query's parameter of the same name.
_QUERY_OPTIONS = ("start", "strict", "grains", "dimensions")


class UsageError(ValueError):
    """The arguments do not fit together."""


def unzip(spark: SparkSession, args: argparse.Namespace) -> None:
    """Lay the CSV files of archives with several entries out in a new landing folder."""
    write_landing_files(read_archive_lines(spark, args.archives), args.landing)


def load_buses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the bus files not loaded yet, or append those of the given months."""
    records = Warehouse(spark, args.warehouse).table("bus_records")
    rules = {
        "clocks": ClockRules(args.tolerance_hours, args.strict),
        "strict": args.strict,
    }
    if args.months:
        reports = ingest.load_bus_months(
            args.landing, args.months, records, args.prefix, **rules
        )
    else:
        files = list_landed_files(spark, args.landing)
        reports = {"new files": ingest.load_new_bus_files(files, records, **rules)}
    _print_results(reports)


def load_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append each variable's wide CSV file to the table of its name."""
    table_for = Warehouse(spark, args.warehouse).table
    _print_results(
        ingest.load_weather(spark, args.landing, table_for, args.variables, args.strict)
    )


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the staging, intermediate and mart models."""
    sources = Dataset(spark, args.sources).build_sources() if args.sources else None
    options = BuildOptions(args.city, args.test_run, args.full_refresh)
    _print_results(Warehouse(spark, args.warehouse).build(sources, options).statuses)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """The recurring run: load the new bus and weather files, then build."""
    warehouse = Warehouse(spark, args.warehouse)
    options = BuildOptions(args.city)
    finished = warehouse.refresh(
        args.buses, args.weather, args.months, args.prefix, options
    )
    _print_results(finished.loads | finished.statuses)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a skipped month and add its delays; the next build carries them into the marts."""
    files = ingest.month_files(spark, args.landing, args.month, args.prefix)
    print(Warehouse(spark, args.warehouse).backfill(files))


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put the current facts and marts where any Parquet reader finds exactly their rows."""
    _print_results(Warehouse(spark, args.warehouse).publish(args.to))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the file layout of a table, and list the folders it no longer uses."""
    table = Table.open(spark, args.table)
    if not table.exists():
        raise UsageError(f"there is no table at {table.path}")
    maintenance.compact(table)
    print(*table.unused_folders(), sep="\n")


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over a warehouse or a folder of source tables."""
    query = QUERIES[args.name]
    parameters = inspect.signature(query).parameters
    selection = Selection(args.month, args.lines, args.directions, args.weekdays)
    options = {
        name: getattr(args, name) for name in _QUERY_OPTIONS if getattr(args, name)
    }
    if selection != Selection():
        options["selection"] = selection
    if unknown := options.keys() - parameters.keys():
        raise UsageError(f"{args.name} takes no {' or '.join(sorted(unknown))}")

    # Counts are taken as rows pass, so they are complete only if the whole result is written.
    if args.output and "counts" in parameters:
        options["counts"] = Observation()
    _write_or_show(query(spark, args.data, **options), args)
    if "counts" in options:
        _print_results(options["counts"].get)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over a warehouse's source tables and models."""
    Warehouse(spark, args.warehouse).create_views()
    _write_or_show(spark.sql(args.statement), args)


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a stored table, or export it as plain Parquet."""
    _write_or_show(Table(spark, args.table).read(), args)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from a landing folder: catch up and stop, or go on with --every."""
    kind, standing = STREAMS[args.name], []
    if kind is EnrichedDelays:
        if not args.warehouse:
            raise UsageError(
                f"{args.name} needs the --warehouse that has weather and stops"
            )
        models = Lineage(spark, args.warehouse)
        standing = [models.weather, models.stops]
    elif kind is FileIngest and args.warehouse:
        standing = [Warehouse(spark, args.warehouse).table("bus_records")]
    job = kind(spark, args.folder, *standing)
    reader = stream_bus_files if kind is FileIngest else stream_feed
    deliveries = reader(spark, args.landing, args.files_per_batch)
    if args.every:
        job.start(deliveries, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(deliveries)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _print_results(results: dict) -> None:
    for name, result in results.items():
        print(f"{name}: {result}")


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbtime", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name every query and say what it returns.")

    def command(action: Callable, *folders: str) -> Callable:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for folder in folders:
            subparser.add_argument(folder, help=f"the {folder} folder")
        return subparser.add_argument

    prefix = {
        "default": ingest.BUS_FILE_PREFIX,
        "help": "start of file names, before the month",
    }
    months = {
        "type": int,
        "nargs": "+",
        "help": "append these months, even if loaded before",
    }
    city = {"default": DEFAULT_CITY, "help": "the weather column to match delays with"}
    output = {"help": "write Parquet to this new folder instead of showing rows"}
    rows = {"type": int, "default": 20, "help": "how many rows to show"}

    command(unzip, "archives", "landing")

    add = command(load_buses, "landing", "warehouse")
    add("--months", **months)
    add("--prefix", **prefix)
    add(
        "--tolerance-hours",
        type=float,
        default=DEFAULT_TOLERANCE_HOURS,
        help="for dating clocks",
    )
    add(
        "--strict",
        action="store_true",
        help="fail on a refused file or unreadable clock",
    )

    add = command(load_weather, "landing", "warehouse")
    add("--variables", nargs="+", default=list(WEATHER_VARIABLES))
    add("--strict", action="store_true", help="fail on a refused file")

    add = command(build, "warehouse")
    add("--sources", help="read the source tables from this folder instead")
    add("--city", **city)
    add(
        "--test-run",
        action="store_true",
        help="100 rows per staging model, stored apart",
    )
    add(
        "--full-refresh",
        action="store_true",
        help="replace the delays instead of extending them",
    )

    add = command(refresh, "buses", "weather", "warehouse")
    add("--months", **months)
    add("--prefix", **prefix)
    add("--city", **city)

    add = command(backfill, "landing", "warehouse")
    add("month", type=int)
    add("--prefix", **prefix)

    add = command(publish, "warehouse")
    add("--to", help="the folder to publish in, instead of the warehouse's own")

    command(compact, "table")

    add = command(run)
    add("name", choices=QUERIES, metavar="name", help="see the list command")
    add("data", help="the data folder")
    add("--output", **output)
    add("--rows", **rows)
    add("--month", type=_month, help="dashboard selection, as YYYY-MM")
    add("--lines", nargs="+", help="dashboard selection")
    add("--directions", type=int, nargs="+", help="dashboard selection")
    add("--weekdays", type=int, nargs="+", help="dashboard selection; Sunday is 1")
    add("--start", help="the stop that riding times are measured from")
    add("--strict", action="store_true", help="fail on unreadable values")
    add("--grains", choices=GRAINS, nargs="+", help="periods to average over")
    add("--dimensions", nargs="+", help="columns of the facts to average by")

    add = command(sql, "warehouse")
    add("statement")
    add("--output", **output)
    add("--rows", **rows)

    add = command(show, "table")
    add("--output", **output)
    add("--rows", **rows)

    add = command(stream)
    add("name", choices=STREAMS)
    add("landing", help="where feed Parquet files land; bus CSV files for ingest_files")
    add("folder", help="where the job keeps its tables and checkpoint")
    add("--every", help="a trigger interval such as '5 minutes'")
    add("--files-per-batch", type=int)
    add(
        "--warehouse",
        help="what ingest_files loads into, or enriched_delays looks up in",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, in the active session if there is one."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command == "list":
        _print_results(
            {name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()}
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerbtime").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except UsageError as error:
        parser.error(str(error))
