"""Access to source tables in a warehouse or a folder of plain `<name>.parquet` datasets."""

from pyspark.sql import DataFrame, SparkSession

from kerbtime.schemas import (
    ARCHIVES_SCHEMA,
    FEED_SCHEMA,
    FILE_LINES_SCHEMA,
    RECORDS_SCHEMA,
    WEATHER_VARIABLES,
)
from kerbtime.session import configure_session, map_concurrently
from kerbtime.sources.table import Table


class Dataset:
    """Readers for the source tables in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        configure_session(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def stored(self, name: str) -> Table:
        """Return a handle to a table written by a load or build. The table may not exist yet."""
        return Table(self.spark, f"{self.folder}/{name}")

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a stored table, falling back to plain Parquet with the given or inferred schema."""
        stored_table = self.stored(name)
        if stored_table.exists():
            return stored_table.read()
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def bus_records(self) -> DataFrame:
        """Read the loaded position reports, each with the `load_no` that appended it."""
        return self.table("bus_records", RECORDS_SCHEMA)

    def bus_feed(self) -> DataFrame:
        """Read the recorded live feed messages, parsed into fields but not cleaned."""
        return self.table("bus_feed", FEED_SCHEMA)

    def bus_csv_lines(self) -> DataFrame:
        """Read the raw lines of the bus files pending ingestion."""
        return self.table("bus_csv_lines", FILE_LINES_SCHEMA)

    def bus_archives(self) -> DataFrame:
        """Read the zipped bus files pending ingestion, with their binary content."""
        return self.table("bus_archives", ARCHIVES_SCHEMA)

    def weather_csv_lines(self) -> DataFrame:
        """Read the raw lines of the weather files pending ingestion."""
        return self.table("weather_csv_lines", FILE_LINES_SCHEMA)

    def wide_weather(self) -> dict[str, DataFrame]:
        """Return the wide weather tables, keyed by variable."""
        tables = map_concurrently(self.spark, self.table, WEATHER_VARIABLES)
        return dict(zip(WEATHER_VARIABLES, tables))

    def build_sources(self) -> dict[str, DataFrame]:
        """Return the four source tables of the warehouse models, keyed by name."""
        return {"bus_records": self.bus_records(), **self.wide_weather()}
