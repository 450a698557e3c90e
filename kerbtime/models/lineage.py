"""Models for a data directory, read from storage if it is a built warehouse, otherwise computed."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbtime.models import intermediate, marts, movement, staging
from kerbtime.operators.planning import broadcast_if_small
from kerbtime.session import run_concurrently
from kerbtime.sources.dataset import Dataset


class Lineage:
    """Lazily defined models over the tables in `data_dir`."""

    def __init__(
        self, spark: SparkSession, data_dir: str, city: str = intermediate.DEFAULT_CITY
    ):
        self.sources = Dataset(spark, data_dir)
        self.city = city

    @cached_property
    def staged(self) -> DataFrame:
        """Staged bus records, with the source columns that some reports and audits also need."""
        passthrough_columns = ["vehicle_ref", "distance_from_stop", "load_no"]
        return staging.stage_bus_records(
            self.sources.bus_records(), passthrough_columns
        )

    @cached_property
    def arrivals(self) -> DataFrame:
        """Staged rows with a non-null delay, retaining all columns."""
        return intermediate.arrivals(self.staged)

    @cached_property
    def delays(self) -> DataFrame:
        """The arrival delays model."""
        return self._stored_or(
            "arrival_delays", lambda: intermediate.arrival_delays(self.staged)
        )

    @cached_property
    def stops(self) -> DataFrame:
        """The stop dimension."""
        return self._stored_or(
            "stop_locations", lambda: intermediate.stop_locations(self.staged)
        )

    @cached_property
    def staged_weather(self) -> dict[str, DataFrame]:
        """Staged weather by variable, with each wide table pruned to the city's column."""
        return {
            variable: staging.stage_weather(wide_df, variable, [self.city])
            for variable, wide_df in self.sources.wide_weather().items()
        }

    @cached_property
    def weather(self) -> DataFrame:
        """The city's hourly weather."""
        return self._stored_or(
            "city_weather_hourly",
            lambda: intermediate.city_weather_hourly(self.staged_weather, self.city),
        )

    @cached_property
    def weather_lookup(self) -> DataFrame:
        """The hourly weather, evaluated and marked for broadcast if it is small enough."""
        return broadcast_if_small(self.weather)

    @cached_property
    def weathered_delays(self) -> DataFrame:
        """Delays joined to weather, for consumers that aggregate by stop before the stop join."""
        return marts.join_hourly_weather(self.delays, self.weather_lookup)

    @cached_property
    def facts(self) -> DataFrame:
        """The production delay fact table."""

        def build_facts() -> DataFrame:
            weather, stops = self._with_weather_lookup(self.stops)
            return marts.delay_facts(self.delays, weather, stops)

        return self._stored_or("delay_facts", build_facts)

    @cached_property
    def unplaced_facts(self) -> DataFrame:
        """The rows of `facts`, computed more cheaply when no stop name or location is needed."""

        def build_facts() -> DataFrame:
            lookups = self._with_weather_lookup(
                intermediate.find_duplicate_stop_ids(self.staged)
            )
            return marts.unplaced_facts(self.arrivals, *lookups)

        return self._stored_or("delay_facts", build_facts)

    @cached_property
    def weekday_mart(self) -> DataFrame:
        """Monthly mean delay per route, stop and weekday."""
        return self._stored_or(
            "mart_line_stop_weekday",
            lambda: marts.mart_line_stop_weekday(self.weathered_delays, self.stops),
        )

    @cached_property
    def weather_mart(self) -> DataFrame:
        """Monthly mean delay per route and weather condition."""
        return self._stored_or(
            "mart_line_weather", lambda: marts.mart_line_weather(self.unplaced_facts)
        )

    @cached_property
    def visits(self) -> DataFrame:
        """One row per vehicle visit to a stop."""
        return movement.stop_visits(self.arrivals)

    @cached_property
    def hops(self) -> DataFrame:
        """One row per segment between consecutive stop visits."""
        return movement.hops(self.visits)

    @cached_property
    def trips(self) -> DataFrame:
        """One row per vehicle trip."""
        return movement.vehicle_trips(self.staged)

    def _stored_or(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        table = self.sources.stored(name)
        return table.read() if table.exists() else compute()

    def _with_weather_lookup(self, lookup_df: DataFrame) -> list[DataFrame]:
        jobs = (lambda: self.weather_lookup, lambda: broadcast_if_small(lookup_df))
        return run_concurrently(self.sources.spark, *jobs)
