"""Input tables for the bus jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.bus.events import validate_bus_events, with_stop_no
from wayfare.operators.bus.links import make_links
from wayfare.sources.side_files import SideFiles
from wayfare.sources.tables import load_table


class BusData:
    """Bus events and routes from a data directory, with derived DataFrames built lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.route_stops = SideFiles(spark, data_dir).route_stops().rows
        self.raw_events = load_table(spark, data_dir, "bus_events")

    @cached_property
    def valid_events(self) -> DataFrame:
        return validate_bus_events(self.raw_events).rows

    @cached_property
    def placed_events(self) -> DataFrame:
        return with_stop_no(self.valid_events, self.route_stops)

    @cached_property
    def links(self) -> DataFrame:
        return make_links(self.placed_events)
