"""Base metro DataFrames used as job inputs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.metro.counts import count_load, count_throughput
from wayfare.operators.metro.routes import RouteMap, board_trips, route_trips
from wayfare.operators.metro.timelines import (
    TimedPaths,
    expand_trips,
    aggregate_boardings,
    build_timed_paths,
)
from wayfare.operators.metro.trips import pair_trips, validate_taps
from wayfare.sources.side_files import SideFiles
from wayfare.sources.tables import load_table
from wayfare.storage import materialize


class MetroData:
    """Lazily built datasets derived from the taps and side files in a data directory.

    Side files are opened before taps are paired, so a job fails fast if one is missing. Set
    `reuse_trips` to materialize the trips once when a job computes several results from them.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, reuse_trips: bool = False
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.reuse_trips = reuse_trips
        self.side_files = SideFiles(spark, data_dir)

    @cached_property
    def route_map(self) -> RouteMap:
        return self.side_files.route_map()

    @cached_property
    def timed_paths(self) -> TimedPaths:
        return build_timed_paths(self.route_map, self.side_files.run_times().rows)

    @cached_property
    def taps(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "card_taps")

    @cached_property
    def gate_taps(self) -> DataFrame:
        return validate_taps(self.taps).rows

    @cached_property
    def trips(self) -> DataFrame:
        trips = pair_trips(self.gate_taps)
        return materialize(trips) if self.reuse_trips else trips

    @cached_property
    def routed_trips(self) -> DataFrame:
        return route_trips(route_map=self.route_map, trips=self.trips).rows

    @cached_property
    def boardings(self) -> DataFrame:
        return board_trips(
            route_map=self.route_map,
            timetable=self.side_files.timetable(),
            trips=self.trips,
        ).rows

    @cached_property
    def throughput(self) -> DataFrame:
        return count_throughput(self.routed_trips)

    @cached_property
    def load(self) -> DataFrame:
        return self._load_along(self.timed_paths)

    @cached_property
    def platform_load(self) -> DataFrame:
        """Station load at each trip's origin, the only station where riders wait."""
        return self._load_along(self.timed_paths.where("pos = 0"))

    def _load_along(self, timed_paths: TimedPaths) -> DataFrame:
        return count_load(
            expand_trips(aggregate_boardings(self.boardings), timed_paths), "riders"
        )
