"""Base taxi DataFrames used as job inputs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.taxi.pings import validate_pings
from wayfare.operators.taxi.segments import build_segments
from wayfare.operators.taxi.shifts import extract_rides
from wayfare.sources.tables import load_table


class TaxiData:
    """Lazily built datasets derived from the valid pings in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.pings = validate_pings(load_table(spark, data_dir, "taxi_pings")).rows

    @cached_property
    def segments(self) -> DataFrame:
        return build_segments(self.pings)

    @cached_property
    def rides(self) -> DataFrame:
        return extract_rides(self.pings)
