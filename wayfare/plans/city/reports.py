"""Reports that span multiple transport modes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.activity import hourly_activity
from wayfare.operators.bus.events import BUS_KEY
from wayfare.operators.quality import profile_feed
from wayfare.plans.bus.data import BusData
from wayfare.plans.metro.data import MetroData
from wayfare.plans.taxi.data import TaxiData
from wayfare.sources.side_files import SideFiles
from wayfare.sources.tables import load_table

# Key columns that identify the source card or vehicle in each feed.
FEED_SOURCES = {
    "card_taps": ("card_id",),
    "bus_events": BUS_KEY,
    "taxi_pings": ("taxi_id",),
}


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three loaded feeds for missing values, duplicates, late-arriving rows and key skew."""
    profiles = [
        profile_feed(load_table(spark, data_dir, feed), key_columns).selectExpr(
            f"'{feed}' AS feed", "*"
        )
        for feed, key_columns in FEED_SOURCES.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def city_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine metro, bus and taxi activity into one hourly report."""
    metro = MetroData(spark, data_dir)
    bus = BusData(spark, data_dir)
    taxi = TaxiData(spark, data_dir)
    return hourly_activity(metro.throughput, bus.links, taxi.segments)


def side_file_faults(
    spark: SparkSession, data_dir: str, raw: bool = False
) -> DataFrame:
    """List all unparseable lines and cells in the side file tables, or in the raw files if `raw` is set."""
    return SideFiles(spark, data_dir, raw).faults()
