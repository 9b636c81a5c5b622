"""Jobs that model metro demand, rider behaviour and travel times."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wayfare.models import BACKTEST_CUTOFF
from wayfare.models.demand import backtest_station_entries
from wayfare.models.destinations import backtest_destinations
from wayfare.models.hop_times import fit_hop_times
from wayfare.models.segmentation import segment_by_shares
from wayfare.operators.metro.riders import TRAVEL_SHARES, travel_time_shares
from wayfare.plans.metro.data import MetroData


def forecast_station_entries(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly entries per station for the two days starting at `cutoff`."""
    return backtest_station_entries(MetroData(spark, data_dir).throughput, cutoff)


def predict_trip_destination(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Return the destination predicted at entry and the actual destination for each trip from `cutoff` onwards."""
    metro = MetroData(spark, data_dir)
    return backtest_destinations(metro.routed_trips, metro.route_map.stations, cutoff)


def fit_metro_hop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate actual run and transfer times from observed trip durations."""
    metro = MetroData(spark, data_dir)
    run_times = metro.side_files.run_times().rows
    return fit_hop_times(metro.routed_trips, metro.route_map, run_times)


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into five segments by time of travel."""
    return segment_by_shares(
        travel_time_shares(MetroData(spark, data_dir).trips), TRAVEL_SHARES
    )
