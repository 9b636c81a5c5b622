"""Reports on taxi trajectories, supply and demand, road traffic and locations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wayfare.models import BACKTEST_CUTOFF
from wayfare.models.demand import backtest_cell_pickups
from wayfare.models.durations import backtest_ride_times
from wayfare.models.usual_routes import match_usual_routes
from wayfare.operators.taxi import market, places, shifts, traffic
from wayfare.operators.taxi.fleet import ReachLimits, chain_duties
from wayfare.operators.taxi.nearest import find_nearest_vacant
from wayfare.operators.taxi.pings import filter_speed_samples
from wayfare.operators.taxi.rebalancing import plan_rebalancing
from wayfare.operators.taxi.segments import flag_pings
from wayfare.operators.taxi.simplify import simplify_tracks
from wayfare.plans.taxi.data import TaxiData


def taxi_ping_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reporting gaps, long idle periods, pickups and drop-offs in each trajectory."""
    flagged_pings = flag_pings(TaxiData(spark, data_dir).pings).rows
    return flagged_pings.select(
        "seq", "live", "idle", "idle_count", "active", "pickup", "dropoff"
    )


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each trajectory into shifts and compute occupied and vacant time and distance."""
    return shifts.split_shifts(TaxiData(spark, data_dir).pings)


def taxi_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract passenger rides, with pickup, drop-off and the distance driven."""
    return TaxiData(spark, data_dir).rides.drop(*market.CELL_PAIR_KEY)


def taxi_search_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long taxis search for the next passenger, per drop-off cell and hour of day."""
    return shifts.compute_search_times(TaxiData(spark, data_dir).rides)


def taxi_parked_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and for how long vacant taxis are parked."""
    return shifts.find_parked_periods(TaxiData(spark, data_dir).pings)


def taxi_gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implausible GPS jumps per device to detect faulty receivers and shared IDs."""
    return shifts.count_gps_jumps(TaxiData(spark, data_dir).pings)


def taxi_track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify trajectories with a 50-metre tolerance for storage and mapping."""
    return simplify_tracks(TaxiData(spark, data_dir).pings)


def free_taxi_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacant and occupied taxis per cell, counting each taxi once per five-minute snapshot."""
    return market.count_taxis_per_snapshot(TaxiData(spark, data_dir).pings)


def taxi_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells within each hour by pickups per nearby vacant taxi."""
    return market.rank_supply_gaps(TaxiData(spark, data_dir).segments)


def taxi_od_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count and typical duration and distance per origin-destination (OD) cell pair and day type."""
    return market.ride_flows(TaxiData(spark, data_dir).rides)


def approx_cell_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct taxis per cell and day."""
    return market.estimate_cell_taxis(TaxiData(spark, data_dir).pings)


def approx_heavy_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter OD cell pairs that account for at least 0.5% of all rides."""
    return market.estimate_heavy_flows(TaxiData(spark, data_dir).rides)


def nearest_vacant_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other taxi that was vacant just before each pickup, as a dispatch baseline."""
    taxi = TaxiData(spark, data_dir)
    return find_nearest_vacant(taxi.rides, taxi.pings)


def taxi_minimum_fleet(
    spark: SparkSession, data_dir: str, gap_seconds: int = 900, speed_kmh: float = 20
) -> DataFrame:
    """Chain rides into as few vehicle duties as possible to estimate the minimum fleet size with dispatching."""
    return chain_duties(
        TaxiData(spark, data_dir).rides, ReachLimits(gap_seconds, speed_kmh)
    )


def taxi_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan hourly minimum-distance moves of newly vacant taxis from surplus cells to deficit cells."""
    return plan_rebalancing(TaxiData(spark, data_dir).segments)


def cell_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the speed in each cell and hour with the cell's free-flow speed."""
    return traffic.compute_congestion_index(
        filter_speed_samples(TaxiData(spark, data_dir).pings)
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic jams and track them across adjacent cells and over time."""
    return traffic.detect_jams(filter_speed_samples(TaxiData(spark, data_dir).pings))


def pickup_hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent fine-grid cells with high pickup counts into zones of arbitrary shape."""
    return places.find_hotspot_zones(TaxiData(spark, data_dir).rides)


def taxi_cell_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cells by their centrality in the ride graph."""
    return places.rank_cells(TaxiData(spark, data_dir).rides)


def travel_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cells into regions so that most rides start and end in the same region."""
    return places.assign_regions(TaxiData(spark, data_dir).rides)


def taxi_route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify common routes for each cell pair and flag rides that match none of them."""
    return match_usual_routes(TaxiData(spark, data_dir).pings)


def forecast_cell_pickups(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Return hour-ahead pickup forecasts and actuals per cell for the two days starting at `cutoff`."""
    return backtest_cell_pickups(TaxiData(spark, data_dir).segments, cutoff)


def predict_taxi_ride_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Return the duration predicted at pickup and the actual duration for each ride from `cutoff` onwards."""
    return backtest_ride_times(TaxiData(spark, data_dir).rides, cutoff)
