"""Reports on bus service performance and feed quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wayfare.models import BACKTEST_CUTOFF
from wayfare.models.durations import backtest_link_times
from wayfare.operators.bus import events, links, reach, service
from wayfare.plans.bus.data import BusData


def bus_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all events per bus line, showing why arrivals did or did not produce links."""
    bus = BusData(spark, data_dir)
    return links.audit_events(bus.raw_events, bus.route_stops)


def bus_unknown_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stops that appear in bus events but are missing from the route file."""
    bus = BusData(spark, data_dir)
    return events.find_unknown_stops(bus.valid_events, bus.route_stops)


def bus_link_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and upper-tail travel times per link, day class and hour."""
    return links.profile_links(BusData(spark, data_dir).links)


def bus_delay_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links with abnormally long travel times and report whether other buses were also delayed there."""
    return links.find_delay_incidents(BusData(spark, data_dir).links)


def bus_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bus dwell times at each stop."""
    return service.dwell_times(
        service.build_stop_visits(BusData(spark, data_dir).placed_events)
    )


def bus_headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways, bunching frequency and the resulting wait time at each stop."""
    return service.headway_regularity(
        service.build_stop_visits(BusData(spark, data_dir).placed_events)
    )


def bus_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each bus's runs and flag those that covered the full route."""
    bus = BusData(spark, data_dir)
    return service.build_route_runs(bus.placed_events, bus.route_stops)


def bus_peak_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the required fleet size per line and day as the peak number of buses in service at once."""
    return service.peak_fleet(bus_runs(spark, data_dir))


def bus_missed_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the times at which buses passed unreported stops."""
    bus = BusData(spark, data_dir)
    return service.interpolate_missed_stops(bus.placed_events, bus.route_stops)


def bus_stop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stops reachable from each stop within each hour, allowing any number of transfers."""
    return reach.hourly_reach(BusData(spark, data_dir).links)


def predict_bus_link_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Backtest link travel times from `cutoff` onwards, returning the prediction at departure and the actual time."""
    return backtest_link_times(BusData(spark, data_dir).links, cutoff)
