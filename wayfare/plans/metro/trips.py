"""Jobs that expose each stage from taps to timed trips and upsert late data into stored trips."""

from pyspark.sql import DataFrame, SparkSession

from wayfare.incremental.trips import TripStore
from wayfare.operators.metro.misses import lookup_misses
from wayfare.operators.metro.routes import WAIT_COLUMNS, route_status
from wayfare.operators.metro.timelines import explode_station_passes
from wayfare.operators.metro.trips import audit_pairing, validate_taps
from wayfare.plans.metro.data import MetroData
from wayfare.plans.metro.products import MetroNetwork
from wayfare.session import run_concurrently
from wayfare.sources.feeds import ingest, parse_taps
from wayfare.sources.lines import read_lines
from wayfare.sources.tables import load_table
from wayfare.storage import resolve_output_folder


def tap_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's metro taps by pairing outcome: paired, refunded, incomplete or unmatched."""
    return audit_pairing(MetroData(spark, data_dir).taps)


def trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each trip's entry and exit station IDs, or report the failure reason."""
    metro = MetroData(spark, data_dir)
    return route_status(metro.trips, metro.route_map)


def trip_boarding_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's initial direction, timetable section, headway and expected wait."""
    return MetroData(spark, data_dir).boardings.select("trip_id", *WAIT_COLUMNS)


def trip_station_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when and in which direction each trip passes every station on its path."""
    metro = MetroData(spark, data_dir)
    return explode_station_passes(metro.boardings, metro.timed_paths).select(
        "trip_id",
        "pos",
        "station_id",
        "station_key",
        "direction",
        "step_minutes",
        "pass_ts",
    )


def metro_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations, paths, sections, headways and run times required by trips but missing from the side files."""
    metro = MetroData(spark, data_dir)
    return lookup_misses(*MetroNetwork.open(metro.side_files).board(metro.trips))


def trips_late_tap_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Merge late-arriving taps into the stored trips and return the net change since the initial load.

    Reads late taps from the GBK files in `raw_dir` if provided, otherwise from the `tap_log` table.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    lines = (
        read_lines(spark, raw_dir)
        if raw_dir
        else load_table(spark, data_dir, "tap_log")
    )
    store = TripStore(MetroData(spark, data_dir).gate_taps, out_dir)
    late_taps, _ = run_concurrently(
        spark, lambda: ingest(parse_taps(lines), out_dir, "tap_lines"), store.load
    )
    store.merge(validate_taps(late_taps).rows)
    return store.net_change()
