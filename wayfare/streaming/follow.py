"""Run any live table against a landing folder, processing files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from wayfare.sources.side_files import SideFiles
from wayfare.streaming.bus import LiveBusLinks
from wayfare.streaming.landing import read_line_stream, read_parquet_stream
from wayfare.streaming.metro import (
    LiveGateCounts,
    LiveStationLoad,
    LiveTaps,
    LiveTransfers,
    LiveTrips,
)
from wayfare.streaming.taxi import (
    LiveCellSpeeds,
    LiveCellStats,
    LiveTaxiPositions,
    LiveTaxiSessions,
)

# Maps each table name to its class, its Parquet source feed (None for raw card files), and
# whether it needs the side files.
LIVE_TABLES = {
    "taps": (LiveTaps, None, False),
    "trips": (LiveTrips, "card_taps", False),
    "gate_counts": (LiveGateCounts, "card_taps", True),
    "station_load": (LiveStationLoad, "card_taps", True),
    "transfers": (LiveTransfers, "card_taps", False),
    "bus_links": (LiveBusLinks, "bus_events", True),
    "cell_stats": (LiveCellStats, "taxi_pings", False),
    "taxi_positions": (LiveTaxiPositions, "taxi_pings", False),
    "cell_speeds": (LiveCellSpeeds, "taxi_pings", False),
    "taxi_sessions": (LiveTaxiSessions, "taxi_pings", False),
}


def run_live_table(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    out_dir: str,
    side_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream a landing folder into a live table.

    If `every` is set, run indefinitely at that trigger interval; otherwise process the available files and stop.
    """
    if table not in LIVE_TABLES:
        raise ValueError(
            f"Unknown live table {table}; choose from {sorted(LIVE_TABLES)}"
        )
    table_cls, feed, needs_side_files = LIVE_TABLES[table]
    if needs_side_files and not side_dir:
        raise ValueError(f"The live table {table} needs the folder of the side files")
    live_table = (
        table_cls(spark, out_dir, SideFiles(spark, side_dir))
        if needs_side_files
        else table_cls(spark, out_dir)
    )
    stream_df = (
        read_parquet_stream(spark, landing_dir, feed)
        if feed
        else read_line_stream(spark, landing_dir)
    )
    live_table.start(stream_df, every).awaitTermination()
    return live_table.table.read()
