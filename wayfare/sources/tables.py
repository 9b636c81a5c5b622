"""Schemas and loader for input tables, each stored in the data directory as `<name>.parquet` (file or directory)."""

from pyspark.sql import DataFrame, SparkSession

from wayfare.storage import read_table, require_path

_LOG_LINES_SCHEMA = "seq bigint, file_name string, raw_line string"
_SIDE_FILE_LINES_SCHEMA = "row_no bigint, raw_line string"

SCHEMAS = {
    # Loaded feeds. `seq` is a unique sequence number in arrival order and breaks timestamp ties.
    "card_taps": "seq bigint, card_id string, ts timestamp_ntz, station string, travel_mode string, fare decimal(10,2)",
    "bus_events": (
        "seq bigint, vehicle_id string, line_id string, stop_name string, "
        "event_word string, direction_word string, ts timestamp_ntz"
    ),
    "taxi_pings": (
        "seq bigint, taxi_id string, ts timestamp_ntz, free_flag int, "
        "lon double, lat double, speed double, heading string"
    ),
    # Unparsed lines from files that arrived after the load; card files are still GBK bytes.
    "tap_log": "seq bigint, file_name string, raw_line binary",
    "bus_log": _LOG_LINES_SCHEMA,
    "ping_log": _LOG_LINES_SCHEMA,
    # Side files with network reference data, one row per input line.
    "metro_stations": _SIDE_FILE_LINES_SCHEMA,
    "metro_paths": _SIDE_FILE_LINES_SCHEMA,
    "metro_run_times": _SIDE_FILE_LINES_SCHEMA,
    "metro_headways": _SIDE_FILE_LINES_SCHEMA,
    "bus_routes": _SIDE_FILE_LINES_SCHEMA,
    "metro_sections": "row_no bigint, metro_line int, direction int, id_from int, id_to int, section_code int",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, raising `MissingInputError` if it does not exist."""
    return read_table(
        spark,
        require_path(spark, f"{data_dir}/{name}.parquet", f"table {name}"),
        SCHEMAS[name],
    )
