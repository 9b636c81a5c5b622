"""Jobs that ingest card files and metro side files and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.metro.trips import number_trips
from wayfare.sources.feeds import parse_taps, store_parsed, select_parse_results
from wayfare.sources.keyed_text import read_trip_text
from wayfare.sources.lines import read_lines
from wayfare.sources.side_files import SideFiles
from wayfare.sources.sinks import quarantine_rejects
from wayfare.sources.standard_sections import build_standard_sections
from wayfare.sources.tables import load_table
from wayfare.storage import resolve_output_folder


def ingest_taps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Write raw tap lines to a typed table and return the parse result for each line.

    Reads the GBK files in `raw_dir` if provided, otherwise the `tap_log` table.
    """
    lines = (
        read_lines(spark, raw_dir)
        if raw_dir
        else load_table(spark, data_dir, "tap_log")
    )
    return select_parse_results(
        store_parsed(
            parse_taps(lines), resolve_output_folder(spark, out_dir), "tap_lines"
        )
    )


def reload_trip_archive(
    spark: SparkSession, archive_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load archived trip text files, with or without exit times, into a single DataFrame."""
    return number_trips(
        quarantine_rejects(
            read_trip_text(spark, archive_dir),
            resolve_output_folder(spark, out_dir),
            "trip_archive",
        )
    )


def read_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, raw: bool = False
) -> DataFrame:
    """Read one row per station ID from the table of text lines, or from the GBK file if `raw` is set."""
    return quarantine_rejects(
        SideFiles(spark, data_dir, raw).stations(),
        resolve_output_folder(spark, out_dir),
        "metro_stations",
    )


def read_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, raw: bool = False
) -> DataFrame:
    """Read each station pair's signposted path from the table of text lines, or from the UTF-8 file if `raw` is set."""
    paths = quarantine_rejects(
        SideFiles(spark, data_dir, raw).paths(),
        resolve_output_folder(spark, out_dir),
        "metro_paths",
    )
    return paths.selectExpr(
        "origin_key",
        "dest_key",
        "array_join(station_ids, ',') AS station_ids",
        "size(station_ids) AS nodes",
        "size(filter(station_ids, (id, place) -> left(id, 2) != left(get(station_ids, place + 1), 2))) AS line_changes",
    )


def read_run_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, raw: bool = False
) -> DataFrame:
    """Return run times in minutes between adjacent stations.

    Reads the GBK file if `raw` is set, otherwise the table of text lines.
    """
    return quarantine_rejects(
        SideFiles(spark, data_dir, raw).run_times(),
        resolve_output_folder(spark, out_dir),
        "metro_run_times",
    )


def read_headways(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, raw: bool = False
) -> DataFrame:
    """Return headways in minutes per section and half hour.

    Reads the GBK file if `raw` is set, otherwise the table of text lines.
    """
    return quarantine_rejects(
        SideFiles(spark, data_dir, raw).headways(),
        resolve_output_folder(spark, out_dir),
        "metro_headways",
    )


def write_standard_sections(spark: SparkSession, side_dir: str) -> DataFrame:
    """Write the sections of the standard headway file to `side_dir`, unless a sections table already exists."""
    build_standard_sections(spark).write.parquet(
        f"{side_dir}/metro_sections.parquet", mode="ignore"
    )
    return SideFiles(spark, side_dir).sections()
