"""GPS file ingestion and the three taxi data products: trajectories, segments and cell statistics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.clock import time_bucket
from wayfare.functions.columns import aliased_exprs
from wayfare.functions.text import does_not_match
from wayfare.incremental.cell_stats import CellStatsStore
from wayfare.incremental.late_rows import LateFeed
from wayfare.operators.checked import check
from wayfare.operators.taxi.pings import (
    CELL_KEY,
    number_track_points,
    validate_ping_keys,
    validate_pings,
)
from wayfare.operators.taxi.segments import (
    DIRECTION_COUNTS,
    SEGMENT_SCHEMA,
    CELL_BUCKET_KEY,
    cell_stats,
    validate_and_segment,
)
from wayfare.plans.taxi.data import TaxiData
from wayfare.sources.csv_exports import STATS_BY_CELL
from wayfare.sources.feeds import (
    ingest,
    parse_pings,
    store_parsed,
    select_parse_results,
)
from wayfare.sources.keyed_text import (
    SEGMENTS,
    is_parquet_table,
    parse_segment_text,
    read_text,
    write_keyed_text,
)
from wayfare.sources.lines import read_lines
from wayfare.sources.sinks import quarantine_rejects, publish
from wayfare.sources.tables import load_table
from wayfare.storage import resolve_output_folder, read_table


def ingest_pings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Write raw GPS lines to a typed table and return the parse result for each line.

    Reads the UTF-8 files in `raw_dir` if provided, otherwise the `ping_log` table.
    """
    lines = (
        read_lines(spark, raw_dir)
        if raw_dir
        else load_table(spark, data_dir, "ping_log")
    )
    return select_parse_results(
        store_parsed(
            parse_pings(lines), resolve_output_folder(spark, out_dir), "ping_lines"
        )
    )


def _ingest_pings(lines: DataFrame, out_dir: str) -> DataFrame:
    return ingest(parse_pings(lines), out_dir, "ping_lines")


def _pings(
    spark: SparkSession, data_dir: str, raw_dir: str | None, out_dir: str
) -> DataFrame:
    return (
        _ingest_pings(read_lines(spark, raw_dir), out_dir)
        if raw_dir
        else load_table(spark, data_dir, "taxi_pings")
    )


def publish_trajectories(pings: DataFrame, out_dir: str) -> DataFrame:
    """Write trajectories grouped by taxi and sorted by time."""
    valid_pings, rejects = validate_ping_keys(pings)
    return publish(
        number_track_points(valid_pings), rejects, out_dir, "taxi_trajectories"
    )


def publish_segments(pings: DataFrame, out_dir: str) -> DataFrame:
    """Write segments grouped by taxi and sorted by time."""
    return publish(
        *validate_and_segment(pings, for_storage=True), out_dir, "taxi_segments"
    )


def publish_cell_stats(
    segments: DataFrame, out_dir: str, rejects: DataFrame | None = None
) -> DataFrame:
    """Write statistics per cell and five-minute bucket, and export them as CSV per cell."""
    stats = publish(cell_stats(segments), rejects, out_dir, "taxi_cell_stats")
    STATS_BY_CELL.write(stats, f"{out_dir}/taxi_cell_stats_csv")
    return stats


def taxi_ping_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each valid ping to a grid cell and five-minute bucket, and quarantine invalid pings."""
    validation_result = validate_pings(load_table(spark, data_dir, "taxi_pings"))
    return quarantine_rejects(
        validation_result, resolve_output_folder(spark, out_dir), "taxi_ping_cells"
    ).selectExpr(
        "seq",
        "taxi_id",
        "ts",
        "free_flag",
        "speed",
        *CELL_KEY,
        *aliased_exprs(bucket_ts=time_bucket("ts")),
    )


def taxi_trajectories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Build trajectories by sorting each taxi's pings by time.

    Reads the GPS files in `raw_dir` if provided, otherwise the `taxi_pings` table.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    return publish_trajectories(_pings(spark, data_dir, raw_dir, out_dir), out_dir)


def taxi_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    as_text: bool = False,
) -> DataFrame:
    """Split trajectories into segments wherever the five-minute bucket, grid cell or occupancy changes.

    Reads the GPS files in `raw_dir` if provided, otherwise the `taxi_pings` table. If `as_text` is set,
    also archives segments in `taxi_segments_text`, quarantining those whose taxi ID the format cannot represent.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    segments = publish_segments(_pings(spark, data_dir, raw_dir, out_dir), out_dir)
    if as_text:
        validation_result = check(
            segments, unwritable_id=does_not_match("taxi_id", r"[^,\x00-\x1f\x7f]*")
        )
        write_keyed_text(
            quarantine_rejects(validation_result, out_dir, "taxi_segments_text"),
            f"{out_dir}/taxi_segments_text",
            SEGMENTS,
        )
    return segments


def cell_stats_from_segments(
    spark: SparkSession, segments_dirs: Sequence[str], out_dir: str
) -> DataFrame:
    """Aggregate saved segments per cell and five-minute bucket. Each directory may contain either Parquet or text."""
    parquet_dirs = [path for path in segments_dirs if is_parquet_table(spark, path)]
    segment_dfs = [
        read_table(spark, path, SEGMENT_SCHEMA).drop("segment_id")
        for path in parquet_dirs
    ]
    rejects = None
    if text_dirs := [path for path in segments_dirs if path not in parquet_dirs]:
        parsed_segments, rejects = parse_segment_text(read_text(spark, *text_dirs))
        segment_dfs.append(parsed_segments)
    return publish_cell_stats(
        reduce(DataFrame.unionByName, segment_dfs), out_dir, rejects
    )


def taxi_cell_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segments_dir: str | None = None,
) -> DataFrame:
    """Aggregate supply, demand, speed and flow per cell and five-minute bucket.

    Reads segments from `segments_dir` if provided, otherwise builds them from `taxi_pings`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if segments_dir:
        return cell_stats_from_segments(spark, [segments_dir], out_dir)
    segments, rejects = validate_and_segment(load_table(spark, data_dir, "taxi_pings"))
    return publish_cell_stats(segments, out_dir, rejects)


def cell_stats_from_files(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Export statistics partitioned by cell from raw GPS files, and return the exported rows.

    Segments are saved as text as an intermediate step.
    """
    segments = quarantine_rejects(
        validate_and_segment(_ingest_pings(read_lines(spark, raw_dir), out_dir)),
        out_dir,
        "taxi_segments",
    )
    write_keyed_text(segments, f"{out_dir}/taxi_segments_text", SEGMENTS, ordered=False)
    cell_stats_from_segments(spark, [f"{out_dir}/taxi_segments_text"], out_dir)
    return STATS_BY_CELL.read(spark, f"{out_dir}/taxi_cell_stats_csv")


def cell_stats_late_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Backfill the stored cell statistics with late-arriving pings so they match a full recomputation.

    Reads late pings from the files in `raw_dir` if provided, otherwise from the `ping_log` table.
    Returns the stored table with each row's segment count before any late pings were applied.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    lines = (
        read_lines(spark, raw_dir)
        if raw_dir
        else load_table(spark, data_dir, "ping_log")
    )
    feed = LateFeed(
        TaxiData(spark, data_dir).pings, f"{out_dir}/late_pings", ["taxi_id"]
    )
    store = CellStatsStore(spark, out_dir)
    store.backfill(feed, validate_pings(_ingest_pings(lines, out_dir)).rows)
    baseline_counts = store.stats.read(before=1).selectExpr(
        *CELL_BUCKET_KEY, *aliased_exprs(segments_before=" + ".join(DIRECTION_COUNTS))
    )
    return (
        store.stats.read()
        .join(baseline_counts, list(CELL_BUCKET_KEY), "left")
        .fillna({"segments_before": 0})
    )
