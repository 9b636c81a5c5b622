"""The four metro data products: trips, station throughput, trip timelines and station load.

Each `publish_*` function writes one product with its quarantined rows, reports and export, and
returns the stored table. The jobs below chain them, reading loaded tables, saved products or raw files.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayfare.incremental.station_load import LoadStore
from wayfare.operators.checked import ValidationResult
from wayfare.operators.metro.counts import (
    LOAD_COUNTS,
    LOAD_KEY,
    count_load,
    count_throughput,
)
from wayfare.operators.metro.misses import lookup_misses
from wayfare.operators.metro.routes import RouteMap, Timetable, board_trips, route_trips
from wayfare.operators.metro.timelines import (
    TimedPaths,
    collect_timelines,
    expand_trips,
    explode_timelines,
    aggregate_boardings,
    build_timed_paths,
)
from wayfare.operators.metro.trips import TRIP_SCHEMA, pair_trips, validate_taps
from wayfare.plans.metro.data import MetroData
from wayfare.session import run_concurrently
from wayfare.sources.csv_exports import LOAD_BY_STATION, THROUGHPUT_BY_STATION
from wayfare.sources.feeds import ingest, parse_taps
from wayfare.sources.keyed_text import (
    is_parquet_table,
    read_timeline_text,
    read_trip_text,
)
from wayfare.sources.lines import read_lines
from wayfare.sources.side_files import SideFiles
from wayfare.sources.sinks import quarantine_rejects, publish, run_with_reports
from wayfare.sources.tables import load_table
from wayfare.storage import resolve_output_folder, read_table

_ROUTE_FILES = ("metro_stations", "metro_paths")
_NETWORK_FILES = (*_ROUTE_FILES, "metro_run_times", "metro_headways")


@dataclass(frozen=True)
class MetroNetwork:
    """Reference data needed to route and time trips."""

    side_files: SideFiles
    route_map: RouteMap
    timetable: Timetable
    run_times: DataFrame

    @classmethod
    def open(cls, side_files: SideFiles) -> "MetroNetwork":
        """Load the network from side files, parsing paths once. Raises `MissingInputError` if a file is missing."""
        timetable = side_files.timetable()
        run_times = side_files.run_times().rows
        return cls(side_files, side_files.route_map().stored(), timetable, run_times)

    def board(
        self, trips: DataFrame, *extra_columns: str
    ) -> tuple[ValidationResult, TimedPaths]:
        """Return the materialized path, entry time and wait of each boarded trip, plus the timed paths used."""
        columns = ["path_id", "in_ts", "wait_minutes", *extra_columns]
        boarded = board_trips(trips, self.route_map, self.timetable, store=columns)
        return boarded, build_timed_paths(
            self.route_map, self.run_times, used_by=boarded.rows
        )

    def reporting(
        self,
        job: Callable[[], DataFrame],
        boarded: ValidationResult,
        timed_paths: TimedPaths,
        out_dir: str,
        name: str,
    ) -> DataFrame:
        """Run a job and report side file parse errors and lookup misses for its trips."""
        get_faults = partial(self.side_files.faults, _NETWORK_FILES)
        get_misses = partial(lookup_misses, boarded, timed_paths)
        return run_with_reports(
            self.side_files.spark,
            job,
            out_dir,
            name,
            side_file_faults=get_faults,
            lookup_misses=get_misses,
        )


def publish_trips(taps: DataFrame, out_dir: str) -> DataFrame:
    """Write trips grouped by card and sorted by time."""
    gate_taps, rejects = validate_taps(taps)
    return publish(
        pair_trips(gate_taps, for_storage=True), rejects, out_dir, "metro_trips"
    )


def publish_throughput(
    trips: DataFrame, side_files: SideFiles, out_dir: str
) -> DataFrame:
    """Write entry and exit counts per station and five-minute bucket, and export them as CSV per station."""

    def job() -> DataFrame:
        endpoint_columns = [
            "entry_id",
            "origin_key",
            "in_ts",
            "exit_id",
            "dest_key",
            "out_ts",
        ]
        routed, rejects = route_trips(
            trips, side_files.route_map(), store=endpoint_columns
        )
        throughput = publish(
            count_throughput(routed), rejects, out_dir, "station_throughput"
        )
        THROUGHPUT_BY_STATION.write(throughput, f"{out_dir}/station_throughput_csv")
        return throughput

    get_faults = partial(side_files.faults, _ROUTE_FILES)
    return run_with_reports(
        side_files.spark,
        job,
        out_dir,
        "station_throughput",
        side_file_faults=get_faults,
    )


def publish_timelines(
    trips: DataFrame, network: MetroNetwork, out_dir: str
) -> DataFrame:
    """Write one timeline per trip, grouped by card."""
    boarded, timed_paths = network.board(trips, "trip_id", "card_id", "direction")

    def job() -> DataFrame:
        return publish(
            collect_timelines(boarded.rows, timed_paths),
            boarded.rejects,
            out_dir,
            "trip_timelines",
        )

    return network.reporting(job, boarded, timed_paths, out_dir, "trip_timelines")


def publish_load(trips: DataFrame, network: MetroNetwork, out_dir: str) -> DataFrame:
    """Write and export station load directly from trips, without building per-trip timelines."""
    boarded, timed_paths = network.board(trips)

    def job() -> DataFrame:
        load = count_load(
            expand_trips(aggregate_boardings(boarded.rows), timed_paths), "riders"
        )
        return _publish_load(load, boarded.rejects, out_dir)

    return network.reporting(job, boarded, timed_paths, out_dir, "station_load")


def publish_load_from_timelines(timelines: DataFrame, out_dir: str) -> DataFrame:
    """Write and export station load computed from saved timelines."""
    presence, rejects = explode_timelines(timelines, pooled=True)
    return _publish_load(count_load(presence, "riders"), rejects, out_dir)


def _publish_load(load: DataFrame, rejects: DataFrame, out_dir: str) -> DataFrame:
    published_load = publish(load, rejects, out_dir, "station_load")
    LOAD_BY_STATION.write(published_load, f"{out_dir}/station_load_csv")
    return published_load


def read_saved_timelines(spark: SparkSession, path: str) -> DataFrame:
    """Read timelines from a Parquet table or from text files with tab-separated card and timeline fields."""
    return (
        read_table(spark, path)
        if is_parquet_table(spark, path)
        else read_timeline_text(spark, path)
    )


def _read_saved_trips(spark: SparkSession, trips_dir: str, out_dir: str) -> DataFrame:
    if is_parquet_table(spark, trips_dir):
        return read_table(spark, trips_dir, TRIP_SCHEMA)
    return quarantine_rejects(read_trip_text(spark, trips_dir), out_dir, "trip_archive")


def _read_or_build_trips(
    spark: SparkSession, data_dir: str, trips_dir: str | None, out_dir: str
) -> DataFrame:
    return (
        _read_saved_trips(spark, trips_dir, out_dir)
        if trips_dir
        else MetroData(spark, data_dir).trips
    )


def _build_trips_from_files(
    spark: SparkSession, raw_dir: str, out_dir: str
) -> DataFrame:
    return publish_trips(
        ingest(parse_taps(read_lines(spark, raw_dir)), out_dir, "tap_lines"), out_dir
    )


def metro_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Pair each card's entry and exit taps into trips.

    Reads the GBK files in `raw_dir` if provided, otherwise the `card_taps` table.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if raw_dir:
        return _build_trips_from_files(spark, raw_dir, out_dir)
    return publish_trips(load_table(spark, data_dir, "card_taps"), out_dir)


def station_throughput(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trips_dir: str | None = None,
) -> DataFrame:
    """Count entries and exits per station and five-minute bucket, and export them as CSV per station.

    Reads trips from `trips_dir` (Parquet or text) if provided, otherwise builds them from `card_taps`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    side_files = SideFiles(spark, data_dir).requiring(_ROUTE_FILES)
    return publish_throughput(
        _read_or_build_trips(spark, data_dir, trips_dir, out_dir), side_files, out_dir
    )


def trip_timelines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trips_dir: str | None = None,
) -> DataFrame:
    """Write a timeline per trip showing where the rider is waiting or riding at five-minute intervals.

    Reads trips from `trips_dir` (Parquet or text) if provided, otherwise builds them from `card_taps`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    network = MetroNetwork.open(SideFiles(spark, data_dir))
    return publish_timelines(
        _read_or_build_trips(spark, data_dir, trips_dir, out_dir), network, out_dir
    )


def station_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timelines_dir: str | None = None,
    trips_dir: str | None = None,
) -> DataFrame:
    """Count passing and waiting riders per station and five-minute bucket.

    Reads saved timelines or saved trips (Parquet or text) if provided, otherwise the `card_taps` table.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if timelines_dir:
        return publish_load_from_timelines(
            read_saved_timelines(spark, timelines_dir), out_dir
        )
    network = MetroNetwork.open(SideFiles(spark, data_dir))
    return publish_load(
        _read_or_build_trips(spark, data_dir, trips_dir, out_dir), network, out_dir
    )


def station_counts_from_trips(
    spark: SparkSession, trips_dir: str, side_dir: str, out_dir: str
) -> DataFrame:
    """Build throughput, timelines and load from saved trips, and return the two CSV exports joined.

    A trip without an exit time counts only towards the load.
    """
    network = MetroNetwork.open(SideFiles(spark, side_dir))
    trips = _read_saved_trips(spark, trips_dir, out_dir)
    run_concurrently(
        spark,
        lambda: publish_throughput(trips, network.side_files, out_dir),
        lambda: publish_load_from_timelines(
            publish_timelines(trips, network, out_dir), out_dir
        ),
    )
    return (
        THROUGHPUT_BY_STATION.read(spark, f"{out_dir}/station_throughput_csv")
        .join(
            LOAD_BY_STATION.read(spark, f"{out_dir}/station_load_csv"),
            list(LOAD_KEY),
            "full",
        )
        .select(*LOAD_KEY, "entries", "exits", *LOAD_COUNTS)
        .fillna(0)
    )


def trip_presence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timelines_dir: str | None = None,
) -> DataFrame:
    """Explode saved timelines into one row per point, building and saving them first if `timelines_dir` is omitted."""
    out_dir = resolve_output_folder(spark, out_dir)
    timelines = (
        read_saved_timelines(spark, timelines_dir)
        if timelines_dir
        else trip_timelines(spark, data_dir, out_dir)
    )
    return quarantine_rejects(explode_timelines(timelines), out_dir, "trip_presence")


def throughput_from_files(
    spark: SparkSession, raw_dir: str, side_dir: str, out_dir: str
) -> DataFrame:
    """Export throughput partitioned by station from raw card, station and path files, and return the exported rows."""
    side_files = SideFiles(spark, side_dir, raw=True).requiring(_ROUTE_FILES)
    publish_throughput(
        _build_trips_from_files(spark, raw_dir, out_dir), side_files, out_dir
    )
    return THROUGHPUT_BY_STATION.read(spark, f"{out_dir}/station_throughput_csv")


def station_load_from_files(
    spark: SparkSession, raw_dir: str, side_dir: str, out_dir: str
) -> DataFrame:
    """Export load partitioned by station from raw card and side files, and return the exported rows.

    Timelines are saved as an intermediate step.
    """
    network = MetroNetwork.open(SideFiles(spark, side_dir, raw=True))
    publish_load_from_timelines(
        publish_timelines(
            _build_trips_from_files(spark, raw_dir, out_dir), network, out_dir
        ),
        out_dir,
    )
    return LOAD_BY_STATION.read(spark, f"{out_dir}/station_load_csv")


def merge_partial_loads(
    spark: SparkSession, partial_dirs: Sequence[str], out_dir: str
) -> DataFrame:
    """Add partial load counts in tab-separated key-value text to the stored table.

    Directories that have already been merged are skipped.
    """
    store = LoadStore(spark, out_dir)
    store.merge({path.rstrip("/"): path for path in partial_dirs})
    return store.table.read()
