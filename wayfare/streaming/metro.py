"""Live tables fed by card taps."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.clock import time_bucket
from wayfare.functions.columns import aliased_exprs, aliased_columns
from wayfare.functions.stations import station_key
from wayfare.incremental.trips import to_upserts
from wayfare.operators.metro.counts import (
    LOAD_COUNTS,
    LOAD_KEY,
    LOAD_SCHEMA,
    count_load,
)
from wayfare.operators.metro.riders import (
    FEEDER_ORDER,
    filter_boardings_and_entries,
    find_new_feeder_transfers,
)
from wayfare.operators.metro.routes import board_trips
from wayfare.operators.metro.timelines import (
    expand_trips,
    aggregate_boardings,
    build_timed_paths,
)
from wayfare.operators.metro.trips import (
    TRIP_SCHEMA,
    compute_trip_changes,
    validate_taps,
)
from wayfare.operators.sizing import broadcast_if_small
from wayfare.session import run_concurrently
from wayfare.sources.feeds import parse_taps, split_by_status
from wayfare.sources.layout import Layout
from wayfare.sources.lines import number_lines
from wayfare.sources.side_files import SideFiles
from wayfare.sources.upsert_table import UpsertTable
from wayfare.storage import column_names, materialize, resolve_output_folder
from wayfare.streaming.history import FeedHistory
from wayfare.streaming.landing import replay
from wayfare.streaming.live_table import LiveTable

_TAP_COLUMNS = ("card_id", "ts", "station", "travel_mode", "fare")


class LiveTaps(LiveTable):
    """Deduplicated taps parsed from incoming card lines, with each tap's earliest `seq` as `first_seq`.

    The stream contains either numbered lines, as in the `tap_log` table, or raw lines from `read_line_stream`.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        schema = "first_seq bigint, card_id string, ts timestamp_ntz, station string, travel_mode string, fare decimal(10,2)"
        self.table = UpsertTable(
            spark, f"{out_dir}/taps", schema, _TAP_COLUMNS, Layout("ts")
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        committed_versions = self.table.versions()
        files_seen = (
            self.table.note(committed_versions[-1])["files_seen"]
            if committed_versions
            else 0
        )
        if "seq" not in batch_df.columns:
            file_names = [
                row.encoded_name
                for row in batch_df.select("encoded_name").distinct().collect()
            ]
            batch_df = number_lines(batch_df, file_names, files_seen)
            files_seen += len(file_names)
        taps_df, rejects_df = split_by_status(materialize(parse_taps(batch_df)))
        self.quarantine(rejects_df, "tap_lines", version)
        incoming_df = materialize(
            taps_df.groupBy(*_TAP_COLUMNS).agg(*aliased_columns(first_seq="min(seq)"))
        )
        existing_df = self.table.read(
            matching=incoming_df.select(*_TAP_COLUMNS)
        ).withColumnRenamed("first_seq", "stored_seq")
        upserts_df = incoming_df.join(existing_df, list(_TAP_COLUMNS), "left").where(
            "stored_seq IS NULL OR first_seq < stored_seq"
        )
        self.table.commit(version, upserts_df, {"files_seen": files_seen})


class LiveTrips(LiveTable):
    """Metro trips. A late-arriving tap completes, updates or deletes the adjacent trips."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.table = UpsertTable(
            spark, f"{out_dir}/trips", TRIP_SCHEMA, ["trip_id"], Layout("out_ts")
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.table.commit(
            version, to_upserts(_compute_trip_changes(self, batch_df, version))
        )


class LiveStationLoad(LiveTable):
    """Station load. Each batch adds the counts of new trips and subtracts those of retracted trips."""

    def __init__(
        self, spark: SparkSession, out_dir: str, side_files: SideFiles
    ) -> None:
        super().__init__(spark, out_dir)
        self.table = UpsertTable(
            spark, f"{out_dir}/station_load", LOAD_SCHEMA, LOAD_KEY, Layout("bucket_ts")
        )
        route_map = side_files.route_map()
        run_times_df = side_files.run_times().rows
        self._timetable = side_files.timetable()
        self._route_map = route_map.stored()
        timed_paths = build_timed_paths(self._route_map, run_times_df)
        self._timed_paths = replace(timed_paths, nodes=materialize(timed_paths.nodes))

    def apply(self, batch_df: DataFrame, version: int) -> None:
        boardings_df = board_trips(
            _compute_trip_changes(self, batch_df, version),
            self._route_map,
            self._timetable,
        ).rows
        net_boardings_df = aggregate_boardings(
            boardings_df, riders="sum(weight)"
        ).where("riders != 0")
        load_deltas_df = count_load(
            expand_trips(net_boardings_df, self._timed_paths), "riders"
        )
        self.table.commit(version, self.table.added(load_deltas_df, LOAD_COUNTS))


def _compute_trip_changes(
    live: LiveTable, batch_df: DataFrame, version: int
) -> DataFrame:
    taps_df, rejects_df = validate_taps(batch_df)
    history = FeedHistory(live.spark, f"{live.out_dir}/history", ["card_id"])
    affected_taps, _ = run_concurrently(
        live.spark,
        lambda: history.add(version, taps_df),
        lambda: live.quarantine(rejects_df, "taps", version),
    )
    return compute_trip_changes(affected_taps).where("date(out_ts) = day")


class LiveGateCounts(LiveTable):
    """Entry and exit tap counts per known station and five-minute bucket; duplicate taps count once.

    Taps are deduplicated against a time-partitioned table rather than Spark's state store, which would
    retain every tap indefinitely and shuffle all duplicates of a tap to the same task.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, side_files: SideFiles
    ) -> None:
        super().__init__(spark, out_dir)
        schema = "station_key string, bucket_ts timestamp_ntz, entry_taps bigint, exit_taps bigint"
        key = ["station_key", "bucket_ts"]
        self.table = UpsertTable(
            spark, f"{out_dir}/gate_counts", schema, key, Layout("bucket_ts")
        )
        tap_schema = (
            "card_id string, ts timestamp_ntz, station string, fare decimal(10,2)"
        )
        self._counted = UpsertTable(
            spark,
            f"{out_dir}/counted_taps",
            tap_schema,
            column_names(tap_schema),
            Layout("ts"),
        )
        self._known_keys = broadcast_if_small(
            side_files.stations().rows.select("station_key")
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        taps_df = materialize(
            validate_taps(batch_df).rows.selectExpr(*self._counted.key).distinct()
        )
        counted_df = self._counted.read(version, matching=taps_df)
        self._counted.commit(
            version, taps_df.join(counted_df, taps_df.columns, "left_anti")
        )
        increments_df = self._counted.changes(version).selectExpr(
            *aliased_exprs(
                station_key=station_key("station"),
                bucket_ts=time_bucket("ts"),
                entry_taps="int(fare = 0)",
                exit_taps="int(fare > 0)",
            )
        )
        matched_df = increments_df.join(self._known_keys, "station_key", "left_semi")
        self.table.commit(
            version, self.table.added(matched_df, ["entry_taps", "exit_taps"])
        )


class LiveTransfers(LiveTable):
    """Metro entries matched to their feeder bus boarding; the two taps may arrive in either order."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        schema = (
            "entry_seq bigint, card_id string, entry_ts timestamp_ntz, metro_station string, "
            "bus_seq bigint, bus_name string, gap_seconds bigint"
        )
        self.table = UpsertTable(
            spark, f"{out_dir}/transfers", schema, ["entry_seq"], Layout("entry_ts")
        )
        self._history = FeedHistory(
            spark, f"{out_dir}/history", ["card_id"], "NOT is_entry", FEEDER_ORDER
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.table.commit(
            version,
            find_new_feeder_transfers(
                self._history.add(version, filter_boardings_and_entries(batch_df))
            ),
        )


def stream_tap_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the late-arriving card lines into a table of deduplicated taps, quarantining invalid lines."""
    return replay(
        LiveTaps(spark, resolve_output_folder(spark, out_dir)), data_dir, "tap_log"
    )


def stream_metro_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the card taps into a trips table that is corrected when taps arrive late."""
    return replay(
        LiveTrips(spark, resolve_output_folder(spark, out_dir)), data_dir, "card_taps"
    )


def stream_station_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the card taps into a table of riders passing and waiting at each station."""
    live_table = LiveStationLoad(
        spark, resolve_output_folder(spark, out_dir), SideFiles(spark, data_dir)
    )
    return replay(live_table, data_dir, "card_taps")


def stream_gate_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the card taps into counts of entries and exits, without waiting for trips to end."""
    live_table = LiveGateCounts(
        spark, resolve_output_folder(spark, out_dir), SideFiles(spark, data_dir)
    )
    return replay(live_table, data_dir, "card_taps")


def stream_bus_metro_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the card taps into a table that shows which bus lines feed which metro stations."""
    return replay(
        LiveTransfers(spark, resolve_output_folder(spark, out_dir)),
        data_dir,
        "card_taps",
    )
