"""Streaming tables built from taxi pings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.columns import derive, aliased_columns
from wayfare.incremental.calendars import DateIndex, surrounding_days
from wayfare.incremental.cell_stats import CellStatsStore
from wayfare.operators.taxi.pings import (
    CELL_KEY,
    get_latest_positions,
    filter_speed_samples,
    validate_ping_keys,
    validate_pings,
)
from wayfare.operators.taxi.segments import DEFAULT_RULES, TrackRules
from wayfare.operators.taxi.shifts import (
    SESSION_SCHEMA,
    merge_sessions,
    build_partial_sessions,
)
from wayfare.operators.taxi.traffic import compute_sliding_speeds
from wayfare.session import run_concurrently
from wayfare.sources.layout import Layout
from wayfare.sources.upsert_table import AppendLog, UpsertTable
from wayfare.storage import materialize, resolve_output_folder
from wayfare.streaming.landing import replay
from wayfare.streaming.live_table import LiveTable


class LiveCellStats(LiveTable):
    """Taxi statistics per cell and five-minute window, updated when a late ping changes a segment."""

    def __init__(
        self, spark: SparkSession, out_dir: str, rules: TrackRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, out_dir)
        schema = (
            "taxi_id string, ts timestamp_ntz, delivery bigint, seq bigint, "
            "free_flag int, speed double, cell_x int, cell_y int"
        )
        self._pings = AppendLog(spark, f"{out_dir}/history", schema, ["taxi_id"])
        self._store = CellStatsStore(spark, out_dir, rules)
        self.table = self._store.stats

    def apply(self, batch_df: DataFrame, version: int) -> None:
        valid_pings, rejected_pings = validate_pings(batch_df)
        # Treat the whole stream as a single delivery, since `seq` is unique across batches.
        new_pings, _ = run_concurrently(
            self.spark,
            lambda: self._pings.write(version, derive(valid_pings, delivery="0L")),
            lambda: self.quarantine(rejected_pings, "pings", version),
        )
        self._store.update(version, new_pings, partial(self._pings.read, version))


class LiveTaxiPositions(LiveTable):
    """Latest position and occupancy per taxi. A late-arriving older ping only increments the ping count."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        schema = (
            "taxi_id string, last_seq bigint, ts timestamp_ntz, lon double, lat double, speed double, "
            "free_flag int, cell_x int, cell_y int, pings bigint"
        )
        self.table = UpsertTable(
            spark, f"{out_dir}/taxi_positions", schema, ["taxi_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_positions(validate_pings(stream_df).rows)


class LiveCellSpeeds(LiveTable):
    """Traffic speed per cell over 15-minute windows that slide every five minutes."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        schema = "cell_x int, cell_y int, start_ts timestamp_ntz, samples bigint, slow_samples bigint, mean_speed double"
        self.table = UpsertTable(
            spark,
            f"{out_dir}/cell_speeds",
            schema,
            [*CELL_KEY, "start_ts"],
            Layout("start_ts"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_sliding_speeds(
            filter_speed_samples(validate_pings(stream_df).rows)
        )


class LiveTaxiSessions(LiveTable):
    """Online sessions per taxi. Existing sessions only extend or merge, so no ping history is needed.

    A ping can only affect sessions that start on the same day, or on the taxi's nearest earlier or
    later session start date. An index of start dates determines which days to read.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        key_columns = ["taxi_id", "start_ts"]
        layout = Layout("start_ts", ["taxi_id"])
        self.table = UpsertTable(
            spark, f"{out_dir}/taxi_sessions", SESSION_SCHEMA, key_columns, layout
        )
        self._start_days = DateIndex(spark, f"{out_dir}/calendars", "taxi_id string")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        partial_sessions = materialize(
            build_partial_sessions(validate_ping_keys(batch_df).rows)
        )
        start_day_aggs = aliased_columns(new_days="collect_set(date(start_ts))")
        taxis = self._start_days.joined_to(
            partial_sessions.groupBy("taxi_id").agg(*start_day_aggs), version
        )
        taxis = taxis.selectExpr(
            "taxi_id", "days", f"{surrounding_days('new_days', 'days', 'days')} AS near"
        )
        candidate_days = taxis.selectExpr("taxi_id", "explode(near) AS start_ts")
        existing_sessions = self.table.read(
            matching=candidate_days.selectExpr(
                "taxi_id", "bigint(unix_date(start_ts)) AS part"
            ),
            near=candidate_days,
        )
        merged_sessions = materialize(
            merge_sessions(existing_sessions.unionByName(partial_sessions))
        )
        taxis = taxis.join(
            merged_sessions.groupBy("taxi_id").agg(*start_day_aggs), "taxi_id"
        )
        self._start_days.table.commit(
            version,
            derive(taxis, days="array_union(array_except(days, near), new_days)"),
        )
        self.table.commit(
            version, self.table.difference(existing_sessions, merged_sessions)
        )


def stream_cell_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the pings into a table of taxi supply, demand, speed and flow per grid cell."""
    return replay(
        LiveCellStats(spark, resolve_output_folder(spark, out_dir)),
        data_dir,
        "taxi_pings",
    )


def stream_taxi_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the pings into a table of every taxi's latest position."""
    return replay(
        LiveTaxiPositions(spark, resolve_output_folder(spark, out_dir)),
        data_dir,
        "taxi_pings",
    )


def stream_cell_speed_sliding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the pings into a table of each cell's speed over 15-minute sliding windows."""
    return replay(
        LiveCellSpeeds(spark, resolve_output_folder(spark, out_dir)),
        data_dir,
        "taxi_pings",
    )


def stream_taxi_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the pings into a table of sessions, using a one-hour inactivity gap."""
    return replay(
        LiveTaxiSessions(spark, resolve_output_folder(spark, out_dir)),
        data_dir,
        "taxi_pings",
    )
