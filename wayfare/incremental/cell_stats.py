"""Incrementally maintained taxi cell statistics that stay exact with late-arriving pings.

A late ping can change every later segment of its taxi, but no earlier one. The store therefore keeps
each taxi's latest state, so in-order pings are processed without reading history, and its end-of-day
states, so a track can be replayed from the last state before a late ping's day. Only the cells and
buckets with a changed segment are re-aggregated.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.columns import derive, aliased_columns
from wayfare.incremental.calendars import DateIndex
from wayfare.incremental.late_rows import DELIVERY_ORDER, LateFeed
from wayfare.operators.lookup import filter_by_keys
from wayfare.operators.taxi.segments import (
    CELL_STATS_SCHEMA,
    DEFAULT_RULES,
    SEGMENT_SCHEMA,
    CELL_BUCKET_KEY,
    TrackRules,
    cell_stats,
    build_segments_and_states,
)
from wayfare.session import run_concurrently
from wayfare.sources.layout import Layout
from wayfare.sources.upsert_table import UpsertTable
from wayfare.storage import materialize

_TAXI_DAY_KEY = ["taxi_id", "day"]
_STATE_SCHEMA = (
    "taxi_id string, day date, ts timestamp_ntz, delivery bigint, seq bigint, free_flag int, speed double, "
    "cell_x int, cell_y int, carried struct<first_speed double, idle_count bigint, speed_sum double, samples bigint>"
)


class CellStatsStore:
    """Maintains the `stats` table, along with the segments and track states needed to update it."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: TrackRules = DEFAULT_RULES
    ) -> None:
        self._spark, self._rules = spark, rules
        by_taxi = Layout("day", ["taxi_id"])
        by_time = Layout("bucket_ts")
        self._states = UpsertTable(
            spark, f"{folder}/track_states", _STATE_SCHEMA, _TAXI_DAY_KEY, by_taxi
        )
        state_ddl = f"state struct<{_STATE_SCHEMA}>"
        self._calendars = DateIndex(
            spark, f"{folder}/calendars", "taxi_id string", state=state_ddl
        )
        self._segments = UpsertTable(
            spark,
            f"{folder}/segments",
            f"{SEGMENT_SCHEMA}, delivery bigint, day date",
            [*CELL_BUCKET_KEY, *_TAXI_DAY_KEY, "delivery", "segment_id"],
            by_time,
        )
        # Aggregation reads segments by bucket and replay reads them by taxi, so store both layouts.
        self._taxi_segments = replace(
            self._segments, path=f"{folder}/taxi_segments", layout=by_taxi
        )
        self.stats = UpsertTable(
            spark, f"{folder}/cell_stats", CELL_STATS_SCHEMA, CELL_BUCKET_KEY, by_time
        )

    def backfill(self, feed: LateFeed, late_pings: DataFrame) -> None:
        """Ingest valid late pings as the feed's next delivery.

        The initial load and any delivery left unfinished by an earlier run are processed first.
        """
        delivery = self.stats.next_version()
        while delivery == 0 or feed.has(delivery):
            pending_pings = feed.rows(delivery + 1).where(f"delivery = {delivery}")
            self.update(delivery, pending_pings, partial(feed.rows, delivery))
            delivery += 1
        self.update(
            delivery, feed.accept(delivery, late_pings), partial(feed.rows, delivery)
        )

    def update(
        self,
        version: int,
        new_pings: DataFrame,
        read_history: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Update the statistics with new valid pings, which must have `delivery` and `day` columns.

        `read_history` returns at least the earlier pings for the given taxis and days. The statistics
        are committed last, so an interrupted version can be retried with the same pings.
        """
        if version in self.stats.versions():
            return
        if not self.stats.versions():
            segments, states = build_segments_and_states(
                new_pings, DELIVERY_ORDER, self._rules
            )
            self._store(
                version,
                segments,
                states,
                states.groupBy("taxi_id").agg(
                    *aliased_columns(days="collect_list(day)")
                ),
            )
            self.stats.commit(version, cell_stats(self._segments.read()))
            return

        agg_exprs = aliased_columns(
            new_days="collect_set(day)",
            start=f"min(struct({', '.join(DELIVERY_ORDER)}))",
        )
        taxis = derive(
            self._calendars.joined_to(
                new_pings.groupBy("taxi_id").agg(*agg_exprs), version
            ),
            since="date(start.ts)",
            is_late=f"start <= struct({', '.join(f'state.{name}' for name in DELIVERY_ORDER)})",
        )
        late_taxis = taxis.where("is_late")
        replay_keys = late_taxis.selectExpr(
            "taxi_id", "explode(filter(days, day -> day >= since)) AS day"
        )
        resume_keys = late_taxis.selectExpr(
            "taxi_id", "array_max(filter(days, day -> day < since)) AS day"
        ).dropna()
        resume_states, historical_pings, stale_segments = run_concurrently(
            self._spark,
            partial(self._states.read, version, matching=resume_keys),
            partial(read_history, replay_keys),
            partial(self._taxi_segments.read, version, matching=replay_keys),
        )
        tracks = resume_states.union(taxis.where("NOT is_late").select("state.*"))
        for pings in (
            filter_by_keys(historical_pings, replay_keys, stored=True),
            new_pings,
        ):
            tracks = tracks.unionByName(pings, allowMissingColumns=True).select(
                *tracks.columns
            )
        segments, states = build_segments_and_states(
            tracks, DELIVERY_ORDER, self._rules, costly=True
        )
        calendars = taxis.selectExpr("taxi_id", "array_union(days, new_days) AS days")
        self._store(
            version,
            materialize(self._segments.difference(stale_segments, segments)),
            states,
            calendars,
        )

        changed_keys = materialize(
            self._segments.changes(version).select(*CELL_BUCKET_KEY).distinct()
        )
        updated_stats = cell_stats(self._segments.read(matching=changed_keys))
        self.stats.commit(
            version,
            derive(
                changed_keys.join(updated_stats, list(CELL_BUCKET_KEY), "left"),
                removed="taxis IS NULL",
            ),
        )

    def _store(
        self, version: int, segments: DataFrame, states: DataFrame, calendars: DataFrame
    ) -> None:
        latest_states = states.groupBy("taxi_id").agg(
            *aliased_columns(state="max_by(struct(*), day)")
        )
        changes = (
            (self._segments, segments),
            (self._taxi_segments, segments),
            (self._states, states),
            (self._calendars.table, calendars.join(latest_states, "taxi_id")),
        )
        run_concurrently(
            self._spark, *(partial(table.commit, version, df) for table, df in changes)
        )
