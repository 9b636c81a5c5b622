"""Incremental bus link tables, loaded one day at a time or rebuilt one line at a time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.columns import derive, aliased_columns
from wayfare.incremental.late_rows import deduplicate_late_rows
from wayfare.operators.bus.events import BUS_KEY, filter_lines
from wayfare.operators.bus.links import LINK_SCHEMA, make_links, rebuild_links
from wayfare.session import run_concurrently
from wayfare.sources.layout import Layout
from wayfare.sources.upsert_table import UpsertTable
from wayfare.storage import (
    is_complete,
    list_names,
    mark_complete,
    read_table,
    read_table_or_empty,
)

_DEPARTURE_SCHEMA = (
    "line_id string, vehicle_id string, ts timestamp_ntz, seq bigint, "
    "direction int, stop_no int, stop_name string, is_arrival boolean"
)


class DailyLinkStore:
    """Bus links partitioned by arrival date, with an end-of-day snapshot of each bus's latest departure."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._links = f"{folder}/bus_links_by_day"
        self._departures = f"{folder}/last_departures"

    def add_day(self, day: date, stop_events: DataFrame) -> None:
        """Write the links arriving on `day`, using that day's events and the previous departure snapshot.

        Rerunning a date overwrites only that date's link and departure partitions.
        """
        events = stop_events.where(
            f"ts >= DATE '{day}' AND ts < DATE '{day}' + INTERVAL 1 DAY"
        )
        if previous_snapshot_path := self._departures_before(day):
            events = events.unionByName(
                read_table(self._spark, previous_snapshot_path, _DEPARTURE_SCHEMA)
            )
        last_departures = (
            events.where("NOT is_arrival")
            .groupBy(*BUS_KEY)
            .agg(
                *aliased_columns(
                    last="max(struct(ts, seq, direction, stop_no, stop_name, is_arrival))"
                )
            )
            .select(*BUS_KEY, "last.*")
        )
        snapshot_path = f"{self._departures}/run_date={day}"
        run_concurrently(
            self._spark,
            lambda: last_departures.write.parquet(snapshot_path, mode="overwrite"),
            lambda: make_links(events).write.parquet(
                f"{self._links}/run_date={day}", mode="overwrite"
            ),
        )
        mark_complete(self._spark, snapshot_path)

    def _departures_before(self, day: date) -> str | None:
        partitions = list_names(self._spark, self._departures) + list_names(
            self._spark, self._links
        )
        latest = max(
            (name for name in partitions if name < f"run_date={day}"), default=None
        )
        if latest and not is_complete(self._spark, f"{self._departures}/{latest}"):
            raise RuntimeError(
                f"The run for {latest} did not finish; repeat it before {day}"
            )
        return latest and f"{self._departures}/{latest}"

    def links(self) -> DataFrame:
        """Read all stored links with their `run_date`."""
        return read_table_or_empty(
            self._spark, self._links, f"{LINK_SCHEMA}, run_date date"
        )

    def daily_totals(self) -> DataFrame:
        """Aggregate link count, total seconds and cross-midnight link count by date, line and direction."""
        return (
            self.links()
            .groupBy("run_date", "line_id", "direction")
            .agg(
                *aliased_columns(
                    links="count(*)",
                    total_seconds="sum(link_seconds)",
                    carried_links="count_if(date(depart_ts) < run_date)",
                )
            )
        )


class LineLinkStore:
    """Ordered bus links for all lines, initially built from loaded events with stop numbers."""

    def __init__(self, loaded_events: DataFrame, folder: str) -> None:
        self._loaded = loaded_events
        schema = f"{LINK_SCHEMA}, late_arrival boolean, line_pos bigint"
        key = ["line_id", "line_pos"]
        layout = Layout(key=["line_id"])
        self.table = UpsertTable(
            loaded_events.sparkSession, f"{folder}/bus_links", schema, key, layout
        )

    def repair(self, lines: Sequence[str], late_events: DataFrame | None) -> None:
        """Rebuild the given lines from their loaded events and all their late events, writing only changed links."""
        if not self.table.versions():
            self.table.commit(0, rebuild_links(derive(self._loaded, is_late="false")))
        loaded_events = filter_lines(self._loaded, lines)
        events = derive(loaded_events, is_late="false")
        if late_events is not None:
            new_events = deduplicate_late_rows(
                filter_lines(late_events, lines), loaded_events, BUS_KEY
            )
            events = events.unionByName(derive(new_events, is_late="true"))
        changes = self.table.difference(
            filter_lines(self.table.read(), lines), rebuild_links(events)
        )
        self.table.commit(self.table.next_version(), changes)
