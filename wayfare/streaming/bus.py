"""The live table fed by bus stop events."""

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.bus.events import BUS_KEY, validate_bus_events, with_stop_no
from wayfare.operators.bus.links import LINK_SCHEMA, compute_link_changes
from wayfare.session import run_concurrently
from wayfare.sources.layout import Layout
from wayfare.sources.side_files import SideFiles
from wayfare.sources.upsert_table import UpsertTable
from wayfare.storage import materialize, resolve_output_folder
from wayfare.streaming.history import FeedHistory
from wayfare.streaming.landing import replay
from wayfare.streaming.live_table import LiveTable


class LiveBusLinks(LiveTable):
    """Stop-to-stop travel times. A departure event received late updates or deletes the links of later arrivals."""

    def __init__(
        self, spark: SparkSession, out_dir: str, side_files: SideFiles
    ) -> None:
        super().__init__(spark, out_dir)
        arrival_layout = Layout("depart_ts + link_seconds * INTERVAL 1 SECOND")
        self.table = UpsertTable(
            spark, f"{out_dir}/bus_links", LINK_SCHEMA, ["link_id"], arrival_layout
        )
        self._history = FeedHistory(
            spark, f"{out_dir}/history", BUS_KEY, leads="NOT is_arrival"
        )
        self._route_stops = materialize(side_files.route_stops().rows)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        events_df, rejects_df = validate_bus_events(batch_df)
        affected_events, _ = run_concurrently(
            self.spark,
            lambda: self._history.add(
                version, with_stop_no(events_df, self._route_stops)
            ),
            lambda: self.quarantine(rejects_df, "bus_events", version),
        )
        self.table.commit(version, compute_link_changes(affected_events))


def stream_bus_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the bus events into a table of travel times between adjacent stops."""
    live_table = LiveBusLinks(
        spark, resolve_output_folder(spark, out_dir), SideFiles(spark, data_dir)
    )
    return replay(live_table, data_dir, "bus_events")
