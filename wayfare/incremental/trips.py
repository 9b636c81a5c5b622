"""A persisted trips table, updated incrementally from late-arriving card files."""

from pyspark.sql import DataFrame

from wayfare.functions.columns import derive, aliased_columns
from wayfare.incremental.late_rows import DELIVERY_ORDER, LateFeed
from wayfare.operators.lookup import filter_by_keys
from wayfare.operators.metro.trips import TRIP_SCHEMA, pair_trips, compute_trip_changes
from wayfare.operators.ordered import prepare_ordered_scan
from wayfare.sources.layout import Layout
from wayfare.sources.upsert_table import UpsertTable
from wayfare.storage import materialize


def to_upserts(changes: DataFrame) -> DataFrame:
    """Convert the weighted rows from `compute_trip_changes` to one upsert or delete per trip."""
    return changes.where("NOT is_replaced").transform(derive, removed="weight < 0")


class TripStore:
    """Maintains trips from initial and late gate taps. A trip is identified by its exit tap's `delivery` and `seq`."""

    def __init__(self, loaded_taps: DataFrame, folder: str) -> None:
        self._taps = LateFeed(loaded_taps, f"{folder}/late_taps", ["card_id"])
        schema = f"delivery bigint, {TRIP_SCHEMA}"
        key = ["card_id", "delivery", "trip_id"]
        self.table = UpsertTable(
            loaded_taps.sparkSession,
            f"{folder}/trips",
            schema,
            key,
            Layout(key=["card_id"]),
        )

    def load(self) -> None:
        """Write the trips from the initial load, unless they are already committed."""
        if not self.table.versions():
            self.table.commit(0, derive(pair_trips(self._taps.loaded), delivery="0L"))

    def merge(self, late_taps: DataFrame) -> None:
        """Merge late gate taps, recomputing only the affected cards and writing only changed trips."""
        self.load()
        delivery = self.table.next_version()
        affected_cards = (
            self._taps.accept(delivery, late_taps).select("card_id").distinct()
        )
        taps = derive(
            filter_by_keys(self._taps.rows(before=delivery + 1), affected_cards),
            is_new=f"delivery = {delivery}",
        )
        changes = compute_trip_changes(
            prepare_ordered_scan(taps, ["card_id"], DELIVERY_ORDER, costly=True)
        )
        self.table.commit(delivery, to_upserts(changes))

    def net_change(self) -> DataFrame:
        """Return the trips whose row count differs between the initial load and the current version."""
        late_cards = (
            self._taps.rows(self.table.next_version())
            .where("delivery > 0")
            .select("card_id")
        )
        affected_cards = materialize(late_cards.distinct())
        return (
            derive(
                self.table.read(before=1, matching=affected_cards), is_current="false"
            )
            .unionByName(
                derive(self.table.read(matching=affected_cards), is_current="true")
            )
            .groupBy("card_id", "in_ts", "out_ts", "origin", "dest")
            .agg(
                *aliased_columns(
                    trips_before="count_if(NOT is_current)",
                    trips_after="count_if(is_current)",
                )
            )
            .where("trips_before != trips_after")
        )
