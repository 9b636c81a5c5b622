"""Pair fare-card taps into metro trips.

The tap type is inferred from the fare alone: zero is an entry, positive is an exit, and negative
is a refund, which does not affect any trip.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import (
    aliased_exprs,
    first_matching_reason,
    aliased_columns,
)
from wayfare.functions.stations import station_key
from wayfare.operators.checked import ValidationResult, check
from wayfare.operators.ordered import (
    Ordered,
    following,
    prepare_ordered_scan,
    last_non_null_before,
    previous,
    row_number,
)

# The values of `travel_mode` for metro and bus.
METRO, BUS = "地铁", "公交"

TRIP_SCHEMA = "trip_id bigint, card_id string, in_ts timestamp_ntz, out_ts timestamp_ntz, origin string, dest string"


def filter_mode(taps: DataFrame, mode: str = METRO) -> DataFrame:
    """Filter taps by travel mode."""
    return taps.where(F.expr("travel_mode") == mode)


def validate_taps(taps: DataFrame) -> ValidationResult:
    """Return metro entries and exits, rejecting metro taps with a null required field."""
    valid_taps, rejects = check(
        filter_mode(taps),
        no_card="card_id IS NULL",
        no_time="ts IS NULL",
        no_station="station IS NULL",
        no_fare="fare IS NULL",
    )
    return ValidationResult(valid_taps.where("fare >= 0").drop("travel_mode"), rejects)


def pair_trips(
    gate_taps: DataFrame, *exit_columns: str, for_storage: bool = False
) -> DataFrame:
    """Return one trip per exit that directly follows an entry on the same card, keyed by the exit's `seq`.

    A later entry supersedes an unmatched one, and a second exit is ignored. `exit_columns` are extra
    columns to keep from the exit, such as its fare. With `for_storage`, the output is clustered by card
    and sorted by time, even for hot cards.
    """
    taps = prepare_ordered_scan(gate_taps, ["card_id"])
    taps = (taps.for_storage() if for_storage else taps).scan(
        after_entry=previous("fare = 0"),
        in_ts=previous("ts"),
        origin=previous("station"),
    )
    return taps.rows.where("fare > 0 AND after_entry").selectExpr(
        "seq AS trip_id",
        "card_id",
        "in_ts",
        "ts AS out_ts",
        "trim(origin) AS origin",
        "trim(station) AS dest",
        *exit_columns,
    )


def number_trips(trips: DataFrame) -> DataFrame:
    """Replace `trip_id` with a per-card `trip_no`, ordered by timestamps and stations."""
    trip_columns = ["in_ts", "out_ts", "origin", "dest"]
    by_card = prepare_ordered_scan(
        trips, ["card_id"], [*trip_columns, "trip_id"], costly=True
    )
    return by_card.scan(trip_no=row_number()).rows.select(
        "card_id", "trip_no", *trip_columns
    )


def compute_trip_changes(taps: Ordered) -> DataFrame:
    """Compute the trip changelog produced by adding the taps flagged `is_new` to the existing taps.

    The result has the exit's columns, the trip's columns and a `weight`: 1 for an inserted trip
    and -1 for a retracted one. An exit re-paired with a different entry emits both rows, with
    `is_replaced` set on the retraction.
    """
    entry_struct = "named_struct('is_entry', fare = 0, 'is_new', is_new, 'ts', ts, 'station', trim(station))"
    with_previous = taps.scan(
        now=previous(entry_struct),
        earlier=last_non_null_before(f"IF(is_new, NULL, {entry_struct})"),
    ).rows
    return (
        with_previous.where("fare > 0 AND (is_new OR now.is_new)")
        .selectExpr(
            "*", "stack(2, 1, now, -1, IF(is_new, NULL, earlier)) AS (weight, entry)"
        )
        .where("entry.is_entry")
        .selectExpr(
            "* EXCEPT (seq, ts, station, fare, is_new, now, earlier, entry)",
            "seq AS trip_id",
            "entry.ts AS in_ts",
            "ts AS out_ts",
            "entry.station AS origin",
            "trim(station) AS dest",
            "weight < 0 AND now.is_entry AS is_replaced",
        )
    )


def audit_pairing(taps: DataFrame) -> DataFrame:
    """Count metro taps by station key and pairing outcome, to find gates that drop taps."""
    station_taps = filter_mode(taps).where("station IS NOT NULL")
    valid_taps, rejects = check(
        station_taps,
        incomplete="card_id IS NULL OR ts IS NULL OR fare IS NULL",
        refund="fare < 0",
    )
    adjacent_fares = prepare_ordered_scan(valid_taps, ["card_id"]).scan(
        fare_before=previous("fare"), fare_after=following("fare")
    )
    outcome = first_matching_reason(
        "open_entry",
        paired_entry="fare = 0 AND fare_after > 0",
        paired_exit="fare > 0 AND fare_before = 0",
        orphan_exit="fare > 0",
        replaced_entry="fare_after = 0",
    )
    return (
        adjacent_fares.rows.selectExpr("station", *aliased_exprs(outcome=outcome))
        .unionByName(rejects.selectExpr("station", *aliased_exprs(outcome="reason")))
        .groupBy(*aliased_columns(station_key=station_key("station")), "outcome")
        .agg(*aliased_columns(taps="count(*)"))
    )
