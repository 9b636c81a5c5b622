"""Rider travel patterns inferred from each card's trip history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.clock import is_weekend
from wayfare.functions.columns import derive, first_matching_reason, aliased_columns
from wayfare.functions.stations import station_name
from wayfare.operators.metro.trips import BUS, METRO, filter_mode
from wayfare.operators.ordered import (
    Ordered,
    prepare_ordered_scan,
    latest,
    max_before,
    row_number,
)

TRANSFER_SECONDS = 1800
# A bus boarding sorts before a metro entry in the same second, regardless of reporting order.
FEEDER_ORDER = ("ts", "is_entry", "seq")

# Weekday day parts, mapped to their exclusive end hour.
DAY_PARTS = {"morning": 10, "midday": 16, "evening": 20, "night": 24}
TRAVEL_SHARES = tuple(f"{part}_share" for part in (*DAY_PARTS, "weekend"))

_LEGS_PER_CHUNK = 10_000


def infer_commutes(routed_trips: DataFrame, min_days: int = 3) -> DataFrame:
    """Infer each card's home and work stations from its first trip of each weekday.

    Uses the most frequent origin-destination pair, which must occur on at least `min_days` days.
    """
    first_trips = (
        derive(
            routed_trips,
            home_name=station_name("origin_key"),
            work_name=station_name("dest_key"),
        )
        .where(f"NOT {is_weekend('in_ts')} AND home_name != work_name")
        .groupBy("card_id", F.to_date("in_ts"))
        .agg(*aliased_columns(trip="min(struct(in_ts, trip_id, home_name, work_name))"))
        .select("card_id", "trip.*")
    )
    return (
        first_trips.groupBy("card_id", "home_name", "work_name")
        .agg(
            *aliased_columns(
                days="count(*)",
                mean_start_minute="avg(60 * hour(in_ts) + minute(in_ts))",
            )
        )
        .groupBy("card_id")
        .agg(
            *aliased_columns(
                usual="min(struct(-days AS rarity, home_name, work_name, days, mean_start_minute))",
                travel_days="sum(days)",
            )
        )
        .where(f"usual.days >= {min_days}")
        .selectExpr(
            "card_id",
            "usual.home_name",
            "usual.work_name",
            "travel_days",
            "usual.days AS commute_days",
            "usual.mean_start_minute",
        )
    )


def chain_journeys(
    trips: DataFrame, taps: DataFrame, transfer_seconds: int = TRANSFER_SECONDS
) -> DataFrame:
    """Sessionize each card's metro trips and bus boardings into journeys, split at gaps over `transfer_seconds`.

    A shared card may never have such a gap, so `leg_pattern` is built in bounded chunks and then concatenated.
    """
    metro_legs = trips.selectExpr(
        "card_id",
        "trip_id AS leg_id",
        "in_ts AS start_ts",
        "out_ts AS end_ts",
        "'M' AS kind",
    )
    bus_legs = (
        filter_mode(taps, BUS)
        .where("card_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("card_id", *aliased_columns(start_ts="ts"))
        .agg(*aliased_columns(leg_id="min(seq)"))
        .selectExpr("*", "start_ts AS end_ts", "'B' AS kind")
    )
    is_same_journey = f"start_ts <= busy_until + INTERVAL {transfer_seconds} SECOND"
    legs = (
        prepare_ordered_scan(
            metro_legs.unionByName(bus_legs),
            ["card_id"],
            ["start_ts", "leg_id"],
            costly=True,
        )
        .scan(busy_until=max_before("end_ts"), leg_no=row_number())
        .scan(journey_id=latest(f"IF({is_same_journey}, NULL, leg_id)"))
    )
    time_range_aggs = {"start_ts": "min(start_ts)", "end_ts": "max(end_ts)"}
    return (
        legs.rows.groupBy(
            "journey_id",
            "card_id",
            *aliased_columns(piece=f"leg_no div {_LEGS_PER_CHUNK}"),
        )
        .agg(
            *aliased_columns(
                **time_range_aggs,
                metro_legs="count_if(kind = 'M')",
                bus_legs="count_if(kind = 'B')",
                kinds="array_join(sort_array(collect_list(struct(leg_no, kind))).kind, '')",
            )
        )
        .groupBy("journey_id", "card_id")
        .agg(
            *aliased_columns(
                **time_range_aggs,
                metro_legs="sum(metro_legs)",
                bus_legs="sum(bus_legs)",
                leg_pattern="array_join(sort_array(collect_list(struct(piece, kinds))).kinds, '')",
            )
        )
    )


def filter_boardings_and_entries(taps: DataFrame) -> DataFrame:
    """Filter taps to bus boardings and metro entries, flagging the latter with `is_entry`."""
    return (
        taps.dropna(subset=["card_id", "ts", "station"])
        .where(f"travel_mode = '{BUS}' OR (travel_mode = '{METRO}' AND fare = 0)")
        .selectExpr(
            "seq", "card_id", "ts", "station", f"travel_mode = '{METRO}' AS is_entry"
        )
    )


def find_new_feeder_transfers(
    taps: Ordered, transfer_seconds: int = TRANSFER_SECONDS
) -> DataFrame:
    """Match each metro entry to the latest preceding bus boarding within `transfer_seconds`.

    Only pairs in which either tap is flagged `is_new` are returned. `taps` must hold the output of
    `filter_boardings_and_entries`, partitioned by card and sorted by `FEEDER_ORDER`.
    """
    return (
        taps.scan(bus=latest("IF(is_entry, NULL, struct(seq, ts, station, is_new))"))
        .rows.where("is_entry AND (is_new OR bus.is_new)")
        .selectExpr(
            "seq AS entry_seq",
            "card_id",
            "ts AS entry_ts",
            "station AS metro_station",
            "bus.seq AS bus_seq",
            "bus.station AS bus_name",
            "bigint(ts - bus.ts) AS gap_seconds",
        )
        .where(f"gap_seconds <= {transfer_seconds}")
    )


def travel_time_shares(trips: DataFrame) -> DataFrame:
    """Compute each card's trip count and its share of trips in each weekday day part and on weekends."""
    day_part_expr = first_matching_reason(
        weekend=is_weekend("in_ts"),
        **{name: f"hour(in_ts) < {end_hour}" for name, end_hour in DAY_PARTS.items()},
    )
    share_exprs = {
        share: f"count_if(part = '{share.removesuffix('_share')}') / count(*)"
        for share in TRAVEL_SHARES
    }
    return (
        derive(trips, part=day_part_expr)
        .groupBy("card_id")
        .agg(*aliased_columns(trips="count(*)", **share_exprs))
    )
