"""Taxi supply and demand metrics per grid cell."""

from pyspark.sql import DataFrame

from wayfare.functions.clock import (
    BUCKET_SECONDS,
    day_class,
    epoch_seconds,
    hour_start,
    period_start,
)
from wayfare.functions.columns import aliased_exprs, derive, aliased_columns
from wayfare.operators.quantiles import duration_histogram, median
from wayfare.operators.taxi.pings import CELL_KEY, MAX_GAP_SECONDS

CELL_PAIR_KEY = ("from_x", "from_y", "to_x", "to_y")

# HyperLogLog sketches of taxi ids use 2^13 registers, for a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13


def count_taxis_per_snapshot(valid_pings: DataFrame) -> DataFrame:
    """Count taxis per cell at five-minute snapshots, forward-filling each taxi's latest ping for up to `MAX_GAP_SECONDS`.

    Only the last ping before a snapshot matters, so a taxi's window partition has at most one row per snapshot.
    """
    next_snapshot = "lead(first_mark) OVER (PARTITION BY taxi_id ORDER BY first_mark)"
    last_snapshot = f"least({next_snapshot} - 1, floor((ping.second + {MAX_GAP_SECONDS - 1}) / {BUCKET_SECONDS}))"
    return (
        derive(valid_pings, second=epoch_seconds("ts"))
        .groupBy(
            "taxi_id", *aliased_columns(first_mark=f"ceil(second / {BUCKET_SECONDS})")
        )
        .agg(
            *aliased_columns(ping="max(struct(second, seq, free_flag, cell_x, cell_y))")
        )
        .selectExpr("ping.*", "first_mark", f"{last_snapshot} AS last_mark")
        .transform(derive, mark="explode_outer(sequence(first_mark, last_mark))")
        .groupBy(
            *aliased_columns(mark_ts=period_start("mark", BUCKET_SECONDS)), *CELL_KEY
        )
        .agg(
            *aliased_columns(
                taxis="count(*)",
                free_taxis="count_if(free_flag = 1)",
                occupied_taxis="count_if(free_flag = 0)",
            )
        )
    )


def rank_supply_gaps(segments: DataFrame) -> DataFrame:
    """Rank cells within each hour by pickups per distinct vacant taxi in the cell's 3x3 neighbourhood."""
    cell_visits = segments.groupBy(
        "taxi_id", *aliased_columns(hour_ts=hour_start("bucket_ts")), *CELL_KEY
    ).agg(*aliased_columns(pickups="sum(pickup)", was_vacant="bool_or(free_flag = 1)"))
    neighbour_offsets = ", ".join(
        f"{dx}, {dy}" for dx in (-1, 0, 1) for dy in (-1, 0, 1)
    )
    rank_window = (
        "PARTITION BY hour_ts ORDER BY pressure DESC, pickups DESC, cell_x, cell_y"
    )
    return (
        cell_visits.selectExpr("*", f"stack(9, {neighbour_offsets}) AS (east, north)")
        .transform(derive, pickups="IF(east = 0 AND north = 0, pickups, 0)")
        .where("was_vacant OR pickups > 0")
        .groupBy(
            "hour_ts", *aliased_columns(cell_x="cell_x + east", cell_y="cell_y + north")
        )
        .agg(
            *aliased_columns(
                pickups="sum(pickups)",
                vacant_taxis="count(DISTINCT IF(was_vacant, taxi_id, NULL))",
            )
        )
        .where("pickups > 0")
        .transform(derive, pressure="pickups / greatest(vacant_taxis, 1)")
        .transform(derive, gap_rank=f"row_number() OVER ({rank_window})")
    )


def ride_flows(rides: DataFrame) -> DataFrame:
    """Aggregate ride count, median duration, mean distance and share of the origin's rides per cell pair and day class."""
    group_keys = [*CELL_PAIR_KEY, "day_class"]
    classified_rides = derive(rides, day_class=day_class("pickup_ts"))
    return (
        duration_histogram(
            classified_rides, group_keys, "ride_seconds", km="sum(ride_km)"
        )
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                rides="sum(frequency)",
                median_seconds=median("ride_seconds"),
                mean_km="sum(km) / sum(frequency)",
            )
        )
        .transform(
            derive,
            origin_share="rides / sum(rides) OVER (PARTITION BY from_x, from_y, day_class)",
        )
    )


def estimate_cell_taxis(valid_pings: DataFrame) -> DataFrame:
    """Count pings and estimate distinct taxis per cell and date, without shuffling or storing taxi ids."""
    # Hash the ids first because the sketch ignores empty strings.
    approx_distinct_taxis = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(taxi_id), {_HLL_LG_CONFIG_K}))"
    )
    return valid_pings.groupBy(*CELL_KEY, *aliased_columns(ping_date="date(ts)")).agg(
        *aliased_columns(pings="count(*)", approx_taxis=approx_distinct_taxis)
    )


def estimate_heavy_flows(rides: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find cell pairs that account for at least `min_share` of all rides, using a single frequent-items sketch.

    The sketch error is at most 3.5 / `max_items_tracked` of all rides, within a tenth of `min_share`.
    No qualifying pair is missed, and no pair below 80% of that share is reported.
    """
    error_margin = min_share / 10
    max_items_tracked = int(4 / error_margin)
    top_k = int(1 / (min_share - 2 * error_margin)) + 1
    top_pairs = rides.agg(
        *aliased_columns(
            pairs=f"approx_top_k(concat_ws(',', {', '.join(CELL_PAIR_KEY)}), {top_k}, {max_items_tracked})",
            all_rides="count(*)",
        )
    )
    return (
        top_pairs.selectExpr("inline(pairs) AS (pair, approx_rides)", "all_rides")
        .where(f"approx_rides >= {min_share - error_margin} * all_rides")
        .selectExpr(
            *aliased_exprs(
                **{
                    name: f"int(split_part(pair, ',', {position}))"
                    for position, name in enumerate(CELL_PAIR_KEY, 1)
                }
            ),
            "approx_rides",
            "all_rides",
        )
    )
