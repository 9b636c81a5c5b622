"""Passenger flow metrics for origin-destination (OD) pairs, track segments and interchanges."""

from dataclasses import replace

from pyspark.sql import DataFrame

from wayfare.functions.clock import (
    BUCKET_SECONDS,
    add_minutes,
    day_class,
    epoch_seconds,
    hour_start,
    period_start,
    seconds_between,
)
from wayfare.functions.columns import aliased_exprs, derive, aliased_columns
from wayfare.functions.stations import (
    station_line_number,
    station_key,
    travel_direction,
)
from wayfare.operators.metro.routes import (
    RouteMap,
    Timetable,
    with_headway,
    with_section,
)
from wayfare.operators.metro.timelines import (
    TimedPaths,
    aggregate_boardings,
    explode_station_passes,
)
from wayfare.operators.quantiles import duration_histogram, median
from wayfare.storage import materialize

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_SWEEPS_PER_CHECKPOINT = 5
_SLOT_MINUTES = 30


def od_matrix(routed_trips: DataFrame) -> DataFrame:
    """Compute trip count, distinct cards and median duration per OD pair, day class and hour."""
    group_cols = ["entry_id", "exit_id", "day_class", "hour_of_day"]
    trips = derive(
        routed_trips,
        day_class=day_class("in_ts"),
        hour_of_day="hour(in_ts)",
        seconds=seconds_between("in_ts", "out_ts"),
    )
    return (
        duration_histogram(trips, group_cols, "seconds", distinct="card_id")
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                trips="sum(frequency)",
                cards="sum(distinct_count)",
                median_seconds=median("seconds"),
            )
        )
    )


def compare_with_timetable(
    boardings: DataFrame, timed_paths: TimedPaths, slow_seconds: int = 600
) -> DataFrame:
    """Summarize the delay between modelled arrival and actual tap-out for each OD pair."""
    od_cols = ["entry_id", "exit_id"]
    last_passes = explode_station_passes(
        boardings, timed_paths.where("next_id IS NULL")
    )
    arrivals = derive(last_passes, excess=seconds_between("pass_ts", "out_ts"))
    return (
        duration_histogram(
            arrivals,
            od_cols,
            "excess",
            minutes="sum(elapsed_fixed + elapsed_waits * wait_minutes)",
        )
        .groupBy(*od_cols)
        .agg(
            *aliased_columns(
                trips="sum(frequency)",
                mean_model_minutes="sum(minutes) / sum(frequency)",
                median_excess_seconds=median("excess"),
                slow_trips=f"sum(IF(excess > {slow_seconds}, frequency, 0))",
                early_trips="sum(IF(excess < 0, frequency, 0))",
            )
        )
    )


def _count_riders_per_hop(
    boardings: DataFrame, timed_paths: TimedPaths, period: str, period_minutes: int
) -> DataFrame:
    hops = explode_station_passes(
        aggregate_boardings(boardings), timed_paths.where("by_train")
    )
    departure_period = period_start(
        f"floor((pass_minute - step_minutes) / {period_minutes})", 60 * period_minutes
    )
    group_cols = aliased_columns(
        from_id="previous_id", to_id="station_id", **{period: departure_period}
    )
    return hops.groupBy(*group_cols).agg(*aliased_columns(riders="sum(riders)"))


def hop_flows(boardings: DataFrame, timed_paths: TimedPaths) -> DataFrame:
    """Count riders per track segment and departure hour, flagging each line's busiest segments in that hour."""
    return (
        _count_riders_per_hop(boardings, timed_paths, "hour_ts", 60)
        .selectExpr(
            "from_id",
            "to_id",
            "hour_ts",
            *aliased_exprs(metro_line=station_line_number("from_id")),
            "riders",
        )
        .transform(
            derive,
            is_peak_hop="riders = max(riders) OVER (PARTITION BY metro_line, hour_ts)",
        )
    )


def train_loads(
    boardings: DataFrame,
    timed_paths: TimedPaths,
    route_map: RouteMap,
    timetable: Timetable,
) -> DataFrame:
    """Estimate riders per train by track segment and half-hour slot; null where the timetable has no headway."""
    direction = travel_direction("from_id", "to_id", route_map.ring_seams)
    return (
        _count_riders_per_hop(boardings, timed_paths, "in_ts", _SLOT_MINUTES)
        .transform(derive, boarding_id="from_id", direction=direction)
        .transform(with_section, timetable.sections)
        .transform(with_headway, timetable.headways)
        .selectExpr(
            "from_id",
            "to_id",
            "in_ts AS slot_ts",
            "riders",
            "headway_minutes",
            f"riders * headway_minutes / {_SLOT_MINUTES} AS riders_per_train",
        )
    )


def audit_fares(trips: DataFrame) -> DataFrame:
    """Compute the modal `fare`, revenue and counts of trips charged a different fare per pair of station keys.

    Ties go to the higher fare. All paid trips are included, even those with no path, an unknown
    station, or the same origin and destination.
    """
    return (
        trips.groupBy(
            *aliased_columns(
                origin_key=station_key("origin"), dest_key=station_key("dest")
            ),
            "fare",
        )
        .agg(*aliased_columns(trips="count(*)"))
        .transform(
            derive,
            usual_fare="max_by(fare, struct(trips, fare)) OVER (PARTITION BY origin_key, dest_key)",
        )
        .groupBy("origin_key", "dest_key", "usual_fare")
        .agg(
            *aliased_columns(
                trips="sum(trips)",
                revenue="sum(trips * fare)",
                cheaper_trips="sum(IF(fare < usual_fare, trips, 0))",
                dearer_trips="sum(IF(fare > usual_fare, trips, 0))",
            )
        )
    )


def transfer_volumes(boardings: DataFrame, timed_paths: TimedPaths) -> DataFrame:
    """Count train-to-train transfers and distinct cards per platform pair and hour."""
    alighting_expr = "IF(by_train, struct(station_id, direction, elapsed_fixed, elapsed_waits), NULL)"
    transfers = (
        derive(
            timed_paths.nodes,
            alighted=f"last({alighting_expr}, true) OVER (PARTITION BY path_id ORDER BY pos)",
        )
        .where("starts_leg AND alighted IS NOT NULL")
        .selectExpr(
            "path_id", "alighted", "station_id AS to_id", "direction AS to_direction"
        )
    )
    return (
        replace(timed_paths, nodes=transfers)
        .joined_to(boardings)
        .transform(
            derive,
            ts=add_minutes(
                "in_ts",
                "alighted.elapsed_fixed + alighted.elapsed_waits * wait_minutes",
            ),
        )
        .groupBy(
            *aliased_columns(
                from_id="alighted.station_id", from_direction="alighted.direction"
            ),
            "to_id",
            "to_direction",
            *aliased_columns(hour_ts=hour_start("ts")),
        )
        .agg(*aliased_columns(transfers="count(*)", cards="count(DISTINCT card_id)"))
    )


def count_riders_in_system(
    trips: DataFrame, max_trip_seconds: int = 24 * 3600, long_seconds: int = 3600
) -> DataFrame:
    """Count trips in progress at each five-minute boundary, and those in progress for at least `long_seconds`.

    Trips spanning the same boundaries are pre-aggregated before the ranges are exploded.
    """
    spans = (
        trips.selectExpr(
            *aliased_exprs(
                entered=epoch_seconds("in_ts"), exited=epoch_seconds("out_ts")
            )
        )
        .where(f"exited - entered <= {max_trip_seconds}")
        .groupBy(
            *aliased_columns(
                first_mark=f"ceil(entered / {BUCKET_SECONDS})",
                first_long_mark=f"ceil((entered + {long_seconds}) / {BUCKET_SECONDS})",
                last_mark=f"ceil(exited / {BUCKET_SECONDS}) - 1",
            )
        )
        .agg(*aliased_columns(trips="count(*)"))
    )
    return (
        spans.where("first_mark <= last_mark")
        .transform(derive, mark="explode(sequence(first_mark, last_mark))")
        .groupBy(*aliased_columns(mark_ts=period_start("mark", BUCKET_SECONDS)))
        .agg(
            *aliased_columns(
                riders="sum(trips)",
                long_riders="sum(IF(mark >= first_long_mark, trips, 0))",
            )
        )
    )


def estimate_journey_times(routed_trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 durations per line pair and day class using bounded-size quantile sketches."""
    return (
        derive(routed_trips, seconds=seconds_between("in_ts", "out_ts"))
        .groupBy(
            *aliased_columns(
                from_line=station_line_number("entry_id"),
                to_line=station_line_number("exit_id"),
                day_class=day_class("in_ts"),
            )
        )
        .agg(
            *aliased_columns(
                trips="count(*)",
                at=f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "* EXCEPT (at)",
            "at[0] AS p50_seconds",
            "at[1] AS p90_seconds",
            "at[2] AS p99_seconds",
        )
    )


def balance_to_gates(
    routed_trips: DataFrame, gate_taps: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Scale the OD matrix of paired trips to each station's gate counts, including unpaired taps.

    Uses iterative proportional fitting: each iteration scales the columns to the exit totals, then
    the rows to the entry totals. Each row or column has at most one cell per station.
    """
    gate_counts = gate_taps.groupBy(*aliased_columns(key=station_key("station"))).agg(
        *aliased_columns(
            taps="named_struct('entries', count_if(fare = 0), 'exits', count_if(fare > 0))"
        )
    )
    matrix = (
        routed_trips.groupBy("origin_key", "dest_key")
        .agg(*aliased_columns(trips="count(*)", balanced_trips="double(count(*))"))
        .join(gate_counts.toDF("origin_key", "origin"), "origin_key")
        .join(gate_counts.toDF("dest_key", "dest"), "dest_key")
    )
    for iteration in range(num_iterations):
        if iteration % _SWEEPS_PER_CHECKPOINT == 0:
            matrix = materialize(matrix)
        for key_col, target_col in (
            ("dest_key", "dest.exits"),
            ("origin_key", "origin.entries"),
        ):
            scaled_expr = f"balanced_trips * {target_col} / sum(balanced_trips) OVER (PARTITION BY {key_col})"
            matrix = derive(matrix, balanced_trips=scaled_expr)
    return matrix.select("origin_key", "dest_key", "trips", "balanced_trips")
