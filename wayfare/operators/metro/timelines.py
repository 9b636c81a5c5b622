"""Expand trips into timelines of where and when each rider waits or rides.

The wait for the first train is the only trip-specific part of the travel time. Each path is therefore
timed once, as fixed minutes plus a multiple of that wait, and trips are joined to the result.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.clock import (
    BUCKET_MINUTES,
    BUCKET_SECONDS,
    parse_ts,
    period_index,
    period_start,
    time_bucket,
)
from wayfare.functions.columns import aliased_exprs, derive, aliased_columns
from wayfare.functions.stations import UP, is_same_line, travel_direction
from wayfare.functions.text import does_not_match
from wayfare.operators import sizing
from wayfare.operators.checked import ValidationResult, check
from wayfare.operators.metro.routes import RouteMap, filter_used_paths
from wayfare.operators.ordered import cluster_by_key
from wayfare.operators.sizing import broadcast_if_small, may_have_hot_key
from wayfare.storage import materialize

# Rider state is the direction (0 up, 1 down), plus this offset while waiting for the first train.
WAITING = 2

POINT_SEPARATOR = "->"
# Do not split on an arrow inside a station key, i.e. one followed by the rest of the key and a state.
_POINT_SEPARATOR_PATTERN = "->(?![^,]*+,[0-3](?:->|$))"

_BUCKET_TIMES = [
    f"{minute // 60:02d}:{minute % 60:02d}:00"
    for minute in range(0, 24 * 60, BUCKET_MINUTES)
]

_PATH_WINDOW = "OVER (PARTITION BY path_id ORDER BY pos ROWS UNBOUNDED PRECEDING)"


def with_station(nodes: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each node's `station_key` and the bare names of its previous (`from_name`) and current (`to_name`) station."""
    station_names = broadcast_if_small(
        stations.selectExpr("station_id", "station_key", "bare_name")
    )
    with_to_name = nodes.join(
        station_names.toDF("station_id", "station_key", "to_name"), "station_id", "left"
    )
    return with_to_name.join(
        station_names.toDF("previous_id", "previous_key", "from_name"),
        "previous_id",
        "left",
    )


def with_run_time(nodes: DataFrame, run_times: DataFrame) -> DataFrame:
    """Look up `run_minutes` by station name pair, regardless of line, defaulting to 0."""
    joined = nodes.join(broadcast_if_small(run_times), ["from_name", "to_name"], "left")
    return derive(joined, run_minutes="nvl(run_minutes, 0)")


def explode_path_nodes(route_map: RouteMap, run_times: DataFrame) -> DataFrame:
    """Return one row per path and position, with its station, adjacent stations and inbound run time.

    `by_train` flags a station on the same line as the previous one; `starts_leg` flags the start of a leg.
    """
    # Repartition explicitly: paths are small in bytes but explode into many nodes.
    repartitioned = route_map.paths.repartition(
        route_map.paths.sparkSession.sparkContext.defaultParallelism, "path_id"
    )
    return (
        repartitioned.selectExpr(
            "path_id",
            "station_ids",
            "posexplode_outer(station_ids) AS (pos, station_id)",
        )
        .selectExpr(
            "* EXCEPT (station_ids)",
            *aliased_exprs(
                previous_id="get(station_ids, pos - 1)",
                next_id="get(station_ids, pos + 1)",
                by_train=is_same_line("previous_id", "station_id"),
                starts_leg=f"NOT by_train AND {is_same_line('station_id', 'next_id')}",
            ),
        )
        .transform(with_station, route_map.stations)
        .transform(with_run_time, run_times)
        .drop("previous_key", "from_name", "to_name")
    )


def with_direction(nodes: DataFrame, route_map: RouteMap) -> DataFrame:
    """Add `direction`, forward-filled from the start of each leg and defaulting to up before the first leg."""
    leg_direction = travel_direction("station_id", "next_id", route_map.ring_seams)
    return derive(
        nodes,
        direction=f"last(CASE WHEN starts_leg THEN {leg_direction} WHEN pos = 0 THEN {UP} END, true) {_PATH_WINDOW}",
    )


def with_elapsed_time(nodes: DataFrame, transfer_minutes: int) -> DataFrame:
    """Add each node's travel time from the previous node (`step_*`) and from the entry gate (`elapsed_*`).

    Each duration is `*_fixed` minutes plus `*_waits` times the trip's wait. A transfer that does not
    start a leg inherits the previous step's duration.
    """
    fixed = f"CASE WHEN pos = 0 THEN 0 WHEN by_train THEN run_minutes WHEN starts_leg THEN {transfer_minutes} END"
    waits = "CASE WHEN pos = 0 THEN 1 WHEN by_train OR starts_leg THEN 0 END"
    steps = derive(
        nodes,
        step_fixed=f"last({fixed}, true) {_PATH_WINDOW}",
        step_waits=f"last({waits}, true) {_PATH_WINDOW}",
    )
    return derive(
        steps,
        elapsed_fixed=f"sum(step_fixed) {_PATH_WINDOW}",
        elapsed_waits=f"sum(step_waits) {_PATH_WINDOW}",
    )


@dataclass(frozen=True)
class TimedPaths:
    """A set of `paths` and their `nodes`, with direction and elapsed time from the entry gate."""

    nodes: DataFrame
    paths: DataFrame

    @cached_property
    def is_small(self) -> bool:
        """Whether the node count, computed from `paths`, is within the broadcast threshold."""
        return (
            self.paths.selectExpr("nvl(sum(size(station_ids)), 0)").first()[0]
            <= sizing.BROADCAST_ROWS
        )

    def where(self, condition: str) -> "TimedPaths":
        """Return a copy with the nodes filtered by `condition`."""
        return replace(self, nodes=self.nodes.where(condition))

    def joined_to(self, boardings: DataFrame) -> DataFrame:
        """Join each boarding to the nodes of its path and add `gate_minute`, in minutes since the epoch.

        Busy paths can skew the join. Nodes too large to broadcast are materialized so that Spark can split
        skewed partitions. Small boarding inputs need no hint: Spark detects the smaller side at runtime.
        """
        nodes = self.nodes
        if may_have_hot_key(boardings):
            nodes = F.broadcast(nodes) if self.is_small else materialize(nodes)
        return derive(
            boardings.drop("direction"), gate_minute=period_index("in_ts", 60)
        ).join(nodes, "path_id")


def build_timed_paths(
    route_map: RouteMap, run_times: DataFrame, used_by: DataFrame | None = None
) -> TimedPaths:
    """Compute timings for all paths, or only those referenced by the materialized boardings in `used_by`."""
    if used_by is not None:
        route_map = replace(
            route_map, paths=filter_used_paths(used_by, route_map.paths)
        ).stored()
    nodes = with_direction(explode_path_nodes(route_map, run_times), route_map)
    return TimedPaths(
        with_elapsed_time(nodes, route_map.transfer_minutes), route_map.paths
    )


def aggregate_boardings(boardings: DataFrame, riders: str = "count(*)") -> DataFrame:
    """Count riders by path, wait and entry minute, since such trips share a timeline.

    Pre-aggregating bounds the later expansion by paths times minutes, regardless of the trip count.
    """
    entry_minute = aliased_columns(in_ts=time_bucket("in_ts", 1))
    return boardings.groupBy("path_id", "wait_minutes", *entry_minute).agg(
        *aliased_columns(riders=riders)
    )


def explode_station_passes(boardings: DataFrame, timed_paths: TimedPaths) -> DataFrame:
    """Return one row per boarding and station on its path, with `direction`, `step_minutes` and `pass_ts`."""
    return timed_paths.joined_to(boardings).selectExpr(
        "*",
        *aliased_exprs(
            step_minutes="step_fixed + step_waits * wait_minutes",
            pass_minute="gate_minute + elapsed_fixed + elapsed_waits * wait_minutes",
            pass_ts=period_start("pass_minute", 60),
        ),
    )


def expand_trips(boardings: DataFrame, timed_paths: TimedPaths) -> DataFrame:
    """Return one row per timeline point of each boarding, with its `bucket_ts` and `rider_state`.

    Each station pass produces a riding point. The first is preceded by one waiting point per earlier
    five-minute bucket spent on the platform. Transfers produce no waiting points.
    """
    first_bucket = f"floor(IF(pos = 0, gate_minute, pass_minute) / {BUCKET_MINUTES})"
    last_bucket = f"floor(pass_minute / {BUCKET_MINUTES})"
    return (
        explode_station_passes(boardings, timed_paths)
        .selectExpr(
            "*", f"explode_outer(sequence({first_bucket}, {last_bucket})) AS bucket_no"
        )
        .selectExpr(
            "* EXCEPT (bucket_no)",
            *aliased_exprs(
                bucket_ts=period_start("bucket_no", BUCKET_SECONDS),
                rider_state=f"direction + IF(bucket_no < {last_bucket}, {WAITING}, 0)",
            ),
        )
    )


def collect_timelines(boardings: DataFrame, timed_paths: TimedPaths) -> DataFrame:
    """Serialize each trip's `expand_trips` points as `date,time,station_id,station_key,state->...`, sorted by card.

    Each string is built from the path's array of stops, which avoids exploding and regrouping trips.
    If the stops can be broadcast, trips are sorted before the join widens them. Times come from a
    lookup because formatting them would dominate the cost.
    """
    string_fields = (
        "station_id || ',' || station_key AS place, string(direction) AS state"
    )
    stop_struct = f"struct(pos, {string_fields}, elapsed_fixed, elapsed_waits)"
    stops = timed_paths.nodes.groupBy("path_id").agg(
        *aliased_columns(stops=f"sort_array(collect_list({stop_struct}))")
    )
    sort_columns = ["card_id", "in_ts", "trip_id"]
    if timed_paths.is_small:
        # The order-dependent filter stops the optimizer from eliminating the sort below the join.
        sorted_boardings = cluster_by_key(boardings, sort_columns).where(
            "monotonically_increasing_id() >= 0"
        )
        trips = sorted_boardings.join(F.broadcast(stops), "path_id")
    else:
        trips = cluster_by_key(
            boardings.join(materialize(stops), "path_id"), sort_columns
        )

    def offset_bucket_sql(minutes: str) -> str:
        return f"int((minute_of_day + {minutes}) div {BUCKET_MINUTES})"

    def stop_bucket_sql(stop: str) -> str:
        return offset_bucket_sql(
            f"{stop}.elapsed_fixed + {stop}.elapsed_waits * wait_minutes"
        )

    def point_sql(bucket: str, station: str, state: str) -> str:
        time = (
            f"split('{' '.join(_BUCKET_TIMES)}', ' ')[{bucket} % {len(_BUCKET_TIMES)}]"
        )
        return f"concat_ws(',', dates[{bucket} div {len(_BUCKET_TIMES)}], {time}, {station}, {state})"

    last_day_offset = (
        f"int({stop_bucket_sql('element_at(stops, -1)')} div {len(_BUCKET_TIMES)})"
    )
    waiting_point = point_sql(
        f"({offset_bucket_sql('0')} + later)", "place", f"string(direction + {WAITING})"
    )
    return trips.selectExpr(
        "*",
        *aliased_exprs(
            minute_of_day="60 * hour(in_ts) + minute(in_ts)",
            dates=f"transform(sequence(0, {last_day_offset}), later -> string(date_add(date(in_ts), later)))",
            waits=f"{offset_bucket_sql('wait_minutes')} - {offset_bucket_sql('0')}",
            waiting=f"transform(array_repeat(stops[0].place, waits), (place, later) -> {waiting_point})",
            riding=f"transform(stops, stop -> {point_sql(stop_bucket_sql('stop'), 'stop.place', 'stop.state')})",
        ),
    ).selectExpr(
        "trip_id",
        "card_id",
        "waits + size(stops) AS points",
        f"concat_ws('{POINT_SEPARATOR}', waiting, riding) AS timeline",
    )


def _split_points(timelines: DataFrame) -> DataFrame:
    return timelines.selectExpr(
        "trip_id",
        "card_id",
        f"posexplode_outer(split(timeline, '{_POINT_SEPARATOR_PATTERN}')) AS (place, point)",
    ).selectExpr("trip_id", "place + 1 AS point_no", "card_id", "point")


def _parse_points(points: DataFrame) -> ValidationResult:
    valid_points, rejects = check(
        derive(
            points, bucket_ts=parse_ts("replace(substring(point, 1, 19), ',', ' ')")
        ),
        bad_fields=does_not_match("point", "[^,]{10},[^,]{8},[0-9]{4},[^,]+,[0-3]"),
        bad_time="bucket_ts IS NULL",
    )
    parsed_points = valid_points.selectExpr(
        *points.drop("point").columns,
        "bucket_ts",
        "substring(point, 21, 4) AS station_id",
        "substring(point, 26, length(point) - 27) AS station_key",
        "int(substring(point, -1)) AS rider_state",
    )
    return ValidationResult(parsed_points, rejects.drop("bucket_ts"))


def explode_timelines(
    timelines: DataFrame, *, pooled: bool = False
) -> ValidationResult:
    """Parse timelines into one typed row per point, rejecting malformed points.

    If `pooled`, identical points are grouped into one row with a `riders` count and parsed once, so the output is
    bounded by stations and time. Rejects still identify their trips, which takes a second pass if there are any.
    """
    points = _split_points(timelines)
    per_trip_result = _parse_points(points)
    if not pooled:
        return per_trip_result
    parsed_points, rejects = _parse_points(
        materialize(points.groupBy("point").agg(*aliased_columns(riders="count(*)")))
    )
    return ValidationResult(
        parsed_points,
        (
            per_trip_result.rejects.where("false")
            if rejects.isEmpty()
            else per_trip_result.rejects
        ),
    )
