"""Enrich trips with their signposted path and the wait time for their first train.

Path-level attributes are computed once per path. Every lookup table is unique on its join key and
is left-joined, so trips are never duplicated or dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.clock import day_class, service_slot
from wayfare.functions.columns import (
    aliased_exprs,
    derive,
    first_matching_reason,
    aliased_columns,
)
from wayfare.functions.stations import (
    RING_WRAPAROUND_PAIRS,
    UP,
    expected_wait,
    pad_station_id,
    path_endpoints,
    is_same_line,
    station_key,
    station_name,
    travel_direction,
)
from wayfare.operators.checked import ValidationResult
from wayfare.operators.sizing import broadcast_if_small, fits_broadcast
from wayfare.storage import materialize

TRANSFER_MINUTES = 3

_TRIP_KEYS = {"origin_key": station_key("origin"), "dest_key": station_key("dest")}
_ROUTE_COLUMNS = (*_TRIP_KEYS, "path_id", "entry_id", "exit_id")
_ROUTE_REJECT_RULES = {
    "same_key": "origin_key = dest_key",
    "unknown_station": "origin_known IS NULL OR dest_known IS NULL",
    "no_path": "path_id IS NULL",
}
_MISSING_SQL = f"""CASE
    WHEN reason IS NULL OR {station_name("origin_key")} = {station_name("dest_key")} THEN NULL
    WHEN origin_known IS NULL THEN IF(dest_known, array(origin_key), array(origin_key, dest_key))
    WHEN dest_known IS NULL THEN array(dest_key)
    WHEN reason = 'no_path' THEN array(origin_key || '-' || dest_key)
    WHEN size(unknown_ids) > 0 THEN array_distinct(unknown_ids)
    WHEN reason = 'no_section' THEN array(entry_id || ',' || direction)
    WHEN reason = 'no_headway' THEN array(day_class || ',' || service_slot || ',' || section_code)
END"""
WAIT_COLUMNS = (
    "day_class",
    "service_slot",
    "direction",
    "section_code",
    "headway_minutes",
    "wait_minutes",
)


@dataclass(frozen=True)
class RouteMap:
    """Stations and the paths between them, parsed from the reference files."""

    stations: DataFrame
    paths: DataFrame
    ring_seams: Sequence[tuple[str, str]] = RING_WRAPAROUND_PAIRS
    transfer_minutes: int = TRANSFER_MINUTES

    def stored(self) -> "RouteMap":
        """Return a copy with `paths` materialized, so they are parsed only once."""
        return replace(self, paths=materialize(self.paths))


@dataclass(frozen=True)
class Timetable:
    """The platform-to-section mapping and each section's headways in minutes."""

    sections: DataFrame
    headways: DataFrame


def with_known_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add origin and destination keys, plus `origin_known` and `dest_known` flags (null for unknown keys)."""
    keyed_trips = trips.selectExpr("*", *aliased_exprs(**_TRIP_KEYS))
    known_keys = broadcast_if_small(
        stations.selectExpr("station_key", "true AS known").distinct()
    )
    for prefix in ("origin", "dest"):
        keyed_trips = keyed_trips.join(
            known_keys.toDF(f"{prefix}_key", f"{prefix}_known"), f"{prefix}_key", "left"
        )
    return keyed_trips


def with_path(trips: DataFrame, stations: DataFrame, paths: DataFrame) -> DataFrame:
    """Left-join path attributes on each trip's origin and destination keys; the reverse path is never matched."""
    lookup = broadcast_if_small(paths.drop("station_ids"))
    return with_known_stations(trips, stations).join(lookup, list(_TRIP_KEYS), "left")


def _with_endpoints(paths: DataFrame) -> DataFrame:
    entry_id, exit_id = path_endpoints("station_ids")
    return paths.selectExpr("*", *aliased_exprs(entry_id=entry_id, exit_id=exit_id))


def _split_rejects(
    flagged_trips: DataFrame, reject_cols: Sequence[str], store: Sequence[str]
) -> ValidationResult:
    if not store:
        rejects = flagged_trips.where("reason IS NOT NULL").selectExpr(
            *reject_cols, "reason"
        )
        return ValidationResult(
            flagged_trips.where("reason IS NULL").drop("reason"), rejects
        )
    reject_expr = (
        f"IF(reason IS NULL, NULL, struct({', '.join(reject_cols)}, reason)) AS reject"
    )
    materialized_trips = materialize(flagged_trips.selectExpr(*store, reject_expr))
    rejects = materialized_trips.where("reject.reason IS NOT NULL").select("reject.*")
    return ValidationResult(
        materialized_trips.where("reject.reason IS NULL").drop("reject"), rejects
    )


def route_trips(
    trips: DataFrame, route_map: RouteMap, *, store: Sequence[str] = ()
) -> ValidationResult:
    """Add station keys, `path_id`, `entry_id` and `exit_id`, rejecting trips with no route or no exit time.

    Callers that read both outputs should set `store` to the routed-trip columns to materialize, so
    the trips and lookups are computed only once. Rejects always retain all input columns.
    """
    routed = with_path(trips, route_map.stations, _with_endpoints(route_map.paths))
    reason_expr = first_matching_reason(
        no_exit_time="out_ts IS NULL", **_ROUTE_REJECT_RULES
    )
    return _split_rejects(
        routed.selectExpr(*trips.columns, *_ROUTE_COLUMNS, f"{reason_expr} AS reason"),
        trips.columns,
        store,
    )


def route_status(trips: DataFrame, route_map: RouteMap) -> DataFrame:
    """Return the routing `status` of every trip; entry and exit IDs are null unless it is `ok`."""
    return with_path(
        trips, route_map.stations, _with_endpoints(route_map.paths)
    ).selectExpr(
        "trip_id",
        *_TRIP_KEYS,
        *aliased_exprs(
            status=first_matching_reason("ok", **_ROUTE_REJECT_RULES),
            entry_id="IF(status = 'ok', entry_id, NULL)",
            exit_id="IF(status = 'ok', exit_id, NULL)",
        ),
    )


def filter_used_paths(materialized_boardings: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the paths used by at least one trip.

    The number of distinct path IDs is bounded by `paths` regardless of trip volume, so they can be
    broadcast whenever `paths` can.
    """
    used_path_ids = materialized_boardings.select("path_id").distinct()
    return paths.join(
        F.broadcast(used_path_ids) if fits_broadcast(paths) else used_path_ids,
        "path_id",
        "left_semi",
    )


def with_section(boardings: DataFrame, sections: DataFrame) -> DataFrame:
    """Look up `section_code` by `boarding_id` and `direction`; later sections override earlier ones.

    Each line has only 100 possible IDs, so ranges are exploded to allow an equi-join.
    """
    platforms = (
        sections.selectExpr(
            "*", "explode(sequence(100L * metro_line, 100L * metro_line + 99)) AS id"
        )
        .where("metro_line BETWEEN 0 AND 99 AND id BETWEEN id_from AND id_to")
        .groupBy(
            *aliased_columns(boarding_id=pad_station_id("string(id)")), "direction"
        )
        .agg(*aliased_columns(section_code="max_by(section_code, row_no)"))
    )
    return boardings.join(
        broadcast_if_small(platforms), ["boarding_id", "direction"], "left"
    )


def with_headway(boardings: DataFrame, headways: DataFrame) -> DataFrame:
    """Derive `day_class` and `service_slot` from `in_ts`, then add the section's headway and expected wait."""
    return (
        boardings.selectExpr(
            "*",
            *aliased_exprs(
                day_class=day_class("in_ts"), service_slot=service_slot("in_ts")
            ),
        )
        .join(
            broadcast_if_small(headways),
            ["day_class", "service_slot", "section_code"],
            "left",
        )
        .transform(derive, wait_minutes=expected_wait("coalesce(headway_minutes, 0)"))
    )


def _with_first_platform(route_map: RouteMap, sections: DataFrame) -> DataFrame:
    """Return paths with their initial `direction` and section, and any path-level reject reason in `obstacle`."""
    # A boolean array indexed by four-digit station ID validates paths without exploding them.
    known_ids = route_map.stations.selectExpr("collect_list(int(station_id)) AS ids")
    station_mask = known_ids.selectExpr(
        "transform(sequence(0, 9999), id -> array_contains(ids, id))"
    ).scalar()
    reason_expr = first_matching_reason(
        same_name=f"{station_name('origin_key')} = {station_name('dest_key')}",
        short_path="size(station_ids) < 2",
        unknown_station_on_path="size(unknown_ids) > 0",
        no_section="boarding_id IS NOT NULL AND section_code IS NULL",
    )
    direction = travel_direction("entry_id", "second_id", route_map.ring_seams)
    return (
        _with_endpoints(route_map.paths)
        .selectExpr(
            "*",
            *aliased_exprs(
                second_id="get(station_ids, 1)",
                boarding_id=f"IF({is_same_line('entry_id', 'second_id')}, entry_id, NULL)",
                direction=f"IF(boarding_id IS NULL, {UP}, {direction})",
            ),
        )
        .transform(with_section, sections)
        .withColumn("is_station", station_mask)
        .selectExpr(
            *_ROUTE_COLUMNS,
            "direction",
            "section_code",
            *aliased_exprs(
                unknown_ids="filter(station_ids, id -> NOT is_station[int(id)])",
                obstacle=reason_expr,
            ),
        )
    )


def board_trips(
    trips: DataFrame,
    route_map: RouteMap,
    timetable: Timetable,
    *,
    store: Sequence[str] = (),
) -> ValidationResult:
    """Validate trips against the route map and timetable, adding their initial `direction` and `wait_minutes`.

    A trip that starts with a transfer has no boarding at its first station, so it gets direction `UP`
    and zero wait. Trips between two lines of the same interchange involve no ride and are rejected.
    Rejects list any keys absent from the reference data in `missing`. See `route_trips` for `store`.
    """
    paths = _with_first_platform(route_map, timetable.sections)
    no_headway_expr = first_matching_reason(
        no_headway="section_code IS NOT NULL AND headway_minutes IS NULL"
    )
    flagged_trips = with_headway(
        with_path(trips, route_map.stations, paths), timetable.headways
    ).selectExpr(
        *trips.columns,
        *_ROUTE_COLUMNS,
        *WAIT_COLUMNS,
        f"coalesce({first_matching_reason(**_ROUTE_REJECT_RULES)}, obstacle, {no_headway_expr}) AS reason",
        f"{_MISSING_SQL} AS missing",
    )
    boardings, rejects = _split_rejects(
        flagged_trips, [*trips.columns, "missing"], store
    )
    return ValidationResult(boardings.drop("missing"), rejects)
