"""Validate bus stop events and match them to route stops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import (
    aliased_exprs,
    derive,
    first_matching_reason,
    aliased_columns,
)
from wayfare.functions.text import does_not_match
from wayfare.operators.checked import ValidationResult, check
from wayfare.operators.sizing import broadcast_if_small

# Raw feed values for arrival and departure, and for directions 1 (up) and 2 (down).
ARRIVING, LEAVING = "进站", "出站"
GOING_UP, GOING_DOWN = "上行", "下行"

# A vehicle id is unique only within a line.
BUS_KEY = ("line_id", "vehicle_id")
ROUTE_KEY = ("line_id", "direction")
STOP_KEY = (*ROUTE_KEY, "stop_name")


def event_encoding_exprs() -> dict[str, str]:
    """Return SQL expressions that map raw feed values to `is_arrival` and `direction`, or null if unrecognized."""
    return {
        "is_arrival": f"CASE event_word WHEN '{ARRIVING}' THEN true WHEN '{LEAVING}' THEN false END",
        "direction": f"CASE direction_word WHEN '{GOING_UP}' THEN 1 WHEN '{GOING_DOWN}' THEN 2 END",
    }


def event_validation_rules() -> dict[str, str]:
    """Return the rejection rules for an event's line, type, direction and timestamp, in priority order."""
    return {
        "bad_line": does_not_match("line_id", "[0-9]+"),
        "bad_event": "is_arrival IS NULL",
        "bad_direction": "direction IS NULL",
        "bad_time": "ts IS NULL",
    }


def validate_bus_events(events: DataFrame) -> ValidationResult:
    """Split events into valid rows, with type and direction encoded, and rejected rows with their raw values."""
    encoding_exprs = event_encoding_exprs()
    valid, rejects = check(
        derive(events, **encoding_exprs),
        no_id="vehicle_id IS NULL",
        **event_validation_rules(),
    )
    return ValidationResult(
        valid.drop("event_word", "direction_word"), rejects.drop(*encoding_exprs)
    )


def filter_lines(events: DataFrame, line_ids: Sequence[str]) -> DataFrame:
    """Filter events to the given line ids, compared as strings."""
    return events.where(F.col("line_id").isin(*line_ids))


def with_stop_no(events: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Inner join events to their route's stops to add `stop_no`. Only matched events are used in links and runs."""
    return events.join(broadcast_if_small(route_stops), list(STOP_KEY))


def off_route(events: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Return the events with no matching route stop, which `with_stop_no` drops."""
    return events.join(broadcast_if_small(route_stops), list(STOP_KEY), "left_anti")


def find_unknown_stops(events: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Return reported stops that are missing from their route, with the likely `reason` and usage statistics."""
    routes = route_stops.selectExpr(*ROUTE_KEY, "true AS has_route").distinct()
    reverse_stops = route_stops.selectExpr(
        "line_id", "3 - direction AS direction", "stop_name", "true AS on_way_back"
    )
    usage_aggs = {
        "event_count": "count(*)",
        "vehicles": "count(DISTINCT vehicle_id)",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
    }
    reason_expr = first_matching_reason(
        "off_route", no_route="has_route IS NULL", other_direction="on_way_back"
    )
    return (
        off_route(events.where("stop_name IS NOT NULL"), route_stops)
        .groupBy(*STOP_KEY)
        .agg(*aliased_columns(**usage_aggs))
        .join(broadcast_if_small(routes), list(ROUTE_KEY), "left")
        .join(broadcast_if_small(reverse_stops), list(STOP_KEY), "left")
        .selectExpr(*STOP_KEY, *aliased_exprs(reason=reason_expr), *usage_aggs)
    )
