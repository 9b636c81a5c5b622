"""Link travel times, measured from a bus's departure at one stop to its arrival at the next."""

from pyspark.sql import DataFrame

from wayfare.functions.clock import day_class, period_index
from wayfare.functions.columns import (
    aliased_exprs,
    derive,
    first_matching_reason,
    aliased_columns,
)
from wayfare.operators.bus.events import (
    BUS_KEY,
    off_route,
    validate_bus_events,
    with_stop_no,
)
from wayfare.operators.lookup import lookup_join
from wayfare.operators.ordered import Ordered, prepare_ordered_scan, latest, row_number
from wayfare.operators.quantiles import duration_histogram, mean, median, quantile
from wayfare.storage import materialize

LINK_SCHEMA = (
    "link_id bigint, line_id string, vehicle_id string, direction int, from_no int, "
    "from_stop string, to_stop string, depart_ts timestamp_ntz, link_seconds bigint"
)
STREET_KEY = ("from_stop", "to_stop")

# Reasons an event does not produce a link, in priority order.
_LINK_REJECT_RULES = {
    "departure": "NOT is_arrival",
    "no_departure": "departure IS NULL OR departure.stop_no = 0 OR departure.stop_name = ''",
    "other_direction": "departure.direction != direction",
    "not_next_stop": "stop_no != departure.stop_no + 1",
}
_IS_LINK = " AND ".join(
    f"NOT ({condition})" for condition in _LINK_REJECT_RULES.values()
)
_LINK_COLUMNS = (
    "seq AS link_id",
    *BUS_KEY,
    "direction",
    "departure.stop_no AS from_no",
    "departure.stop_name AS from_stop",
    "stop_name AS to_stop",
    "departure.ts AS depart_ts",
    "bigint(ts - departure.ts) AS link_seconds",
)


def with_last_departure(events: Ordered, *extra_fields: str) -> DataFrame:
    """Add `departure`, the bus's latest departure as of each event. It never expires and arrivals do not reset it."""
    fields = ", ".join(["direction", "stop_no", "stop_name", "ts", *extra_fields])
    return events.scan(departure=latest(f"IF(is_arrival, NULL, struct({fields}))")).rows


def make_links(matched_events: DataFrame) -> DataFrame:
    """Build one link per arrival at the stop after the bus's latest departure, keyed by the arrival's `seq`."""
    return (
        with_last_departure(prepare_ordered_scan(matched_events, BUS_KEY))
        .where(_IS_LINK)
        .selectExpr(*_LINK_COLUMNS)
    )


def rebuild_links(matched_events: DataFrame) -> DataFrame:
    """Rebuild ordered links from loaded and late events. Events flagged `is_late` sort last within each second."""
    events = prepare_ordered_scan(
        matched_events, BUS_KEY, ["ts", "is_late", "seq"], costly=True
    )
    links = (
        with_last_departure(events)
        .where(_IS_LINK)
        .selectExpr(*_LINK_COLUMNS, "is_late AS late_arrival")
    )
    return order_links(links, "late_arrival")


def compute_link_changes(events: Ordered) -> DataFrame:
    """Return links inserted or updated by `is_new` events, plus links they may invalidate, flagged `removed`."""
    return (
        with_last_departure(events, "is_new")
        .where(f"IF(is_new, {_IS_LINK}, is_arrival AND departure.is_new)")
        .selectExpr(*_LINK_COLUMNS, f"NOT ({_IS_LINK}) AS removed")
    )


def order_links(links: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add `line_pos`, the row number within each line, ordered by direction, stop and departure time."""
    by_line = prepare_ordered_scan(
        links,
        ["line_id"],
        ["direction", "from_no", "depart_ts", *tiebreakers, "link_id"],
        costly=True,
    )
    return by_line.scan(line_pos=row_number()).rows


def audit_events(raw_events: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Count events by line and outcome: either a link or the reason no link was produced."""
    valid, invalid = validate_bus_events(raw_events)
    matched = with_last_departure(
        prepare_ordered_scan(with_stop_no(valid, route_stops), BUS_KEY)
    )
    return (
        matched.selectExpr(
            "line_id",
            *aliased_exprs(outcome=first_matching_reason("link", **_LINK_REJECT_RULES)),
        )
        .unionByName(
            off_route(valid, route_stops).selectExpr(
                "line_id", "'unknown_stop' AS outcome"
            )
        )
        .unionByName(
            invalid.selectExpr("nvl(line_id, '') AS line_id", "'invalid' AS outcome")
        )
        .groupBy("line_id", "outcome")
        .agg(*aliased_columns(event_count="count(*)"))
    )


def profile_links(links: DataFrame) -> DataFrame:
    """Compute each link's mean, median and 90th percentile travel time by day class and departure hour."""
    keys = ["line_id", "direction", *STREET_KEY, "day_class", "hour_of_day", "from_no"]
    bucketed_links = derive(
        links, day_class=day_class("depart_ts"), hour_of_day="hour(depart_ts)"
    )
    return (
        duration_histogram(bucketed_links, keys, "link_seconds")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                links="sum(frequency)",
                mean_seconds=mean("link_seconds"),
                p50_seconds=quantile("link_seconds", 50),
                p90_seconds=quantile("link_seconds", 90),
            )
        )
    )


def find_delay_incidents(
    links: DataFrame, min_links: int = 5, factor: float = 2, window_seconds: int = 900
) -> DataFrame:
    """Find links taking over `factor` times their street's median, and flag delays shared with another bus."""
    links = materialize(links.drop("direction", "from_no"))
    street_medians = (
        duration_histogram(links, STREET_KEY, "link_seconds")
        .where(f"group_size >= {min_links}")
        .groupBy(*STREET_KEY)
        .agg(*aliased_columns(usual_seconds=median("link_seconds")))
    )
    delayed = materialize(
        lookup_join(links, street_medians, STREET_KEY)
        .where(f"link_seconds > {factor} * usual_seconds")
        .transform(derive, period=period_index("depart_ts", window_seconds))
    )
    min_gap_seconds = "bigint(least(depart_ts - other_before, other_after - depart_ts))"
    return lookup_join(
        delayed, _summarize_delayed_buses(delayed), [*STREET_KEY, "period"]
    ).selectExpr(
        "link_id",
        "line_id",
        *STREET_KEY,
        "depart_ts",
        "link_seconds",
        "usual_seconds",
        *aliased_exprs(
            is_shared=f"(buses > 1 OR {min_gap_seconds} <= {window_seconds}) IS TRUE"
        ),
    )


def _summarize_delayed_buses(delayed: DataFrame) -> DataFrame:
    """Count delayed `buses` per street and period, and find other buses' nearest departures in adjacent periods.

    Two buses in the same period are always within the time window, so only single-bus periods need
    the adjacent ones. Comparing each bus with two aggregates avoids a pairwise self-join of links.
    """
    per_bus = delayed.groupBy(
        *STREET_KEY, "period", *aliased_columns(bus="struct(line_id, vehicle_id)")
    ).agg(*aliased_columns(earliest="min(depart_ts)", latest="max(depart_ts)"))
    periods = per_bus.groupBy(*STREET_KEY, "period").agg(
        *aliased_columns(buses="count(*)", own_bus="min(bus)")
    )
    adjacent = per_bus.selectExpr("*", "explode(array(-1, 1)) AS side").transform(
        derive, period="period - side"
    )
    return (
        periods.join(adjacent, [*STREET_KEY, "period"], "left")
        .groupBy(*STREET_KEY, "period", "buses")
        .agg(
            *aliased_columns(
                other_before="max(latest) FILTER (WHERE side = -1 AND bus != own_bus)",
                other_after="min(earliest) FILTER (WHERE side = 1 AND bus != own_bus)",
            )
        )
    )
