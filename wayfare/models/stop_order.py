"""Infer each route's stop order from observed stop-to-stop transitions.

The feed is first aggregated to one count per route and stop pair. Routes are then solved independently
in parallel, and each route's input size depends on its number of stops rather than its traffic.
"""

from collections import defaultdict
from collections.abc import Mapping
from heapq import nsmallest
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from wayfare.functions.columns import aliased_columns
from wayfare.operators.bus.events import BUS_KEY, ROUTE_KEY
from wayfare.operators.bus.service import MAX_EVENT_GAP_SECONDS
from wayfare.operators.ordered import prepare_ordered_scan, previous
from wayfare.operators.sizing import task_count
from wayfare.session import register_pickle_by_value

register_pickle_by_value(__name__)

_STOP_ORDER_SCHEMA = "line_id string, direction int, stop_name string, top_moves bigint, stop_no int, route_moves bigint"


def count_stop_transitions(valid_events: DataFrame) -> DataFrame:
    """Count `from_stop` to `to_stop` transitions per route.

    A transition is two consecutive events of one bus at different stops, in the same direction and
    less than `MAX_EVENT_GAP_SECONDS` apart.
    """
    events = prepare_ordered_scan(
        valid_events.where("stop_name != ''").drop("is_arrival"), BUS_KEY
    )
    return (
        events.scan(before=previous("struct(direction, stop_name, ts)"))
        .rows.where("direction = before.direction AND stop_name != before.stop_name")
        .where(f"bigint(ts - before.ts) < {MAX_EVENT_GAP_SECONDS}")
        .groupBy(
            *ROUTE_KEY,
            *aliased_columns(from_stop="before.stop_name", to_stop="stop_name"),
        )
        .agg(*aliased_columns(moves="count(*)"))
    )


def find_max_weight_path(
    transitions: Mapping[tuple[str, str], int], beam_width: int = 4
) -> tuple[str, ...]:
    """Approximate the simple path with the highest total transition count using beam search.

    The search starts from every stop and keeps the top `beam_width` paths per length and last stop.
    A greedy search would get stuck in the first spur, where a bus returns to a stop it has already
    visited. Ties are broken lexicographically by stop name.
    """
    adjacency = defaultdict(list)
    for (from_stop, to_stop), count in transitions.items():
        adjacency[from_stop].append((to_stop, count))
    best = (0, ())
    paths = [(0, (stop,)) for stop in adjacency]
    while paths:
        best, candidates_by_end = min(best, *paths), defaultdict(list)
        for cost, stops in paths:
            visited = set(stops)
            for stop, count in adjacency.get(stops[-1], ()):
                if stop not in visited:
                    candidates_by_end[stop].append((cost - count, stops))
        paths = [
            (cost, (*stops, end))
            for end, candidates in candidates_by_end.items()
            for cost, stops in nsmallest(beam_width, candidates)
        ]
    return best[1]


def _order_route_stops(counts: pa.Table) -> pa.Table:
    transitions = {
        (row["from_stop"], row["to_stop"]): row["moves"] for row in counts.to_pylist()
    }
    max_counts = {stop: 0 for pair in transitions for stop in pair}
    for (stop, _), count in transitions.items():
        max_counts[stop] = max(max_counts[stop], count)
    route = find_max_weight_path(transitions)
    stop_numbers = {stop: number for number, stop in enumerate(route, 1)}
    route_counts = {pair[0]: transitions[pair] for pair in pairwise(route)}
    return pa.table(
        {
            **{name: pa.repeat(counts[name][0], len(max_counts)) for name in ROUTE_KEY},
            "stop_name": list(max_counts),
            "top_moves": list(max_counts.values()),
            "stop_no": pa.array(map(stop_numbers.get, max_counts), pa.int32()),
            "route_moves": [route_counts.get(stop, 0) for stop in max_counts],
        }
    )


def learn_stop_order(transitions: DataFrame) -> DataFrame:
    """Infer stop order from the output of `count_stop_transitions`, returning one row per route and stop.

    `stop_no` starts at 1 and is null for stops not on the inferred route. `route_moves` counts
    transitions to the route's next stop and `top_moves` those to the most frequent next stop, so
    their ratio measures how well a single order fits the line.
    """
    by_route = transitions.repartition(task_count(transitions), *ROUTE_KEY).groupBy(
        *ROUTE_KEY
    )
    return by_route.applyInArrow(_order_route_stops, _STOP_ORDER_SCHEMA)
