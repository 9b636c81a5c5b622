"""Tests for bus route inference and stop reachability, using synthetic events and the city dataset."""

import random
from itertools import pairwise, permutations

import pytest

from tests.event_log import logged_work
from tests.support import assert_same_rows, at, frame, collect_sorted_rows, run_sql
from wayfare.models.stop_order import (
    count_stop_transitions,
    find_max_weight_path,
    learn_stop_order,
)
from wayfare.operators.bus.reach import hourly_reach
from wayfare.operators.graph.earliest_arrivals import earliest_arrivals
from wayfare.plans.bus.products import bus_route_recovery, read_route_stops
from wayfare.sources.side_files import format_route_lines

EVENTS_SCHEMA = "seq bigint, line_id string, vehicle_id string, direction int, stop_name string, ts timestamp_ntz"
LINKS_SCHEMA = (
    "from_stop string, to_stop string, depart_ts timestamp_ntz, link_seconds bigint"
)
ROUTE_STOPS_SCHEMA = "line_id string, direction int, stop_name string, stop_no int"

MOVES_SQL = """
SELECT line_id, direction, stop_name, next_name, count(*) AS moves
FROM (
    SELECT *, lead(stop_name) OVER bus AS next_name, lead(direction) OVER bus AS next_way, lead(ts) OVER bus AS next_ts
    FROM valid_bus_events WHERE stop_name <> '' WINDOW bus AS (PARTITION BY line_id, vehicle_id ORDER BY ts, seq)
)
WHERE next_name <> stop_name AND next_way = direction AND date_diff('second', ts, next_ts) < 3600 GROUP BY ALL
"""


def collect_hourly_reach(spark, *links):
    return collect_sorted_rows(
        hourly_reach(
            frame(
                spark,
                LINKS_SCHEMA,
                [(src, dst, at(time), seconds) for src, dst, time, seconds in links],
            )
        )
    )


def test_transitions_skip_unnamed_stops_and_break_on_direction_change_or_hour_gap(
    spark,
):
    reports = [
        (1, "A", "08:00"),
        (1, "A", "08:01"),
        (1, "", "08:02"),
        (1, None, "08:03"),
        (1, "B", "08:04"),
    ]
    reports += [(1, "C", "09:04"), (1, "D", "10:03:59"), (2, "C", "10:05")]
    events_df = frame(
        spark,
        EVENTS_SCHEMA,
        [
            (seq, "7", "x", direction, stop, at(ts))
            for seq, (direction, stop, ts) in enumerate(reports)
        ],
    )
    assert collect_sorted_rows(learn_stop_order(count_stop_transitions(events_df))) == [
        ("7", 1, "A", 1, 1, 1),
        ("7", 1, "B", 0, 2, 0),
        ("7", 1, "C", 1, None, 0),
        ("7", 1, "D", 0, None, 0),
    ]
    assert learn_stop_order(count_stop_transitions(events_df.limit(0))).isEmpty()


def test_max_weight_path_skips_spur_and_breaks_cycle_at_lightest_edge():
    graph_with_spur = {
        ("A", "B"): 9,
        ("B", "S"): 10,
        ("S", "B"): 10,
        ("B", "C"): 9,
        ("C", "D"): 9,
        ("O", "A"): 9,
    }
    assert find_max_weight_path(graph_with_spur) == tuple("OABCD")
    assert find_max_weight_path({("A", "B"): 5, ("B", "C"): 2, ("C", "A"): 5}) == tuple(
        "CAB"
    )


@pytest.mark.parametrize("seed", range(10))
def test_max_weight_path_matches_brute_force_regardless_of_edge_order(seed):
    rng = random.Random(seed)
    edge_weights = {
        edge: rng.randint(1, 9)
        for edge in rng.sample(list(permutations("ABCDEF", 2)), 12)
    }
    paths = (path for length in range(2, 7) for path in permutations("ABCDEF", length))
    path_weights = {
        path: sum(map(edge_weights.get, pairwise(path)))
        for path in paths
        if set(pairwise(path)) <= set(edge_weights)
    }
    assert path_weights[find_max_weight_path(edge_weights)] == max(
        path_weights.values()
    )
    assert find_max_weight_path(
        dict(reversed(edge_weights.items()))
    ) == find_max_weight_path(edge_weights)


def test_learned_routes_match_transition_counts_and_round_trip_through_route_file(
    spark, city, tmp_path
):
    stops_df = bus_route_recovery(spark, city, str(tmp_path))
    expected_sql = f"""
        WITH moves AS ({MOVES_SQL}), ends AS (
            SELECT line_id, direction, stop_name FROM moves UNION SELECT line_id, direction, next_name FROM moves
        ), ordered AS (
            SELECT *, lead(stop_name) OVER (PARTITION BY line_id, direction ORDER BY stop_no) AS follower,
                   row_number() OVER (PARTITION BY line_id, direction ORDER BY stop_no)::INT AS place
            FROM learned WHERE stop_no IS NOT NULL
        )
        SELECT line_id, direction, stop_name, coalesce(max(moves), 0) AS top_moves, place AS stop_no,
               coalesce(max(moves) FILTER (next_name = follower), if(max(follower) IS NULL, 0, NULL)) AS route_moves
        FROM ends LEFT JOIN moves USING (line_id, direction, stop_name)
        LEFT JOIN ordered USING (line_id, direction, stop_name) GROUP BY ALL
    """
    assert_same_rows(stops_df, run_sql(expected_sql, city, learned=stops_df.toArrow()))
    assert stops_df.selectExpr("sum(route_moves) / sum(top_moves)").first()[0] >= 0.9
    reloaded_df = read_route_stops(spark, str(tmp_path), raw=True)
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(
        stops_df.where("stop_no IS NOT NULL"), *reloaded_df.columns
    )


def test_splitting_hot_keys_does_not_change_routes(spark, slicing_spark, town):
    assert_same_rows(
        bus_route_recovery(slicing_spark, town), bus_route_recovery(spark, town)
    )


def test_rejects_stop_names_containing_route_file_delimiters(spark):
    stops = [
        ("7", 1, name, stop_no)
        for stop_no, name in enumerate(["Z", "a,b", "c:d", "e\n", " A"], 1)
    ]
    lines_df, rejected_df = format_route_lines(frame(spark, ROUTE_STOPS_SCHEMA, stops))
    assert collect_sorted_rows(lines_df) == [("7,1:Z, A",)]
    assert collect_sorted_rows(rejected_df, "stop_no", "reason") == [
        (stop_no, "unwritable_name") for stop_no in (2, 3, 4)
    ]


def test_reach_allows_instant_transfers_but_not_missed_or_next_hour_departures(spark):
    links = [
        ("A", "B", "08:00", 600),
        ("A", "B", "08:01", 240),
        ("B", "C", "08:05", 0),
        ("C", "A", "08:05", 60),
    ]
    links += [
        ("B", "D", "08:04:59", 1),
        ("C", "E", "08:59", 60),
        ("C", "B", "08:05", 0),
        ("A", "B", "08:01", 240),
    ]
    assert collect_hourly_reach(spark, *links, ("C", "E", "09:00", 30)) == [
        (at("08:00"), "A", 2, 300.0),
        (at("08:00"), "B", 3, 320.0),
        (at("08:00"), "C", 2, 330.0),
        (at("09:00"), "C", 1, 30.0),
    ]
    assert collect_hourly_reach(spark) == []


def test_faster_multi_hop_path_enables_onward_connections(spark):
    detour = [(src, dst, "08:00", 0) for src, dst in pairwise("A123456789B")]
    rows = collect_hourly_reach(
        spark, ("A", "B", "08:00", 900), ("B", "C", "08:01", 50), *detour
    )
    assert (at("08:00"), "A", 11, 10.0) in rows


def test_reachable_stop_pairs_are_not_materialized_or_shuffled(spark, tmp_path):
    links = [(str(stop), str(stop + 1), f"08:00:{stop:02d}", 1) for stop in range(40)]
    with logged_work(spark, tmp_path / "log") as metrics:
        rows = collect_hourly_reach(spark, *links)
    assert sum(
        row[2] for row in rows
    ) == 820 and metrics.shuffled + metrics.written < 5 * len(links)


@pytest.mark.parametrize("block_sources", [3, 100])
def test_earliest_arrivals_match_brute_force_relaxation(spark, block_sources):
    rng = random.Random(1)
    timetable = [
        (
            rng.randrange(2),
            *rng.choices("abcdefghijklmnopqrst", k=2),
            departs,
            departs + rng.choice([0, 0, 1, 5]),
        )
        for departs in rng.choices(range(8), k=150)
    ]
    earliest = {(period, src, src): 0 for period, src, *_ in timetable}
    for period, origin, _ in list(earliest):
        for connection_period, src, dst, departs, arrives in timetable * 20:
            if (
                connection_period == period
                and earliest.get((period, origin, src), 99) <= departs
            ):
                earliest[period, origin, dst] = min(
                    earliest.get((period, origin, dst), 99), arrives
                )
    connections_df = frame(
        spark,
        "period bigint, src string, dst string, departs bigint, arrives bigint",
        timetable,
    )
    assert collect_sorted_rows(
        earliest_arrivals(connections_df, block_sources)
    ) == sorted((*key, time) for key, time in earliest.items())
