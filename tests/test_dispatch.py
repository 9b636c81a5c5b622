"""Tests comparing fleet sizing and rebalancing against exact solutions. The dense rides are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import at, frame, run_sql, run_concurrently
from wayfare.operators.taxi import fleet
from wayfare.operators.taxi.fleet import augment_matching, chain_duties
from wayfare.operators.taxi.rebalancing import solve_min_cost_flow
from wayfare.plans.taxi.reports import taxi_minimum_fleet, taxi_rebalancing_plan

RIDES_SCHEMA = (
    "ride_id bigint, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
    "pickup_lon double, pickup_lat double, dropoff_lon double, dropoff_lat double"
)
deterministic_settings = settings(
    deadline=None, max_examples=200, derandomize=True, database=None
)


def max_matching_size(adjacency):
    """Return the maximum matching size, computed as the rank of the Edmonds matrix with random entries."""
    return (
        np.linalg.matrix_rank(
            adjacency * np.random.default_rng(0).uniform(1, 2, adjacency.shape)
        )
        if adjacency.size
        else 0
    )


def build_compatibility_matrix(rides):
    """Return a boolean matrix where `[i, j]` is true if ride j can follow ride i."""
    columns = {name: rides[name].to_numpy() for name in rides.column_names}
    lon, lat = (
        np.radians(columns[f"dropoff_{axis}"])[:, None] for axis in ("lon", "lat")
    )
    to_lon, to_lat = (np.radians(columns[f"pickup_{axis}"]) for axis in ("lon", "lat"))
    haversine = (
        np.sin((to_lat - lat) / 2) ** 2
        + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
    )
    gaps = (columns["pickup_ts"] - columns["dropoff_ts"][:, None]) / np.timedelta64(
        1, "s"
    )
    return (
        (gaps > 0)
        & (gaps <= 900)
        & (2 * 6371 * np.arcsin(np.sqrt(haversine)) <= 20 * gaps / 3600)
    )


def make_dense_rides():
    rng = random.Random(0)
    for ride_id in range(1500):
        pickup_ts = at("22:00") + timedelta(seconds=rng.randrange(6 * 3600))
        coords = [rng.gauss(centre, 0.03) for centre in (121, 31, 121, 31)]
        yield ride_id, pickup_ts, pickup_ts + timedelta(
            seconds=rng.randrange(1500)
        ), *coords


@pytest.fixture(scope="module")
def outcomes(spark, city):
    dense_df = frame(spark, RIDES_SCHEMA, list(make_dense_rides()))
    empty_df = frame(spark, RIDES_SCHEMA, [])
    jobs = {
        "split periods": lambda: (
            dense_df.toArrow(),
            chain_duties(dense_df, block_slots=500).collect(),
        ),
        "city": lambda: (
            run_sql("FROM taxi_rides", city),
            taxi_minimum_fleet(spark, city).collect(),
        ),
        "no rides": lambda: (empty_df.toArrow(), chain_duties(empty_df).collect()),
        "moves": lambda: taxi_rebalancing_plan(spark, city).collect(),
    }
    return run_concurrently(lambda name: jobs[name](), jobs)


@deterministic_settings
@given(st.lists(st.sets(st.integers(0, 7), max_size=3), max_size=9))
def test_augment_matching_returns_maximum_matching(successor_sets):
    bitmasks = [
        sum(1 << right for right in successors) for successors in successor_sets
    ]
    matching = augment_matching(bitmasks, augment_matching(bitmasks[:3], {}))
    assert all(right in successor_sets[left] for left, right in matching.items())
    adjacency = np.array(
        [[right in successors for right in range(8)] for successors in successor_sets]
    )
    assert len(set(matching.values())) == len(matching) == max_matching_size(adjacency)


def test_successor_bitmasks_are_exact_with_few_great_circle_computations(monkeypatch):
    column_names = [field.split()[0] for field in RIDES_SCHEMA.split(", ")]
    rides = pa.table(list(map(list, zip(*make_dense_rides()))), column_names).sort_by(
        "pickup_ts"
    )
    expected = [
        sum(1 << int(right) for right in np.flatnonzero(row))
        for row in build_compatibility_matrix(rides)
    ]

    def build_endpoints(prefix):
        lon, lat = (
            np.radians(rides[f"{prefix}_{axis}"].to_numpy()) for axis in ("lon", "lat")
        )
        xyz = 6371 * np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        seconds = rides[f"{prefix}_ts"].to_numpy().astype("datetime64[s]").astype(int)
        return pa.StructArray.from_arrays([seconds, *xyz], ["second", *"xyz"])

    call_sizes, original_arcsin = [], np.arcsin
    monkeypatch.setattr(
        np,
        "arcsin",
        lambda values: call_sizes.append(values.size) or original_arcsin(values),
    )
    assert (
        fleet._build_successor_bitmasks(
            build_endpoints("dropoff"), build_endpoints("pickup"), fleet.ReachLimits()
        )
        == expected
    )
    assert (
        sum(call_sizes) < len(rides) < sum(bitmask.bit_count() for bitmask in expected)
    )


@pytest.mark.parametrize("case", ["city", "split periods", "no rides"])
def test_duties_are_valid_chains_with_near_optimal_count(outcomes, case):
    rides, rows = outcomes[case].result()
    ride_index = {
        ride_id: idx for idx, ride_id in enumerate(rides["ride_id"].to_pylist())
    }
    compatible = build_compatibility_matrix(rides)
    duties = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.ride_no):
        duties[row.duty_id].append(row.ride_id)
        assert (
            row.ride_no == len(duties[row.duty_id])
            and duties[row.duty_id][0] == row.duty_id
        )
    assert sorted(row.ride_id for row in rows) == sorted(ride_index)
    assert all(
        compatible[ride_index[prev_id], ride_index[next_id]]
        for duty in duties.values()
        for prev_id, next_id in pairwise(duty)
    )
    assert len(duties) <= 1.05 * (len(rides) - max_matching_size(compatible))


@deterministic_settings
@given(
    *[
        st.lists(
            st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(1, 2)),
            min_size=1,
            max_size=3,
        )
    ]
    * 2
)
def test_min_cost_flow_matches_brute_force_assignment(sources, sinks):
    sources = np.array(sources)
    sinks = np.array(sinks)
    costs = np.abs(sources[:, None, :2] - sinks[:, :2]).sum(axis=2)
    flows, unit_costs = solve_min_cost_flow(
        sources[:, 2], sinks[:, 2], costs
    ), costs.repeat(sources[:, 2], 0).repeat(sinks[:, 2], 1)
    unit_costs = unit_costs if len(unit_costs) <= len(unit_costs.T) else unit_costs.T
    min_cost = min(
        unit_costs[range(len(unit_costs)), assignment].sum()
        for assignment in permutations(range(len(unit_costs.T)), len(unit_costs))
    )
    assert ((flows * costs).sum(), flows.sum()) == (min_cost, len(unit_costs))


def has_negative_cycle(balances, moves):
    """Check the plan's residual network for a negative cycle using Floyd-Warshall. Only an optimal plan has none."""
    node_index = {
        node: idx for idx, node in enumerate([*balances, "surplus", "shortage"])
    }
    costs = np.full((len(node_index), len(node_index)), np.inf)
    cell_flow = Counter()
    for src, dst, taxis, distance in moves:
        costs[node_index[dst], node_index[src]] = -distance
        cell_flow.update({src: taxis, dst: taxis})
    for cell, balance in balances.items():
        edge = (
            (node_index["surplus"], node_index[cell])
            if balance > 0
            else (node_index[cell], node_index["shortage"])
        )
        costs[edge], costs[edge[::-1]] = (
            0 if residual > 0 else np.inf
            for residual in (abs(balance) - cell_flow[cell], cell_flow[cell])
        )
        assert cell_flow[cell] <= abs(balance)
        for sink in (other for other in balances if balance > 0 > balances[other]):
            costs[node_index[cell], node_index[sink]] = abs(cell[0] - sink[0]) + abs(
                cell[1] - sink[1]
            )
    for via in range(len(node_index)):
        costs = np.minimum(costs, costs[:, via, None] + costs[via])
    return (np.diag(costs) < 0).any()


def test_hourly_rebalancing_plan_is_min_cost_max_flow(outcomes, city):
    balances = defaultdict(dict)
    moves = defaultdict(list)
    hourly_sql = "SELECT date_trunc('hour', bucket_ts), cell_x, cell_y, sum(dropoffs - pickups)::INT FROM taxi_cell_stats"
    for hour, x, y, balance in zip(
        *run_sql(f"{hourly_sql} GROUP BY ALL", city).to_pydict().values()
    ):
        balances[hour][x, y] = balance
    for hour, from_x, from_y, to_x, to_y, taxis, distance in outcomes["moves"].result():
        assert balances[hour][from_x, from_y] >= taxis > 0 > balances[hour][to_x, to_y]
        assert distance == abs(from_x - to_x) + abs(from_y - to_y)
        moves[hour].append(((from_x, from_y), (to_x, to_y), taxis, distance))
    assert moves
    for hour, cell_balances in balances.items():
        totals = (
            sum(max(sign * balance, 0) for balance in cell_balances.values())
            for sign in (1, -1)
        )
        assert sum(move[2] for move in moves[hour]) == min(
            totals
        ) and not has_negative_cycle(cell_balances, moves[hour])
