import os
import random
from collections import defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from tests.support import frame, collect_sorted_rows, run_sql
from wayfare.operators.graph.bisection import find_self_contained_regions
from wayfare.operators.graph.communities import find_communities
from wayfare.operators.graph.components import with_components
from wayfare.operators.graph.pagerank import pagerank
from wayfare.operators.graph.shortest_paths import shortest_paths
from wayfare.plans.metro.reports import (
    metro_closure_impact,
    metro_quickest_paths,
    signposted_path_audit,
)
from wayfare.plans.taxi.reports import travel_regions
from wayfare.session import using_settings

WEIGHTED_EDGES_SCHEMA = "src bigint, dst bigint, weight bigint"


def group_nodes_by_label(labelled_nodes):
    groups = defaultdict(set)
    for node, label in labelled_nodes:
        groups[label].add(node)
    return sorted(map(sorted, groups.values()))


def test_connected_components_of_chains_spanning_multiple_batches(spark):
    nodes = random.Random(5).sample(range(-500, 500), 200)
    chains = [nodes[:150], nodes[150:199], nodes[199:]]
    edges = [pair for chain in chains for pair in pairwise(chain)] + [
        (nodes[0], nodes[0]),
        (nodes[1], nodes[0]),
    ]
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "60"}):
        labelled_nodes = with_components(
            frame(spark, "node bigint", [(node,) for node in nodes]),
            frame(spark, "src bigint, dst bigint", edges),
        )
    assert group_nodes_by_label(collect_sorted_rows(labelled_nodes)) == sorted(
        map(sorted, chains)
    )


def test_pagerank_matches_dense_solution(spark):
    edges = [
        (0, 1, 30),
        (1, 0, 20),
        (1, 2, 1),
        (2, 3, 25),
        (3, 2, 30),
        (3, 0, 1),
        (3, 4, 4),
        (5, 4, 1),
    ]
    adjacency = np.zeros((6, 6))
    for src, dst, weight in edges:
        adjacency[src, dst] = weight
    adjacency[4] = 1
    transition_matrix = (
        0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / 6
    )
    scores = collect_sorted_rows(pagerank(frame(spark, WEIGHTED_EDGES_SCHEMA, edges)))
    assert [score for _, score in scores] == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 500)[0], abs=1e-11
    )


def test_communities_recover_cliques_joined_by_low_weight_edges(spark):
    cliques = [list(range(start, start + 6)) for start in (0, 6, 12)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)] + [
        (0, 6, 1),
        (7, 12, 1),
        (13, 1, 1),
    ]
    assert (
        group_nodes_by_label(
            collect_sorted_rows(
                find_communities(frame(spark, WEIGHTED_EDGES_SCHEMA, edges))
            )
        )
        == cliques
    )


def test_regions_are_bisected_while_both_halves_are_self_contained(spark):
    self_loops = [(1, 1, 50), (2, 2, 2), (3, 3, 2), (4, 4, 3)]
    edges = frame(
        spark,
        WEIGHTED_EDGES_SCHEMA,
        [*self_loops, (2, 3, 5), (1, 2, 6), (4, 1, 1), (5, 4, 1), (8, 9, 1)],
    )
    assert group_nodes_by_label(
        collect_sorted_rows(find_self_contained_regions(edges))
    ) == [[1], [2, 3], [4, 5], [8, 9]]
    assert (
        collect_sorted_rows(
            find_self_contained_regions(frame(spark, WEIGHTED_EDGES_SCHEMA, []))
        )
        == []
    )


def annealed_labels(excess, num_labels=12):
    """Return near-optimal community labels for the modularity matrix `excess` using simulated annealing."""
    rng = np.random.default_rng(0)
    off_diagonal = excess - np.diag(np.diag(excess))
    labels = rng.integers(num_labels, size=len(off_diagonal))
    for temperature, node in product(
        np.geomspace(3e-3, 1e-6, 300), range(len(off_diagonal))
    ):
        labels[node] = np.argmax(
            np.bincount(labels, off_diagonal[node], num_labels)
            + temperature * rng.gumbel(size=num_labels)
        )
    return labels


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_regions_are_self_contained_and_district_modularity_is_close_to_annealing(
    spark, size
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], size)
    cells = sorted(travel_regions(spark, data_dir).collect())
    cell_index = {(cell.cell_x, cell.cell_y): i for i, cell in enumerate(cells)}
    regions = np.array([cell_index[cell.region_x, cell.region_y] for cell in cells])
    districts = np.array(
        [cell_index[cell.district_x, cell.district_y] for cell in cells]
    )
    od_matrix = np.zeros((len(cells), len(cells)))
    for ride in run_sql("SELECT * FROM rides_with_cells", data_dir).to_pylist():
        od_matrix[
            cell_index[ride["from_x"], ride["from_y"]],
            cell_index[ride["to_x"], ride["to_y"]],
        ] += 1
    adjacency = od_matrix + od_matrix.T
    modularity_matrix = (
        adjacency / adjacency.sum()
        - np.outer(adjacency.sum(0), adjacency.sum(0)) / adjacency.sum() ** 2
    )
    same_region = regions[:, None] == regions
    annealed = annealed_labels(modularity_matrix)
    assert all(
        (adjacency * same_region)[regions == region].sum()
        > adjacency[regions == region].sum() / 2
        for region in set(regions)
    )
    *_, second_share, largest_share = sorted(
        np.bincount(regions, adjacency.sum(1)) / adjacency.sum()
    )
    assert 0.1 < second_share and largest_share < 0.8
    assert (
        modularity_matrix[districts[:, None] == districts].sum()
        > 0.9 * modularity_matrix[annealed[:, None] == annealed].sum()
    )
    assert [cell.ride_ends * cell.inside_share for cell in cells] == pytest.approx(
        (adjacency * same_region).sum(1)
    )
    assert (regions[regions] == regions).all() and (regions[districts] == regions).all()


def test_join_based_relaxation_matches_broadcast_search(spark):
    links = [
        ("a", "b", 1, 1),
        ("b", "c", 0, None),
        ("c", "b", 0, None),
        ("a", "c", 5, 2),
        ("d", "a", 1, 1),
    ]
    edges = frame(spark, "src string, dst string, cost bigint, edge_group int", links)
    searches = frame(
        spark,
        "source string, closed_group int",
        [("a", None), ("a", 1), ("lonely", None)],
    )
    broadcast_paths = collect_sorted_rows(shortest_paths(edges, searches))
    assert ("a", None, "c", 1, "a,b,c") in broadcast_paths and (
        "a",
        1,
        "b",
        5,
        "a,c,b",
    ) in broadcast_paths
    assert (
        collect_sorted_rows(shortest_paths(edges, searches, max_broadcast_edges=2))
        == broadcast_paths
    )


def metro_links(data_dir, closed_line=-1):
    links = run_sql(
        f"""SELECT a.station_id AS a, b.station_id AS b, (a.metro_line <> b.metro_line)::INT AS transfers,
                   if(transfers = 1, 3, run_minutes) AS minutes
            FROM read_stations a CROSS JOIN read_stations b
            LEFT JOIN read_run_times ON from_name = a.bare_name AND to_name = b.bare_name
            WHERE if(transfers = 1, a.bare_name = b.bare_name, run_minutes >= 0 AND a.metro_line <> {closed_line})""",
        data_dir,
    )
    return {
        (link["a"], link["b"]): (link["minutes"], link["transfers"])
        for link in links.to_pylist()
    }


def floyd_warshall(links):
    min_costs = dict(links)
    for via, a, b in product(sorted({a for a, _ in links}), repeat=3):
        if a != b and (a, via) in min_costs and (via, b) in min_costs:
            candidate_cost = tuple(map(sum, zip(min_costs[a, via], min_costs[via, b])))
            min_costs[a, b] = min(min_costs.get((a, b), candidate_cost), candidate_cost)
    return min_costs


def test_quickest_paths_are_valid_and_minimise_time_then_transfers(spark, town):
    links = metro_links(town)
    paths = collect_sorted_rows(metro_quickest_paths(spark, town))
    assert {path[:2]: path[2:4] for path in paths} == floyd_warshall(links)
    for from_id, to_id, minutes, transfers, route in paths:
        ids = route.split(",")
        assert (ids[0], ids[-1], len(set(ids))) == (from_id, to_id, len(ids))
        assert tuple(map(sum, zip(*(links[hop] for hop in pairwise(ids))))) == (
            minutes,
            transfers,
        )


def test_closure_impact_matches_rerouting_every_trip(spark, town):
    baseline_costs = floyd_warshall(metro_links(town))
    trips = [
        tuple(trip.values())
        for trip in run_sql(
            "SELECT entry_id, exit_id FROM routed_trips", town
        ).to_pylist()
    ]
    trips = [trip for trip in trips if trip in baseline_costs]
    expected = []
    for line in (1, 2, 3, 4, 14):
        rerouted_costs = floyd_warshall(metro_links(town, line))
        delays = [
            rerouted_costs[trip][0] - baseline_costs[trip][0]
            for trip in trips
            if trip in rerouted_costs
        ]
        expected.append(
            (
                line,
                len(trips) - len(delays),
                sum(map(bool, delays)),
                sum(delays),
                max(delays, default=0),
            )
        )
    assert collect_sorted_rows(metro_closure_impact(spark, town)) == expected
    assert any(row[1] for row in expected) and any(row[2] for row in expected)


def test_signposted_path_audit_reports_only_suboptimal_and_invalid_paths(spark, town):
    links = metro_links(town)
    min_costs, expected = floyd_warshall(links), {}
    paths_sql = """SELECT origin_key, dest_key, string_split(station_ids, ',') AS ids, count(*) AS trips
                   FROM routed_trips JOIN read_paths USING (origin_key, dest_key) WHERE nodes > 1 GROUP BY ALL"""
    for origin, dest, ids, trip_count in (
        path.values() for path in run_sql(paths_sql, town).to_pylist()
    ):
        if not all(hop in links for hop in pairwise(ids)):
            expected[origin, dest] = None
        elif (
            extra_minutes := sum(links[hop][0] for hop in pairwise(ids))
            - min_costs[ids[0], ids[-1]][0]
        ):
            expected[origin, dest] = trip_count * extra_minutes
    assert {
        path[:2]: path.lost_minutes
        for path in signposted_path_audit(spark, town).collect()
    } == expected
    assert None in expected.values() and any(expected.values())
