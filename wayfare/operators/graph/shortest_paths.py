"""Shortest paths from many sources in parallel, each optionally excluding one group of edges.

Edges have `src`, `dst`, a non-negative integer `cost` and a nullable `edge_group`. Searches have
a `source` and a nullable `closed_group`. Small graphs are broadcast and each task runs Dijkstra's
algorithm for its searches; large graphs use join-based Bellman-Ford.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wayfare.functions.columns import aliased_columns
from wayfare.operators.sizing import BROADCAST_ROWS
from wayfare.session import register_pickle_by_value
from wayfare.storage import IterationState, materialize

register_pickle_by_value(__name__)

_AdjacencyList = dict[str, list[tuple[str, int, int | None]]]

_SCHEMA = "source string, closed_group int, node string, cost bigint, route string"


def shortest_paths(
    edges: DataFrame, searches: DataFrame, max_broadcast_edges: int = BROADCAST_ROWS
) -> DataFrame:
    """Return each reachable `node` per search, including the source, with its `cost` and comma-separated `route`."""
    edges = edges.select("src", "dst", "cost", "edge_group")
    edge_rows = edges.take(max_broadcast_edges + 1)
    if len(edge_rows) > max_broadcast_edges:
        return _bellman_ford(materialize(edges), searches)
    neighbours: _AdjacencyList = defaultdict(list)
    for src, *edge in edge_rows:
        neighbours[src].append(tuple(edge))
    sc = edges.sparkSession.sparkContext
    broadcast_graph = sc.broadcast(dict(neighbours))

    def run_searches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, closed_group in zip(batch["source"], batch["closed_group"]):
                nodes, costs, routes = zip(
                    *_dijkstra(
                        broadcast_graph.value, source.as_py(), closed_group.as_py()
                    )
                )
                search_columns = {
                    "source": pa.repeat(source, len(nodes)),
                    "closed_group": pa.repeat(closed_group, len(nodes)),
                }
                yield pa.record_batch(
                    {**search_columns, "node": nodes, "cost": costs, "route": routes}
                )

    return searches.repartition(
        sc.defaultParallelism, "source", "closed_group"
    ).mapInArrow(run_searches, _SCHEMA)


def _dijkstra(
    neighbours: _AdjacencyList, source: str, closed_group: int | None
) -> Iterator[tuple[str, int, str]]:
    settled = set()
    frontier = [(0, source, source)]
    while frontier:
        cost, node, route = heapq.heappop(frontier)
        if node in settled:
            continue
        settled.add(node)
        yield node, cost, route
        for target, edge_cost, group in neighbours.get(node, ()):
            if target not in settled and (group is None or group != closed_group):
                heapq.heappush(
                    frontier, (cost + edge_cost, target, f"{route},{target}")
                )


def _bellman_ford(edges: DataFrame, searches: DataFrame) -> DataFrame:
    """Run Bellman-Ford, relaxing the outgoing edges of newly improved nodes until no cost improves."""
    search_key = ["source", "closed_group"]
    state = IterationState()
    out_edges = edges.selectExpr("src AS node", "dst", "cost AS step", "edge_group")
    best_paths = searches.selectExpr(
        *search_key,
        "source AS node",
        "0L AS cost",
        "true AS improved",
        "source AS route",
    )
    while not best_paths.where("improved").isEmpty():
        candidate_paths = (
            best_paths.where("improved")
            .join(out_edges, "node")
            .where("(edge_group = closed_group) IS NOT TRUE")
            .selectExpr(
                *search_key,
                "dst AS node",
                "cost + step AS cost",
                "improved",
                "concat(route, ',', dst) AS route",
            )
        )
        best_paths = state.store(
            best_paths.selectExpr(
                *search_key, "node", "cost", "false AS improved", "route"
            )
            .unionByName(candidate_paths)
            .groupBy(*search_key, "node")
            .agg(*aliased_columns(cheapest="min(struct(cost, improved, route))"))
            .select(*search_key, "node", "cheapest.*")
        )
    return best_paths.drop("improved")
