"""Louvain community detection on a weighted graph, using joins and aggregations over its edges.

Modularity is the fraction of edge weight inside communities, minus the fraction expected if edges
were drawn at random between the same nodes. In each iteration, every node finds the neighbouring
community with the highest modularity gain. Once moves stop improving modularity, each community is
contracted to a node and the process repeats on the smaller graph until no communities merge.

The private helpers expect symmetrized edges (both directions). Node IDs are 64-bit integers.
"""

from pyspark.sql import DataFrame

from wayfare.functions.columns import derive, aliased_columns
from wayfare.operators.graph.components import remap_ids
from wayfare.storage import IterationState

# A level has converged when the combined modularity gain of all moves falls below this threshold.
_MIN_MODULARITY_GAIN = 1e-3


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")


def _contract_graph(edges: DataFrame, id_mapping: DataFrame) -> DataFrame:
    return (
        remap_ids(remap_ids(edges, "src", id_mapping), "dst", id_mapping)
        .groupBy("src", "dst")
        .agg(*aliased_columns(weight="sum(weight)"))
    )


def _find_best_moves(
    edges: DataFrame, nodes: DataFrame, null_model_scale: float
) -> DataFrame:
    """Add each node's score in its current community (`hold`), its best alternative (`target`) and the `gain`."""
    volumes = nodes.groupBy(*aliased_columns(target="community")).agg(
        *aliased_columns(volume="sum(degree)")
    )
    target_weights = (
        edges.where("src != dst")
        .join(nodes.selectExpr("node AS dst", "community AS target"), "dst")
        .selectExpr("src AS node", "target", "weight")
        .unionByName(nodes.selectExpr("node", "community AS target", "0L AS weight"))
        .groupBy("node", "target")
        .agg(*aliased_columns(pull="sum(weight)"))
    )
    return (
        target_weights.join(volumes, "target")
        .join(nodes, "node")
        .transform(
            derive,
            worth=f"pull - {null_model_scale}D * degree * (volume - IF(target = community, degree, 0))",
        )
        .groupBy("node", "degree", "community")
        .agg(
            *aliased_columns(
                hold="max(worth) FILTER (WHERE target = community)",
                best="max(struct(worth, target)) FILTER (WHERE target != community)",
            )
        )
        .selectExpr(
            "node",
            "degree",
            "community",
            "hold",
            "best.target",
            "greatest(best.worth - hold, 0) AS gain",
        )
    )


def _apply_moves(moves: DataFrame) -> DataFrame:
    """Apply non-conflicting moves: a community either receives or loses nodes, decided by its highest-gain move."""
    priority = "struct(gain, node)"
    roles = (
        moves.where("gain > 0")
        .selectExpr(
            "gain", "node", "stack(2, target, true, community, false) AS (party, takes)"
        )
        .groupBy("party")
        .agg(*aliased_columns(takes=f"max_by(takes, {priority})"))
    )
    return (
        moves.join(roles.toDF("community", "own_takes"), "community", "left")
        .join(roles.toDF("target", "target_takes"), "target", "left")
        .selectExpr(
            "node",
            "degree",
            "IF(gain > 0 AND target_takes AND NOT own_takes, target, community) AS community",
        )
    )


def _optimize_modularity(
    edges: DataFrame, total_weight: int, resolution: float
) -> DataFrame | None:
    """Return materialized community assignments at convergence, or None if the first moves do not raise modularity."""
    nodes = (
        edges.groupBy(*aliased_columns(node="src"))
        .agg(*aliased_columns(degree="sum(weight)"))
        .transform(derive, community="node")
    )
    state = IterationState()
    best_assignments = None
    best_score = 0.0
    moves = state.store(_find_best_moves(edges, nodes, resolution / total_weight))
    gain = moves.selectExpr("nvl(sum(gain), 0)").first()[0]
    while 2 * gain > _MIN_MODULARITY_GAIN * total_weight or (
        gain > 0 and best_assignments is None
    ):
        moves = state.store(
            _find_best_moves(edges, _apply_moves(moves), resolution / total_weight)
        )
        score, gain = moves.selectExpr("sum(hold)", "sum(gain)").first()
        if score <= best_score:
            break
        best_assignments = moves.select("node", "community")
        best_score = score
    return best_assignments


def find_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign a `community` to each `node`, treating the edges (`src`, `dst`, `weight`) as undirected.

    A higher `resolution` gives smaller communities. `edges` is read several times, so it should be
    materialized.
    """
    symmetric_edges = symmetrize_edges(edges)
    edge_state = IterationState()
    member_state = IterationState()
    members = derive(
        symmetric_edges.selectExpr("src AS node").distinct(), community="node"
    )
    total_weight = symmetric_edges.selectExpr("nvl(sum(weight), 1)").first()[0]
    while (
        assignments := _optimize_modularity(symmetric_edges, total_weight, resolution)
    ) is not None:
        members = member_state.store(remap_ids(members, "community", assignments))
        symmetric_edges = edge_state.store(
            _contract_graph(symmetric_edges, assignments)
        )
    return members
