"""Weighted PageRank by power iteration: each step joins scores to edges and sums the incoming contributions."""

from pyspark.sql import DataFrame

from wayfare.functions.columns import derive, aliased_columns
from wayfare.storage import IterationState, materialize

# Number of iterations run as one job between convergence checks.
_STEPS_PER_JOB = 8


def _power_iteration_step(
    transitions: DataFrame, scores: DataFrame, teleport_score: float
) -> DataFrame:
    """Return each node's next `score`, unchanged `earlier` score and teleport probability (`jump_chance`)."""
    aggs = aliased_columns(
        arrived=f"{teleport_score}D + sum(score * share)",
        start="sum(IF(jumping > 0, earlier, 0))",
        jump_chance="sum(jumping)",
    )
    next_scores = (
        transitions.join(scores.hint("shuffle_hash"), "node").groupBy("dst").agg(*aggs)
    )
    return next_scores.toDF("node", "score", "earlier", "jump_chance")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from weighted edges (`src`, `dst`, `weight`).

    Scores sum to 1, with an L1 error of at most `tolerance`. Dangling nodes teleport uniformly to
    all nodes. The teleport mass only scales all scores equally, so it is held fixed within a job.
    `edges` is read several times, so it should be materialized.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, double(weight), dst, 0D) AS (node, weight)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(*aliased_columns(outflow="sum(weight)"))
    )
    transitions = edges.join(nodes.toDF("src", "outflow"), "src").selectExpr(
        "src AS node", "dst", f"{damping}D * weight / outflow AS share", "0D AS jumping"
    )
    # Zero-weight self-loops keep every node in the result and carry its earlier score and teleport probability.
    self_loops = nodes.selectExpr(
        "node",
        "node AS dst",
        "0D AS share",
        f"IF(outflow > 0, 1 - {damping}D, 1) AS jumping",
    )
    transitions = materialize(transitions.unionByName(self_loops))
    num_nodes = max(nodes.count(), 1)
    scores = nodes.selectExpr("node", f"1D / {num_nodes} AS score")
    teleport_mass = 1 - damping
    state = IterationState()
    contraction_factor = damping**_STEPS_PER_JOB
    previous_delta = None
    while True:
        scores = scores.selectExpr("node", "score", "score AS earlier")
        for _ in range(_STEPS_PER_JOB):
            scores = _power_iteration_step(
                transitions, scores, teleport_mass / num_nodes
            )
        scores = state.store(scores)
        sum_exprs = (
            "score",
            "abs(score - earlier)",
            "score * jump_chance",
            "(score - earlier) * jump_chance",
        )
        total, delta, teleport_mass, teleport_delta = scores.selectExpr(
            *(f"nvl(sum({expr}), 0)" for expr in sum_exprs)
        ).first()
        if (
            2 * delta * contraction_factor / (1 - contraction_factor)
            <= tolerance * total
        ):
            return scores.selectExpr("node", f"score / {total}D AS score")
        if previous_delta:
            # Aitken extrapolation: estimate the convergence rate from two jobs and add all remaining deltas at once.
            rate = min(delta / previous_delta, contraction_factor)
            scores = derive(
                scores, score=f"score + (score - earlier) * {rate / (1 - rate)}D"
            )
            teleport_mass += teleport_delta * rate / (1 - rate)
        previous_delta = None if previous_delta else delta
