"""Recursive bisection of a weighted graph into regions whose edge weight is mostly internal.

The initial regions are the connected components. All regions are then bisected in parallel, using
joins and aggregations over the edges, as long as most of each half's weight stays internal. Each
bisection starts from several random splits. Every iteration reduces the cut by shifting nodes towards
the side they are connected to more than expected by chance. The split with the best modularity is kept.
"""

from functools import reduce

from pyspark.sql import DataFrame

from wayfare.functions.columns import derive, aliased_columns
from wayfare.operators.graph.communities import symmetrize_edges
from wayfare.operators.graph.components import with_components
from wayfare.storage import IterationState, materialize

TRIALS, STEPS = 16, 5

# Damp the side score (`leaning`) so that neighbours do not oscillate between sides. Scores are
# rounded to multiples of 1/1024, which makes their sums exact and independent of order.
_SIDE_SCORE_UPDATE_SQL = (
    "round(1024 * (0.3D * leaning + 0.7D * tanh(10 * nvl(excess, 0)))) / 1024"
)


def _with_neighbour_scores(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's total edge weight to other nodes (`tied`) and the weighted sum of their side scores (`pull`)."""
    neighbour_scores = (
        edges.where("src != dst")
        .join(scores.selectExpr("node AS dst", "trial", "leaning"), "dst")
        .groupBy("trial", *aliased_columns(node="src"))
        .agg(*aliased_columns(pull="sum(weight * leaning)", tied="sum(weight)"))
    )
    return scores.join(neighbour_scores, ["node", "trial"], "left").fillna(
        0, ["pull", "tied"]
    )


def _run_bisection_trials(
    nodes: DataFrame, edges: DataFrame, trials: int, steps: int
) -> DataFrame:
    """Assign each node to a side in each `trial`, returned as a `leaning` of 1 or -1."""
    scores = derive(nodes, trial=f"explode(sequence(1, {trials}))")
    state = IterationState()
    scores = derive(scores, leaning="2D * pmod(xxhash64(node, region, trial), 2) - 1")
    for _ in range(steps):
        region_totals = scores.groupBy("region", "trial").agg(
            *aliased_columns(tilt="sum(degree * leaning)", total="sum(degree)")
        )
        scores = state.store(
            _with_neighbour_scores(scores, edges)
            .join(region_totals, ["region", "trial"])
            .transform(
                derive,
                excess="try_divide(pull, degree) - try_divide(tilt - degree * leaning, total)",
            )
            .transform(derive, leaning=_SIDE_SCORE_UPDATE_SQL)
            .select(*scores.columns)
        )
    return derive(scores, leaning="IF(leaning > 0, 1, -1)")


def _select_best_splits(sides: DataFrame, edges: DataFrame) -> DataFrame:
    """Select the best `trial` for each splittable region, with the minimum node ID of each half in `names`."""
    side_aggs = aliased_columns(
        name="min(node)",
        volume="sum(volume)",
        degree="sum(degree)",
        cut="sum(tied - leaning * pull) / 2",
    )
    split_aggs = aliased_columns(
        names="map_from_entries(collect_list(struct(leaning, name)))",
        keeps_majority="bool_and(2 * (degree - cut) > volume)",
        gain="min(degree) / sum(degree) * max(degree) - max(cut)",
    )
    return (
        _with_neighbour_scores(sides, edges)
        .groupBy("region", "trial", "leaning")
        .agg(*side_aggs)
        .groupBy("region", "trial")
        .agg(*split_aggs)
        .where("size(names) = 2 AND keeps_majority AND gain > 0")
        .groupBy("region")
        .agg(*aliased_columns(best="max_by(struct(trial, names), struct(gain, trial))"))
    )


def find_self_contained_regions(
    edges: DataFrame, trials: int = TRIALS, steps: int = STEPS
) -> DataFrame:
    """Assign a `region` to each `node`, given materialized undirected edges (`src`, `dst`, `weight`).

    More than half of the edge weight incident to a region's nodes is internal to that region.
    """
    symmetric_edges = symmetrize_edges(edges)
    final_regions = []
    volumes = symmetric_edges.groupBy(*aliased_columns(node="src")).agg(
        *aliased_columns(volume="sum(weight)")
    )
    members = materialize(
        with_components(volumes, edges.select("src", "dst")).withColumnRenamed(
            "component", "region"
        )
    )
    while not members.isEmpty():
        endpoints = (
            members.selectExpr(f"node AS {endpoint}", "region")
            for endpoint in ("src", "dst")
        )
        symmetric_edges = materialize(
            symmetric_edges.drop("region")
            .join(next(endpoints), "src")
            .join(next(endpoints), ["dst", "region"])
        )
        degrees = symmetric_edges.groupBy(*aliased_columns(node="src")).agg(
            *aliased_columns(degree="sum(weight)")
        )
        sides = _run_bisection_trials(
            members.join(degrees, "node", "left").fillna(0, "degree"),
            symmetric_edges,
            trials,
            steps,
        )
        assignments = materialize(
            sides.join(_select_best_splits(sides, symmetric_edges), "region", "left")
            .where("trial = nvl(best.trial, 1)")
            .selectExpr(
                "node",
                "volume",
                "nvl(best.names[leaning], region) AS region",
                "best IS NULL AS is_final",
            )
        )
        final_regions.append(assignments.where("is_final").drop("is_final"))
        members = assignments.where("NOT is_final").drop("is_final")
    return reduce(DataFrame.unionByName, final_regions, members).select(
        "node", "region"
    )
