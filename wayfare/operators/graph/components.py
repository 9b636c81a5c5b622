"""Connected components of any size and shape, computed by iterative graph contraction.

Each pass finds the components of every Arrow batch independently, maps nodes to their component
representatives and drops the resulting self-loops. Representatives are chosen by hash, so even a
long chain shrinks by a constant factor per pass. No task needs to hold a whole component.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import aliased_exprs, aliased_columns
from wayfare.operators.lookup import lookup_join
from wayfare.session import register_pickle_by_value
from wayfare.storage import IterationState, materialize

register_pickle_by_value(__name__)

# Scale the task count down with the edge count, because nearly empty batches barely contract the graph.
_EDGES_PER_TASK = 200_000


def _min_reachable_nodes(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, given a 2-row edge array of zero-based node indices."""
    parent = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def _label_batch_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.concatenate([batch["src"], batch["dst"]])
        hashes = np.concatenate([batch["src_draw"], batch["dst_draw"]])
        nodes, first_indices, endpoints = np.unique(
            ids, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_indices], kind="stable")
        roots = _min_reachable_nodes(
            np.argsort(hash_order)[endpoints].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch(
            {"node": nodes[hash_order], "component": nodes[hash_order][roots]}
        )


def remap_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Replace IDs in `column` using a materialized table of (old ID, new ID). Unmapped IDs are unchanged."""
    return (
        lookup_join(
            df, id_mapping.toDF(column, "new_name"), [column], "left", stored=True
        )
        .withColumn(column, F.coalesce("new_name", column))
        .select(*df.columns)
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`, a representative node of each `node`'s connected component in `edges` (`src`, `dst`).

    Node IDs are 64-bit integers. Fewer passes are needed if nearby nodes have nearby IDs.
    """
    id_mappings, edge_state = [], IterationState()
    edges = edge_state.store(edges.where("src != dst").distinct())
    while num_edges := edges.count():
        seed = len(id_mappings)
        num_partitions = ceil(num_edges / _EDGES_PER_TASK)
        id_mapping = materialize(
            edges.orderBy("src", "dst")
            .coalesce(num_partitions)
            .selectExpr(
                "src",
                "dst",
                *aliased_exprs(
                    src_draw=f"xxhash64({seed}, src)", dst_draw=f"xxhash64({seed}, dst)"
                ),
            )
            .mapInArrow(_label_batch_components, "node bigint, component bigint")
            .groupBy("node")
            .agg(
                *aliased_columns(
                    component=f"min_by(component, xxhash64({seed}, component))"
                )
            )
        )
        id_mappings.append(id_mapping)
        contracted = remap_ids(remap_ids(edges, "src", id_mapping), "dst", id_mapping)
        edges = edge_state.store(
            contracted.where("src != dst").distinct().coalesce(num_partitions)
        )
    labelled = nodes.withColumn("component", F.col("node"))
    for id_mapping in id_mappings:
        labelled = remap_ids(labelled, "component", id_mapping)
    return labelled


def with_lattice_components(nodes: DataFrame, offsets: list[int]) -> DataFrame:
    """Label the components of a grid in which two nodes are adjacent if their IDs differ by one of `offsets`.

    `nodes` is read several times, so it should be materialized.
    """
    candidate_edges = nodes.selectExpr(
        "node AS src",
        f"explode(array({', '.join(f'node + {offset}' for offset in offsets)})) AS dst",
    )
    return with_components(
        nodes, candidate_edges.join(nodes.selectExpr("node AS dst"), "dst", "left_semi")
    )
