"""Merkle manifests: a root hash that commits to every row of a dataset, with per-row inclusion proofs.

Each source has its own tree, and a top-level tree combines their subroots. Each internal node is
the SHA-256 of a run: the concatenated hex digests of up to sixteen consecutive child nodes.

Leaves are partitioned into superblocks, which are whole subtrees of bounded size. Only the leaves and
the runs above the superblocks are stored. To build proofs, a superblock's leaves are cogrouped with
the few ancestor runs on its path to the root. One task then rebuilds the subtree, concatenates the
inner and outer proofs, and recomputes the root. This avoids shuffling sibling hashes per row and
splits a very large source across many superblocks.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.columns import derive, aliased_columns
from wayfare.llm.positions import with_positions
from wayfare.operators.lookup import lookup_join
from wayfare.session import get_shuffle_partitions
from wayfare.storage import (
    materialize,
    read_marker,
    read_table,
    require_path,
    create_scratch_folder,
    write_marker,
)

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Height of a superblock subtree. Three levels hold 4,096 leaves.
SUPERBLOCK_LEVELS = 3

_FANOUT_BITS = 4
_FANOUT = 2**_FANOUT_BITS
# Upper bound on tree height for 64-bit positions.
_MAX_LEVELS = 15
_DIGEST_CHARS = 64
# Tree keys are chosen so that the null source sorts first and the top-level tree cannot collide with a source.
_TREE_OF_SOURCE = "nvl(concat('+', string(source)), '')"
_TOP_TREE = "'*'"
_IS_SINGLE_NODE = "run = 0 AND size(nodes) = 1"
_TABLES = ("leaves", "superblocks", "runs")
_HEAD = "manifest.json"
_PROOFS_SCHEMA = (
    "doc_id string, leaf string, subroot string, siblings string, places array<int>, widths array<int>, "
    "folded_root string"
)

# One level of a proof: the concatenated sibling hashes to the left and right of the current node.
_ProofStep = tuple[str, str]


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle manifest. `root` is None if the dataset is empty."""

    leaves: DataFrame
    superblocks: DataFrame
    runs: DataFrame
    root: str | None
    fields: Sequence[str]
    superblock_levels: int


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<byte length>:<text>`, or `-` if null."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    docs: DataFrame,
    path: str | None = None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    superblock_levels: int = SUPERBLOCK_LEVELS,
) -> Manifest:
    """Write a manifest of all rows to a new directory, by default a scratch directory scoped to the application.

    Within a `source`, leaves are sorted by `doc_id` (nulls first), then by leaf hash. Duplicate rows
    get separate leaves. Sources are sorted in byte order, with null before the empty string.
    Null and empty fields hash differently, and texts are never truncated. Other columns are ignored
    regardless of their names. Empty input produces a manifest with no leaves and no root.
    """
    spark, path = docs.sparkSession, path or create_scratch_folder(docs.sparkSession)

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return read_table(spark, f"{path}/{name}", df.schema)

    def hash_superblock(block: pd.DataFrame) -> pd.DataFrame:
        *_, (node,) = _build_subtree(block.sort_values("position"), superblock_levels)
        return pd.DataFrame(
            {
                "tree": block["tree"][:1],
                "position": block["superblock"][:1],
                "node": node,
            }
        )

    leaves = write_and_reload(
        "leaves", _assign_leaf_positions(docs, fields, _FANOUT**superblock_levels)
    )
    by_superblock = leaves.drop("doc_id").groupBy("tree", "superblock")
    blocks = materialize(
        by_superblock.applyInPandas(
            hash_superblock, "tree string, position bigint, node string"
        )
    )
    source_runs, subroots = _reduce_to_roots(blocks)
    subroots = with_positions(
        subroots.selectExpr(f"{_TOP_TREE} AS tree", "tree AS source", "node"),
        "tree",
        ["source"],
    )
    top_runs, roots = _reduce_to_roots(subroots)
    write_and_reload("runs", source_runs.unionByName(top_runs))
    sources = subroots.selectExpr("source AS tree", "position AS tree_position")
    write_and_reload(
        "superblocks",
        lookup_join(
            blocks.selectExpr("tree", "position AS superblock"), sources, ["tree"]
        ),
    )
    root = roots.selectExpr("max(node)").first()[0]
    write_marker(
        spark,
        path,
        _HEAD,
        {"root": root, "fields": fields, "superblock_levels": superblock_levels},
    )
    return open_manifest(spark, path)


def open_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load the manifest at `path`, raising `MissingInputError` if it is missing or its write never completed."""
    require_path(spark, f"{path}/{_HEAD}", "manifest")
    return Manifest(
        *(read_table(spark, f"{path}/{name}") for name in _TABLES),
        **read_marker(spark, path, _HEAD),
    )


def _leaves(
    docs: DataFrame, fields: Sequence[str], *extra_columns: Column
) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.unhex(leaf_digest(fields)).alias("leaf"),
        *extra_columns,
    )


def _assign_leaf_positions(
    docs: DataFrame, fields: Sequence[str], superblock_size: int
) -> DataFrame:
    leaves = with_positions(
        _leaves(docs, fields, *aliased_columns(tree=_TREE_OF_SOURCE)),
        "tree",
        ["doc_id", "leaf"],
    )
    return leaves.selectExpr(
        "tree",
        f"position div {superblock_size} AS superblock",
        "position",
        "doc_id",
        "leaf",
    )


def _reduce_to_roots(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash (`tree`, `position`, `node`) rows bottom-up, returning the runs at all levels and each tree's root."""
    levels = []
    while not levels or not nodes.isEmpty():
        runs = nodes.groupBy("tree", *aliased_columns(run=f"position div {_FANOUT}"))
        runs = materialize(
            runs.agg(
                *aliased_columns(
                    nodes="sort_array(collect_list(struct(position, node))).node"
                )
            )
        )
        levels.append(derive(runs, level=str(len(levels))))
        parent_expr = "sha2(array_join(nodes, ''), 256) AS node"
        nodes = runs.where(f"NOT ({_IS_SINGLE_NODE})").selectExpr(
            "tree", "run AS position", parent_expr
        )
    runs = reduce(DataFrame.unionByName, levels)
    return runs.where(f"NOT ({_IS_SINGLE_NODE})"), runs.where(
        _IS_SINGLE_NODE
    ).selectExpr("tree", "nodes[0] AS node")


def _get_superblock_ancestors(manifest: Manifest) -> DataFrame:
    """Return the stored runs on each superblock's path to the root, with its ancestor's index (`place`) in each."""
    ancestor_keys = (
        manifest.superblocks.selectExpr(
            "tree AS owner",
            "superblock",
            f"stack(2, true, tree, superblock, false, {_TOP_TREE}, tree_position) AS (in_source, tree, position)",
        )
        .transform(derive, level=f"explode(sequence(0, {_MAX_LEVELS - 1}))")
        .transform(derive, position=f"shiftright(position, {_FANOUT_BITS} * level)")
        .transform(derive, run=f"position div {_FANOUT}")
    )
    return lookup_join(
        ancestor_keys, manifest.runs, ["tree", "level", "run"], stored=True
    ).selectExpr(
        "owner AS tree",
        "superblock",
        "in_source",
        "level",
        f"position % {_FANOUT} AS place",
        "nodes",
    )


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _build_subtree(block: pd.DataFrame, height: int) -> list[list[str]]:
    """Return a sorted superblock's node hashes by level. Only a source's sole superblock can stop below `height`."""
    levels = [[leaf.hex() for leaf in block["leaf"]]]
    is_first = block["superblock"].iloc[0] == 0
    while len(levels) <= height and not (is_first and len(levels[-1]) == 1):
        levels.append(
            [
                _hash("".join(levels[-1][i : i + _FANOUT]))
                for i in range(0, len(levels[-1]), _FANOUT)
            ]
        )
    return levels


def _get_proof_step(nodes: Sequence[str], position: int) -> _ProofStep:
    run_start = position - position % _FANOUT
    return "".join(nodes[run_start:position]), "".join(
        nodes[position + 1 : run_start + _FANOUT]
    )


def _fold_proof_steps(steps: Iterable[_ProofStep], node: str) -> str:
    for left, right in steps:
        node = _hash(left + node + right)
    return node


def _build_proofs(block: pd.DataFrame, runs: pd.DataFrame, height: int) -> pd.DataFrame:
    block = block.sort_values("position")
    runs = runs.sort_values(["in_source", "level"], ascending=[False, True])
    *levels, (block_root,) = _build_subtree(block, height)
    steps_by_level = [
        [_get_proof_step(nodes, position) for position in range(len(nodes))]
        for nodes in levels
    ]
    outer_steps = list(map(_get_proof_step, runs["nodes"], runs["place"]))
    subroot = _fold_proof_steps(outer_steps[: runs["in_source"].sum()], block_root)
    # All unmodified leaves yield the same superblock root, so cache the result of the outer proof.
    fold_outer = cache(partial(_fold_proof_steps, outer_steps))
    proofs = []
    for position, (doc_id, leaf, actual) in enumerate(
        zip(block["doc_id"], block["leaf"], block["shown"], strict=True)
    ):
        inner_steps = [
            steps[position >> _FANOUT_BITS * level]
            for level, steps in enumerate(steps_by_level)
        ]
        steps = inner_steps + outer_steps
        siblings = "".join([side for step in steps for side in step])
        node_indices = [len(left) // _DIGEST_CHARS for left, _ in steps]
        sibling_counts = [
            (len(left) + len(right)) // _DIGEST_CHARS for left, right in steps
        ]
        computed_root = actual and fold_outer(
            _fold_proof_steps(inner_steps, actual.hex())
        )
        proofs.append(
            (
                doc_id,
                leaf.hex(),
                subroot,
                siblings,
                node_indices,
                sibling_counts,
                computed_root,
            )
        )
    return pd.DataFrame(proofs)


def find_unlisted_rows(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return the `doc_id` and `leaf` of each distinct row of `docs` not in the manifest (modified or added)."""
    return derive(
        _find_unlisted_leaves(manifest, _leaves(docs, manifest.fields).distinct()),
        leaf="lower(hex(leaf))",
    )


def _find_unlisted_leaves(manifest: Manifest, actual_leaves: DataFrame) -> DataFrame:
    expected_leaves = manifest.leaves.select("leaf").distinct()
    return actual_leaves.join(
        expected_leaves.hint("shuffle_hash"), "leaf", "left_anti"
    ).select("doc_id", "leaf")


def audit_copy(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Build an inclusion proof for every leaf and verify the matching row in `docs`, a copy of the dataset.

    Returns one row per leaf with `doc_id`, `leaf`, `subroot`, `root` and its proof in leaf-to-root order:
    the concatenated `siblings` and, per level, the sibling count (`widths`) and the node's index (`places`).
    `folded_root` is the root recomputed from the copy's row, and `verified` is true if it equals `root`.

    Leaves are matched by hash anywhere in the copy, falling back to the smallest hash not in the manifest
    with the same `doc_id` (null-safe). With no match, `folded_root` is null and `verified` is false.
    """
    height = manifest.superblock_levels
    num_partitions = get_shuffle_partitions(docs.sparkSession)

    def build_block_proofs(
        block: pd.DataFrame, ancestor_runs: pd.DataFrame
    ) -> pd.DataFrame:
        return _build_proofs(block, ancestor_runs, height)

    # Materialize both so that Spark can split skewed join partitions caused by heavily duplicated rows or ids.
    actual_leaves = materialize(_leaves(docs, manifest.fields).distinct())
    modified = materialize(
        _find_unlisted_leaves(manifest, actual_leaves)
        .groupBy(*aliased_columns(id="doc_id"))
        .agg(*aliased_columns(altered="min(leaf)"))
    )
    leaves = (
        manifest.leaves.join(
            actual_leaves.selectExpr("leaf", "true AS intact").hint("shuffle_hash"),
            "leaf",
            "left",
        ).join(modified.hint("shuffle_hash"), F.expr("doc_id <=> id"), "left")
        # Cast ids to strings: pandas converts integer columns with nulls to floats, which rounds large ids.
        .selectExpr(
            "tree",
            "superblock",
            "position",
            "string(doc_id) AS doc_id",
            "leaf",
            "IF(intact, leaf, altered) AS shown",
        )
    )
    # Proofs are much larger than leaves, so set the partition count explicitly to prevent coalescing.
    grouped_leaves, grouped_ancestors = (
        df.repartition(num_partitions, "tree", "superblock").groupBy(
            "tree", "superblock"
        )
        for df in (leaves, _get_superblock_ancestors(manifest))
    )
    return (
        grouped_leaves.cogroup(grouped_ancestors)
        .applyInPandas(build_block_proofs, _PROOFS_SCHEMA)
        .withColumn("root", F.lit(manifest.root).cast("string"))
        .transform(derive, doc_id="bigint(doc_id)", verified="folded_root <=> root")
    )


def fold_proof(leaf: Column) -> Column:
    """Recompute the root from `leaf` and the row's `siblings`, `places` and `widths`, without the manifest."""

    def apply_proof_step(acc: Column, level: Column) -> Column:
        siblings = F.col("siblings").substr(
            acc["used"] + 1, level["widths"] * _DIGEST_CHARS
        )
        parent = F.sha2(
            F.overlay(siblings, acc["node"], level["places"] * _DIGEST_CHARS + 1, 0),
            256,
        )
        return F.struct(
            parent.alias("node"),
            (acc["used"] + level["widths"] * _DIGEST_CHARS).alias("used"),
        )

    initial_state = F.struct(leaf, F.lit(0)).cast("struct<node: string, used: int>")
    return F.aggregate(
        F.arrays_zip("places", "widths"),
        initial_state,
        apply_proof_step,
        lambda acc: acc["node"],
    )
