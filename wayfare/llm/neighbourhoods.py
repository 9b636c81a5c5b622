"""Find near-duplicate links within candidate neighbourhoods of any size.

Each neighbourhood is split into tiles, with its leader replicated to every tile. Within a tile, pairs
are filtered on union sketches and verified on full shingle sets. Documents linked to the leader need
no further comparison with each other, so a very large group of near duplicates takes linear time.
For the rest, `strays` finds a few pairs that connect their groups, and only those texts are fetched
again and verified in tiles.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from wayfare.functions.columns import derive, aliased_columns
from wayfare.llm.sketches import SimilarityConfig, ComparisonTile
from wayfare.llm.strays import BLOCK_SHINGLES, find_witness_pairs
from wayfare.session import get_shuffle_partitions
from wayfare.storage import materialize

# Target number of documents per tile. Long documents are weighted to count as several.
TILE_DOCUMENTS = 48
_WEIGHT_EXPR = "greatest(n_shingles / 1000, 1)"


def _compare_tiles(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each member a `group` within its tile, plus a `deviation` if the neighbourhood has multiple `tiles`."""

    def compare_tile(members: pa.Table) -> pa.Table:
        members = members.sort_by([("leads", "descending"), ("node", "ascending")])
        (first_row,) = members[:1].drop_columns("text").to_pylist()
        tile = ComparisonTile(members["text"].combine_chunks(), similarity)
        groups = tile.join_groups(members["node"].to_numpy())
        groups[groups == groups[0]] = first_row["node"]
        deviations = pa.nulls(len(members), pa.list_(pa.int64()))
        if first_row["tiles"] > 1:
            deviations = tile.deviations(from_first=first_row["refers_to_leader"])
        result = members.select(["leader", "node", "n_shingles"])
        return result.append_column("group", [groups]).append_column(
            "deviation", [deviations]
        )

    return (
        derive(rows, leads="node = leader")
        .repartition(get_shuffle_partitions(rows.sparkSession), "leader", "tile")
        .groupBy("leader", "tile")
        .applyInArrow(
            compare_tile,
            "leader bigint, node bigint, n_shingles bigint, group bigint, deviation array<bigint>",
        )
    )


def _build_pair_tiles(
    pairs: DataFrame, texts: DataFrame, tile_documents: int
) -> DataFrame:
    """Assign the texts of all pairs with the same `star` to one tile. These tiles have no leader."""
    endpoints = materialize(
        pairs.selectExpr("star", "explode(pair) AS node").join(
            texts.drop("text"), "node"
        )
    )
    num_tiles = endpoints.selectExpr(
        f"nvl(ceil(sum({_WEIGHT_EXPR}) / {tile_documents}), 1)"
    ).first()[0]
    tile_assignments = endpoints.selectExpr(
        "node", f"pmod(star, {num_tiles}) AS tile"
    ).distinct()
    return derive(tile_assignments.join(texts, "node"), leader="-1L", tiles="1")


def link_neighbourhoods(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_documents: int = TILE_DOCUMENTS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return enough verified links (`src`, `dst`) to connect all near duplicates that share a `leader`.

    `members` (`leader`, `node`, `n_shingles`) and `texts` (`node`, `n_shingles`, `text`) must both be
    materialized. Node ids must be non-negative.
    """
    # Deviations from a much longer leader would be larger than the members themselves.
    tiling_aggs = aliased_columns(
        tiles=f"ceil(sum({_WEIGHT_EXPR}) / {tile_documents})",
        refers_to_leader="max(IF(node = leader, n_shingles, 0)) <= 2 * avg(n_shingles)",
    )
    large_neighbourhoods = materialize(
        members.groupBy("leader").agg(*tiling_aggs).where("tiles > 1")
    )
    tile_expr = "explode(IF(node = leader, sequence(0, tiles - 1), array(pmod(xxhash64(node, leader), tiles)))) AS tile"
    with_tile_counts = derive(
        members.drop("n_shingles").join(large_neighbourhoods, "leader", "left"),
        tiles="nvl(tiles, 1)",
    )
    tile_results = materialize(
        _compare_tiles(
            with_tile_counts.join(texts, "node").selectExpr("*", tile_expr), similarity
        )
    )
    multi_tile_members = tile_results.where("deviation IS NOT NULL AND node != leader")
    pairs = find_witness_pairs(multi_tile_members, similarity.percent, block_shingles)
    if pairs is not None:
        tile_results = tile_results.union(
            _compare_tiles(_build_pair_tiles(pairs, texts, tile_documents), similarity)
        )
    return tile_results.where("node != group").selectExpr("node AS src", "group AS dst")
