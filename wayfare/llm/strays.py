"""Find near-duplicate matches across the tiles of a large neighbourhood without shuffling text.

Each member is represented by its `deviation`: the symmetric difference between its shingle hashes and
those of the neighbourhood's reference text. Two members differ in as many shingles as their deviations
do, so deviations determine a match exactly, and they are small for pages that share a template.

Members are first compared in blocks of thousands, which connects dense clusters. Across blocks, prefix
filtering pairs them only on their rarest deviation shingles: every shingle rarer than a pair's first
shared one counts as a mismatch. Only one matching pair (the witness) is returned per group merge.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfare.functions.columns import derive, aliased_columns
from wayfare.llm.batches import sizes_to_offsets, ranges
from wayfare.session import get_shuffle_partitions
from wayfare.storage import materialize

# Target number of deviation shingles per block. Each member counts as at least 64.
BLOCK_SHINGLES = 2**19
_MEMBER_WEIGHT_SQL = "greatest(size(deviation), 64)"
_PAIRS_PER_STAR = 16

_MEMBER_COLUMNS = ["leader", "node", "n_shingles", "group", "deviation"]
_COMPARISON_SCHEMA = (
    "leader bigint, node bigint, n_shingles bigint, deviation array<bigint>, blocks bigint, "
    "old_group bigint, group bigint, partners array<struct<node: bigint, group: bigint>>"
)


class InvertedIndexBlock:
    """An inverted index over a block of deviations, for computing one member's overlap with all others at once."""

    def __init__(self, deviations: pa.ListArray, set_sizes: np.ndarray, percent: int):
        n_members = len(deviations)
        member_ids = deviations.value_parent_indices().to_numpy()
        _, shingles, doc_freqs = np.unique(
            deviations.flatten(), return_inverse=True, return_counts=True
        )
        # Complement the posting lists of majority shingles. This shortens them and preserves pairwise differences.
        is_majority = 2 * doc_freqs > n_members
        is_absent = np.ones((is_majority.sum(), n_members), bool)
        is_flipped = is_majority[shingles]
        is_absent[
            np.cumsum(is_majority)[shingles[is_flipped]] - 1, member_ids[is_flipped]
        ] = False
        majority_idx, absent_member_ids = np.nonzero(is_absent)
        shingles = np.append(
            shingles[~is_flipped], np.flatnonzero(is_majority)[majority_idx]
        )
        member_ids = np.append(member_ids[~is_flipped], absent_member_ids)

        self._holders = np.bincount(shingles)
        self._list_starts = sizes_to_offsets(self._holders)
        self._lists = member_ids[np.argsort(shingles)]
        lengths = np.bincount(member_ids, minlength=n_members)
        self._shingles = np.split(
            shingles[np.argsort(member_ids)], np.cumsum(lengths)[:-1]
        )
        # Two sets match if they differ in at most (100 - percent) / (100 + percent) of the sum of their sizes.
        self._unit = 100 + percent
        self._balance = (100 - percent) * set_sizes - self._unit * lengths
        slack = self._balance + self._unit * np.bincount(
            member_ids[self._holders[shingles] > 1], minlength=n_members
        )
        self.may_link = slack + slack.max() >= 0

    def linked_to(self, idx: int) -> np.ndarray:
        """Return a boolean mask of the members that match member `idx`."""
        query = self._shingles[idx]
        hits = self._lists.take(ranges(self._list_starts[query], self._holders[query]))
        return (
            self._balance
            + 2 * self._unit * np.bincount(hits, minlength=len(self._balance))
            >= -self._balance[idx]
        )


def _compare_blocks(rows: DataFrame, cell: list[str], percent: int) -> DataFrame:
    """Compare probe rows (`asks`) with the rest of their cell, and return each row's new `group` and `partners`."""

    def compare_block(members: pa.Table) -> pa.Table:
        block = InvertedIndexBlock(
            members["deviation"].combine_chunks(),
            members["n_shingles"].to_numpy(),
            percent,
        )
        leader = members["leader"][0].as_py()
        groups = members["group"].to_numpy().copy()
        partners = [np.empty(0, np.int64)] * len(members)
        for idx in np.flatnonzero(members["asks"].to_numpy() & block.may_link):
            matches = np.flatnonzero(block.linked_to(idx) & (groups != groups[idx]))
            if len(matches):
                partners[idx] = matches[
                    np.unique(groups[matches], return_index=True)[1]
                ]
                to_merge = np.append(groups[partners[idx]], groups[idx])
                groups[np.isin(groups, to_merge)] = (
                    leader if leader in to_merge else to_merge.min()
                )
        structs = (
            members.select(["node", "group"])
            .take(np.concatenate(partners))
            .to_struct_array()
            .combine_chunks()
        )
        return (
            members.select(["leader", "node", "n_shingles", "deviation", "blocks"])
            .append_column("old_group", members["group"])
            .append_column("group", [groups])
            .append_column(
                "partners",
                [
                    pa.ListArray.from_arrays(
                        sizes_to_offsets(list(map(len, partners))), structs
                    )
                ],
            )
        )

    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), *cell)
    return partitioned.groupBy(*cell).applyInArrow(compare_block, _COMPARISON_SCHEMA)


def _build_prefix_index(members: DataFrame, percent: int, rare: int) -> DataFrame:
    """Index each member under every `shingle` that could be the first it shares with a match, rarest first.

    An entry's `slack` is the mismatch budget for the member's size, minus the preceding shingles. Shingles
    found in more than `rare` members share one posting list with a null key, which comes last for every member.
    """
    postings = members.selectExpr("leader", "node", "explode(deviation) AS shingle")
    doc_freqs = materialize(
        postings.groupBy("leader", "shingle")
        .agg(*aliased_columns(holders="count(*)"))
        .where("holders > 1")
    )
    by_rarity_sql = f"sort_array(collect_list(struct(holders, shingle)) FILTER (WHERE holders <= {rare})).shingle"
    ranked = (
        postings.join(doc_freqs.hint("shuffle_hash"), ["leader", "shingle"])
        .groupBy("leader", "node")
        .agg(*aliased_columns(by_rarity=by_rarity_sql, shared="count(*)"))
    )
    return (
        members.selectExpr(
            "leader", "node", "n_shingles", "group", "size(deviation) AS deviating"
        )
        .join(ranked, ["leader", "node"], "left")
        .selectExpr(
            "*",
            "posexplode(array_append(nvl(by_rarity, array()), NULL)) AS (place, shingle)",
        )
        .transform(derive, before="bigint(deviating - nvl(shared, 0) + place)")
        .transform(
            derive, slack=f"{100 - percent} * n_shingles - {100 + percent} * before"
        )
        .where(f"{percent} * slack + {100 * (100 - percent)} * n_shingles >= 0")
        .selectExpr("leader", "struct(shingle) AS list", "node", "group", "slack")
    )


def _build_candidate_blocks(
    members: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Replicate the remaining candidates across a `band` by `block` comparison grid for each bucket (`crowd`).

    Rare posting lists with the same minimum node form one bucket. A new match needs a member outside the
    leader's group and a member with non-negative slack; the set with the lower total weight is the probe side.
    """
    index = materialize(_build_prefix_index(members, percent, block_shingles // 64))
    bucket_sql = "IF(list.shingle IS NULL, -1, min(node))"
    list_stats = index.groupBy("leader", "list").agg(
        *aliased_columns(
            crowd=bucket_sql, best="max(slack)", mixed="min(group) < max(group)"
        )
    )
    candidates = (
        index.join(
            materialize(list_stats.where("mixed AND best >= 0")), ["leader", "list"]
        )
        .where("slack + best >= 0")
        .groupBy("leader", "node", "crowd")
        .agg(*aliased_columns(is_roomy="max(slack) >= 0"))
    )
    buckets = materialize(
        derive(members.join(candidates, ["leader", "node"]), is_stray="group != leader")
    )
    conditions = {
        "blocks": "true",
        "stray_bands": "is_stray",
        "roomy_bands": "is_roomy",
    }
    sizes = {
        name: f"ceil(sum(IF({cond}, {_MEMBER_WEIGHT_SQL}, 0)) / {block_shingles})"
        for name, cond in conditions.items()
    }
    grids = derive(
        buckets.groupBy("leader", "crowd").agg(*aliased_columns(**sizes)),
        bands="least(stray_bands, roomy_bands)",
    )
    build_cells = "transform(sequence(0, bands - 1), band -> struct(band, pmod(xxhash64(node, 1), blocks) AS block))"
    probe_cells = "transform(sequence(0, blocks - 1), block -> struct(pmod(xxhash64(node, 2), bands) AS band, block))"
    return (
        buckets.join(materialize(grids.where("bands > 0")), ["leader", "crowd"])
        .transform(derive, asks="IF(stray_bands <= roomy_bands, is_stray, is_roomy)")
        .selectExpr(
            "*",
            f"inline(IF(asks, array_union({build_cells}, {probe_cells}), {build_cells})) AS (band, block)",
        )
    )


def _select_witness_pairs(compared: DataFrame) -> DataFrame:
    matches = compared.selectExpr(
        "node", "old_group", "posexplode(partners) AS (place, partner)"
    )
    group_keys = aliased_columns(
        low="least(old_group, partner.group)", high="greatest(old_group, partner.group)"
    )
    witness_sql = f"struct(array(node, partner.node) AS pair, xxhash64(node, place div {_PAIRS_PER_STAR}) AS star)"
    return (
        matches.groupBy(*group_keys)
        .agg(*aliased_columns(witness=f"min({witness_sql})"))
        .select("witness.*")
    )


def find_witness_pairs(
    members: DataFrame, percent: int, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame | None:
    """Return enough matching node `pair`s to merge all connected groups under each leader.

    `members` is a materialized table of `leader`, `node`, `n_shingles`, `deviation` and `group`. The group
    equals the leader for members known to be connected to it; the rest are unresolved. Returns None if
    no member is unresolved. Small batches of pairs with a common node share a `star` key.
    """
    aggs = aliased_columns(
        blocks=f"ceil(sum({_MEMBER_WEIGHT_SQL}) / {block_shingles})",
        has_strays="bool_or(group != leader)",
    )
    unresolved = materialize(members.groupBy("leader").agg(*aggs).where("has_strays"))
    if not (max_blocks := unresolved.selectExpr("max(blocks)").first()[0]):
        return None
    assigned = derive(
        members.join(unresolved, "leader"),
        block="pmod(xxhash64(node), blocks)",
        asks="group != leader",
    )
    compared = _compare_blocks(assigned, ["leader", "block"], percent)
    if max_blocks == 1:
        return _select_witness_pairs(compared)
    compared = materialize(compared.where("blocks > 1 OR size(partners) > 0"))
    candidates = _build_candidate_blocks(
        compared.where("blocks > 1").select(*_MEMBER_COLUMNS), percent, block_shingles
    )
    # Second-pass groups depend on first-pass witnesses, so a second-pass witness must never replace one of them.
    cross_block = _compare_blocks(
        candidates, ["leader", "crowd", "band", "block"], percent
    )
    return _select_witness_pairs(compared).union(_select_witness_pairs(cross_block))
