"""Vectorized deep-shallow suffix sorting (Manzini and Ferragina, 2004) of a single bounded bucket.

Multikey quicksort orders the suffixes by their first few bytes. Suffixes that are still tied tend
to share long prefixes, so each tied group goes into a blind trie: its nodes store only the bit at which
their leaves diverge, and a suffix is read in full only when it reaches a leaf. Both phases process
all groups in lockstep.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wayfare.llm.batches import sizes_to_offsets

# Quicksort compares this many bytes as a single key, and stops at the shallow depth.
WORD_BYTES = 8
SHALLOW_BYTES = 2 * WORD_BYTES

_COMPARED_BYTES = 2**19


def sliding_word_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a view of the 64-bit integer that starts at each byte offset."""
    return np.ndarray(len(data) - WORD_BYTES + 1, f"{byte_order}u8", data, strides=1)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` bytes; return the suffix array and whether each entry ties with the next.

    `starts` must be distinct offsets with at least `depth` bytes remaining, arranged in groups of the
    given `sizes`. Each group is sorted independently. `depth` must exceed `SHALLOW_BYTES`.
    """
    rng = np.random.default_rng(0)
    suffixes, ranks = _quicksort(
        sliding_word_view(data, ">").astype(np.uint64), starts, sizes, rng
    )
    rank_counts = np.bincount(ranks)
    tied = np.flatnonzero(rank_counts[ranks] > 1)
    tries = _BlindTries(
        sliding_window_view(data[SHALLOW_BYTES:], depth - SHALLOW_BYTES),
        suffixes[tied],
        ranks[tied],
    )
    tries.insert_all(rng)
    ranks[tied] += tries.ranks()
    order = np.argsort(ranks)
    return suffixes[order], np.diff(ranks[order], append=-1) == 0


def _quicksort(
    words: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes and their zero-based ranks at the shallow depth, with tied suffixes adjacent."""
    ranks = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    finished = []
    while len(sizes):
        offsets = sizes_to_offsets(sizes)[:-1]
        keys = words.take(suffixes + depths.repeat(sizes))
        pivots = keys[offsets + rng.integers(sizes)].repeat(sizes)
        is_less, is_greater = keys < pivots, keys > pivots
        n_less, n_greater = (
            np.add.reduceat(mask, offsets, dtype=np.int64)
            for mask in (is_less, is_greater)
        )
        # Each group tracks its own rank, so the less, equal and greater partitions can be gathered across groups.
        suffixes = suffixes.take(
            np.argsort(is_greater.view(np.int8) - is_less, kind="stable")
        )
        ranks = np.concatenate([ranks, ranks + n_less, ranks + sizes - n_greater])
        depths = np.concatenate([depths, depths + WORD_BYTES, depths])
        sizes = np.concatenate([n_less, sizes - n_less - n_greater, n_greater])
        is_active = (sizes > 1) & (depths < SHALLOW_BYTES)
        needs_sort = is_active.repeat(sizes)
        finished.append((suffixes[~needs_sort], ranks.repeat(sizes * ~is_active)))
        suffixes = suffixes[needs_sort]
        ranks = ranks[is_active]
        depths = depths[is_active]
        sizes = sizes[is_active]
    return tuple(map(np.concatenate, zip(*finished, strict=True)))


class _BlindTries:
    """One binary blind trie per run of suffixes with equal `groups`; `tails` holds the remaining bytes to compare.

    Inserting suffix i creates node i and leaf n + i. Node i stores its children in slots 2i and 2i + 1,
    and the roots are stored from slot 2n onward.
    """

    def __init__(self, tails: np.ndarray, suffixes: np.ndarray, groups: np.ndarray):
        self._tails = tails
        self._suffixes = suffixes
        self._count = len(suffixes)
        is_group_start = np.diff(groups, prepend=-1) != 0
        group_starts = np.flatnonzero(is_group_start)
        trie_ids = np.cumsum(is_group_start) - 1
        self._slots = np.concatenate(
            [np.zeros(2 * self._count, np.int64), self._count + group_starts]
        )
        self._root_slots = 2 * self._count + trie_ids
        # The last leaf each suffix reached. After insertion, this is its own leaf or that of an identical suffix.
        self._leaves = group_starts[trie_ids]

    def _parting_bits(self, indices: np.ndarray) -> np.ndarray:
        """Return the first bit at which each suffix differs from its current leaf, or -1 if they are equal."""
        bits = np.empty(len(indices), np.int64)
        batch_size = _COMPARED_BYTES // self._tails.shape[1] + 1
        for start in range(0, len(indices), batch_size):
            batch = indices[start : start + batch_size]
            diffs = (
                self._tails[self._suffixes[batch]]
                ^ self._tails[self._suffixes[self._leaves[batch]]]
            )
            byte_idx = (diffs != 0).argmax(axis=1)
            first_diff = diffs[np.arange(len(batch)), byte_idx].astype(np.float32)
            bits[start : start + batch_size] = np.where(
                first_diff, 8 * byte_idx + 8 - np.frexp(first_diff)[1], -1
            )
        return bits

    def _sides(self, indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._tails[self._suffixes[indices], bits >> 3] >> (7 - (bits & 7)) & 1

    def insert_all(self, rng: np.random.Generator) -> None:
        """Insert all suffixes, one per slot in each round; the rest are routed by the new node's branching bit."""
        pending = rng.permutation(
            np.flatnonzero(self._leaves != np.arange(self._count))
        )
        slots = self._root_slots[pending]
        bits = self._parting_bits(pending)
        claims = np.empty_like(self._slots)
        while len(remaining := np.flatnonzero(bits >= 0)):
            pending = pending[remaining]
            slots = slots[remaining]
            bits = bits[remaining]
            claims[slots] = np.arange(len(pending))
            slot_owners = claims[slots]
            selected = np.flatnonzero(slot_owners == np.arange(len(pending)))
            nodes = pending[selected]
            sides = self._sides(pending[selected], bits[selected])
            self._slots[2 * nodes + sides] = self._count + nodes
            self._slots[2 * nodes + 1 - sides] = self._slots[slots[selected]]
            self._slots[slots[selected]] = self._leaves[nodes] = nodes
            slot_nodes = pending[slot_owners]
            node_bits = bits[slot_owners]
            bits[selected] = -1
            slots = np.where(
                bits < node_bits,
                slots,
                2 * slot_nodes + self._sides(pending, node_bits),
            )
            # Suffixes that diverge from the old branch at the same bit reach the new leaf.
            at_new_leaf = np.flatnonzero(bits == node_bits)
            self._leaves[pending[at_new_leaf]] = slot_nodes[at_new_leaf]
            bits[at_new_leaf] = self._parting_bits(pending[at_new_leaf])

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank: the number of smaller suffixes in its trie."""
        count, levels = self._count, []
        children = self._slots[: 2 * count].reshape(-1, 2)
        frontier = self._slots[2 * count :]
        while len(nodes := frontier[frontier < count]):
            levels.append((nodes, *children[nodes].T))
            frontier = children[nodes].ravel()
        subtree_sizes = np.bincount(count + self._leaves, minlength=2 * count)
        ranks = np.zeros(2 * count, np.int64)
        for nodes, left, right in reversed(levels):
            subtree_sizes[nodes] = subtree_sizes[left] + subtree_sizes[right]
        for nodes, left, right in levels:
            ranks[left], ranks[right] = ranks[nodes], ranks[nodes] + subtree_sizes[left]
        return ranks[count + self._leaves]
