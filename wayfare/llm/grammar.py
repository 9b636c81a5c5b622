"""Re-Pair compression for a shard of token ids (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are iteratively replaced with new symbols. Each pass replaces a
batch of the most frequent pairs, resolving overlaps in favour of the more frequent pair.
"""

from dataclasses import dataclass

import numpy as np

from wayfare.llm.batches import ID_TYPE, sizes_to_offsets

# Storing a rule costs as much as four symbols, so replacing a less frequent pair saves no space.
_MIN_USES = 5
_FIRST_PASS_PAIRS, _MOST_PASS_PAIRS = 2**12, 2**14
# Stop once a pass removes less than this fraction of the symbols.
_MIN_GAIN = 0.02
_SLOT_BITS = 18
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """Token ids compressed into a `sequence` of grammar symbols.

    The lowest symbols are terminals that index into `alphabet`. The rest are nonterminals, each
    expanding to the pair in its row of `rules`. `lengths` holds each symbol's expanded length in ids.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize the four arrays to little-endian bytes, keyed by field name."""
        return {name: array.tobytes() for name, array in vars(self).items()}

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> "Grammar":
        """Deserialize a grammar from the output of `to_bytes`."""
        ids = np.frombuffer(alphabet, ID_TYPE)
        symbol_dtype = _symbol_type(len(ids))
        pairs = np.frombuffer(rules, symbol_dtype).reshape(-1, 2)
        return cls(
            ids,
            pairs,
            np.frombuffer(lengths, ID_TYPE),
            np.frombuffer(sequence, symbol_dtype),
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in `[start, stop)`, expanding only the symbols that overlap that range."""
        offsets = sizes_to_offsets(self.lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        end = np.searchsorted(offsets, stop)
        # Write each symbol at its output offset, then replace each nonterminal with its two children.
        symbols = np.empty(offsets[end] - offsets[first], self.sequence.dtype)
        indices = offsets[first:end] - offsets[first]
        pending = self.sequence[first:end]
        while len(indices):
            symbols[indices] = pending
            nonterminals = np.flatnonzero(pending >= len(self.alphabet))
            indices = indices[nonterminals]
            left, right = self.rules.take(
                pending[nonterminals] - len(self.alphabet), axis=0
            ).T
            indices = np.concatenate([indices, indices + self.lengths[left]])
            pending = np.concatenate([left, right])
        return self.alphabet[symbols[start - offsets[first] : stop - offsets[first]]]


def _symbol_type(alphabet_size: int) -> np.dtype:
    """Return a 16-bit symbol dtype if it leaves enough values for rules, otherwise a 32-bit one."""
    return np.dtype("<u2" if alphabet_size + _MOST_PASS_PAIRS <= 2**16 else "<u4")


def compress(ids: np.ndarray) -> Grammar:
    """Compress a sequence of token ids into a Re-Pair grammar."""
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present).astype(ID_TYPE)
    dtype = _symbol_type(len(alphabet))
    symbol_bits = 8 * dtype.itemsize
    sequence = (np.cumsum(is_present) - 1).astype(dtype)[ids]
    lengths = np.ones(len(alphabet), ID_TYPE)
    # Each pair is packed into one double-width integer, with the left symbol's bytes first.
    rules = np.empty(0, f"<u{2 * dtype.itemsize}")
    max_pairs = _FIRST_PASS_PAIRS
    while len(sequence) > _MIN_USES and len(lengths) < 2**symbol_bits:
        pairs = sequence[1:].astype(rules.dtype) << symbol_bits | sequence[:-1]
        top_pairs = _most_frequent_pairs(
            pairs, min(max_pairs, 2**symbol_bits - len(lengths))
        )
        positions, ranks = _select_non_overlapping_pairs(pairs, top_pairs)
        new_rules = np.setdiff1d(
            top_pairs[np.bincount(ranks, minlength=len(top_pairs)) > 0],
            rules,
            assume_unique=True,
        )
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [
                lengths,
                lengths[new_rules.view(dtype).reshape(-1, 2)].sum(
                    axis=1, dtype=ID_TYPE
                ),
            ]
        )
        rule_order = np.argsort(rules)
        sequence[positions] = (
            len(alphabet)
            + rule_order[np.searchsorted(rules[rule_order], top_pairs)[ranks]]
        )
        sequence = np.delete(sequence, positions + 1)
        if len(positions) < _MIN_GAIN * len(sequence):
            break
        max_pairs = min(2 * max_pairs, _MOST_PASS_PAIRS)
    return Grammar(alphabet, rules.view(dtype).reshape(-1, 2), lengths, sequence)


def _most_frequent_pairs(pairs: np.ndarray, max_pairs: int) -> np.ndarray:
    """Return the top `max_pairs` pairs that occur at least `_MIN_USES` times, in ascending order of frequency."""
    sorted_pairs = np.sort(pairs)
    run_starts = np.flatnonzero(
        np.concatenate([[True], sorted_pairs[1:] != sorted_pairs[:-1]])
    )
    counts = np.diff(run_starts, append=len(sorted_pairs))
    candidates = np.flatnonzero(counts >= _MIN_USES)
    return sorted_pairs[
        run_starts[
            candidates[np.argsort(counts[candidates], kind="stable")[-max_pairs:]]
        ]
    ]


def _select_non_overlapping_pairs(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where a top pair outranks both overlapping pairs, and its index in `top_pairs`.

    Pairs are looked up in a hash table. A pair evicted by a hash collision is deferred to the next pass.
    """
    pair_bits = 8 * pairs.itemsize

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return values * pairs.dtype.type(_GOLDEN_RATIO >> (64 - pair_bits)) >> (
            pair_bits - _SLOT_BITS
        )

    rank_table = np.zeros(2**_SLOT_BITS, np.uint16)
    rank_table[hash_to_slots(top_pairs)] = np.arange(1, len(top_pairs) + 1)
    ranks = rank_table.take(hash_to_slots(pairs))
    ranks *= np.insert(top_pairs, 0, 0).take(ranks) == pairs
    # Break ties by position parity, so a run of one repeated symbol selects every other pair.
    priority = np.pad(2 * ranks, 1)
    priority[1::2] += 1
    positions = np.flatnonzero(
        (ranks > 0) & (priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:])
    )
    return positions, ranks[positions] - 1
