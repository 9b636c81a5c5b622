"""Bottom-k sketches of word shingles, and pairwise text comparison within a bounded tile.

A sketch holds the k smallest hashes of a text's shingles under a single hash function. The k smallest
values across two sketches are a random sample of the union of the two sets, and the fraction of them
present in both sketches estimates the Jaccard similarity (Broder, 1997).
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wayfare.llm.batches import sizes_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: two texts match if their shingles have a Jaccard similarity of at least `percent`.

    `words` is the shingle length. `miss_chance` bounds the probability that the sketch filter misses a given
    match. A smaller `sketch_size` keeps that bound, but sends more pairs to the exact comparison.
    """

    percent: int = 75
    words: int = 5
    sketch_size: int = 128
    miss_chance: float = 1e-8

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.words < 1
            or self.percent / 100 <= self._sampling_error(np.inf)
        ):
            raise ValueError(
                "The threshold must be a percentage that sketches of this size can tell from zero"
            )

    def _sampling_error(self, union_size: np.ndarray | float) -> np.ndarray:
        """Return Serfling's bound on how much sampling without replacement underestimates the true proportion."""
        unsampled_fraction = np.maximum(1 - (self.sketch_size - 1) / union_size, 0)
        return np.sqrt(
            -log(self.miss_chance) * unsampled_fraction / (2 * self.sketch_size)
        )

    def least_overlap(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the minimum number of shared union-sketch values required for a match."""
        max_union_size = np.maximum(100 * set_sizes // self.percent, 1)
        sampling_bound = np.floor(
            self.sketch_size
            * (self.percent / 100 - self._sampling_error(max_union_size))
        )
        worst_case_bound = (
            self.sketch_size - (100 - self.percent) * max_union_size // 100
        )
        min_intersection = -(-self.percent * set_sizes // 100)
        return (
            np.minimum(np.maximum(sampling_bound, worst_case_bound), min_intersection)
            .clip(1)
            .astype(np.int32)
        )


class Shingler:
    """Builds shingles of `words` consecutive words, after ASCII lowercasing and splitting on ASCII whitespace.

    A shorter text produces a single shingle, and a text with no words produces none.
    """

    def __init__(self, texts: pa.Array, words: int):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        # Leading or trailing whitespace produces an empty token.
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.cast(pa.large_binary()).dictionary_encode()
        self._words = words
        self._vocabulary = encoded.dictionary
        self._bounds = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        # Word ids start at 1. Zero padding stops shingles from crossing text boundaries and fills out short texts.
        self._numbers = np.insert(
            encoded.indices.to_numpy()[is_word] + 1,
            np.repeat(self._bounds[1:], words),
            0,
        )

    def hashed(self) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit hashes of each text's shingles."""

        def update_hashes(hashes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
            hashes += next_words
            hashes *= _HASH_MULTIPLIER
            return np.bitwise_xor(hashes, hashes >> 29, out=hashes)

        word_hashes = np.array(
            [
                0,
                *map(
                    xxh3_64_intdigest, self._vocabulary.to_numpy(zero_copy_only=False)
                ),
            ],
            np.uint64,
        )
        return self._sets(word_hashes.take(self._numbers), update_hashes)

    def exact(self) -> list[np.ndarray]:
        """Return each text's shingles as sorted ids that are collision-free within this batch of texts."""
        base = len(self._vocabulary) + 1

        def update_ids(shingle_ids: np.ndarray, next_words: np.ndarray) -> np.ndarray:
            if shingle_ids.max(initial=0) >= 2**63 // base:
                shingle_ids = np.unique(shingle_ids, return_inverse=True)[1].astype(
                    np.uint64
                )
            return shingle_ids * base + next_words

        return self._sets(self._numbers.astype(np.uint64), update_ids)

    def _sets(
        self, words: np.ndarray, update: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> list[np.ndarray]:
        values = np.zeros(len(words) - self._words, np.uint64)
        for offset in range(self._words):
            values = update(values, words[offset : offset + len(values)])
        values, length = values.view(np.int64), self._words
        return [
            _sorted_distinct(
                values[start + text_idx * length :][
                    : max(end - start - length + 1, end > start)
                ]
            )
            for text_idx, (start, end) in enumerate(pairwise(self._bounds.tolist()))
        ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def sketch_texts(texts: pa.Array, config: SimilarityConfig) -> dict[str, pa.Array]:
    """Compute each text's distinct shingle count, shingle set digest, sketch and `SimilarityConfig.least_overlap`."""
    shingle_sets = Shingler(texts, config.words).hashed()
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    sketch_values = np.concatenate(
        [hashes[: config.sketch_size] for hashes in shingle_sets]
    )
    return {
        "n_shingles": pa.array(sizes),
        "set_digest": pa.array(
            [xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets]
        ),
        "sketch": pa.ListArray.from_arrays(
            sizes_to_offsets(np.minimum(sizes, config.sketch_size)), sketch_values
        ),
        "least_overlap": pa.array(config.least_overlap(sizes)),
    }


class ComparisonTile:
    """A bounded batch of texts for pairwise comparison."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig):
        shingler = Shingler(texts, config.words)
        self._sets = shingler.exact()
        self._hashed = shingler.hashed()
        self._percent = config.percent
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._least_overlaps = config.least_overlap(self._sizes)
        self._sketches = np.full((len(texts), config.sketch_size), _EMPTY_SENTINEL)
        for sketch, hashes in zip(self._sketches, self._hashed, strict=True):
            sketch[: len(hashes)] = hashes[: config.sketch_size]

    def _plausible(self, idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the set size and sketch overlap filters against text `idx`."""
        sizes = self._sizes[candidates]
        query_size = self._sizes[idx]
        candidates = candidates[
            100 * np.minimum(sizes, query_size)
            >= self._percent * np.maximum(sizes, query_size)
        ]
        query = self._sketches[idx]
        sketches = self._sketches[candidates]
        rank_in_query = np.searchsorted(query, sketches)
        is_shared = (query.take(rank_in_query, mode="clip") == sketches) & (
            sketches != _EMPTY_SENTINEL
        )
        rank_in_union = rank_in_query + np.cumsum(~is_shared, axis=1)
        overlaps = (is_shared & (rank_in_union < len(query))).sum(axis=1)
        return candidates[
            overlaps
            >= np.maximum(self._least_overlaps[candidates], self._least_overlaps[idx])
        ]

    def _verified(self, idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that match text `idx` by exact Jaccard similarity, without relying on hashes."""
        query = self._sets[idx]
        shingles = np.concatenate([self._sets[candidate] for candidate in candidates])
        is_shared = (
            query.take(np.searchsorted(query, shingles), mode="clip") == shingles
        )
        overlaps = np.diff(
            sizes_to_offsets(is_shared)[sizes_to_offsets(self._sizes[candidates])]
        )
        return candidates[
            100 * overlaps
            >= self._percent * (len(query) + self._sizes[candidates] - overlaps)
        ]

    def deviations(self, from_first: bool) -> pa.ListArray:
        """Return each text's shingle hashes, as a symmetric difference with the first text if `from_first` is set."""
        diffs = [
            np.setxor1d(row, self._hashed[0], assume_unique=True) if from_first else row
            for row in self._hashed
        ]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, diffs))), np.concatenate(diffs)
        )

    def join_groups(self, groups: np.ndarray) -> np.ndarray:
        """Merge the groups of matching texts, keeping the smallest label, and return each text's group.

        Texts that are already in the same group are not compared.
        """
        groups = groups.copy()
        for idx in range(len(groups)):
            candidates = idx + np.flatnonzero(groups[idx:] != groups[idx])
            for filter_fn in (self._plausible, self._verified):
                candidates = (
                    filter_fn(idx, candidates) if len(candidates) else candidates
                )
            if len(candidates):
                to_merge = np.append(groups[candidates], groups[idx])
                groups[np.isin(groups, to_merge)] = to_merge.min()
        return groups
