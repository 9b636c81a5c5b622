"""Learned binary codes for unit vectors, with multi-index hashing for Hamming distance search.

Codes are learned by iterative quantization (Gong and Lazebnik, 2011). Probing follows Norouzi,
Punjani and Fleet (2012): by the pigeonhole principle, if two codes differ in at most r bits, one of
their m substrings differs in at most r / m bits, so probing nearby buckets finds every such code.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise
from math import ceil
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from wayfare.llm.batches import sizes_to_offsets, ranges

CODE_BITS = 64

_ROTATION_STEPS = 30
_SUBSTRING_BITS = (4, 22)
# Probing a bucket costs about as much as comparing this many codes.
_CODES_PER_BUCKET = 16


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of L2-normalized rows."""
    matrix = np.array(
        pa.chunked_array(vectors).combine_chunks().flatten(), np.float64
    ).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class BinaryCoder:
    """Binary encoder where bit i records which side of hyperplane i a vector lies on.

    All hyperplanes pass through the data's `centre`. Nearly all vectors are at least `clearance` away from it.
    """

    centre: np.ndarray
    planes: np.ndarray
    clearance: float = 1.0

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each row as a 64-bit code."""
        return (
            np.packbits((unit_vectors - self.centre) @ self.planes > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )

    def radii(
        self, unit_vectors: np.ndarray, cosines: np.ndarray, confidence: float
    ) -> np.ndarray:
        """Return each row's Hamming radius that covers a vector at the given cosine with the given confidence.

        A hyperplane separates two vectors with probability angle / pi, with the angle measured at the centre.
        """
        if confidence >= 1:
            return np.full(len(unit_vectors), CODE_BITS, np.uint8)
        norm_products = np.maximum(
            self.clearance * np.linalg.norm(unit_vectors - self.centre, axis=1), 1e-12
        )
        flip_probs = (
            np.arccos(np.clip(1 - (1 - cosines) / norm_products, -1, 1)) / np.pi
        )
        margins = NormalDist().inv_cdf(confidence) * np.sqrt(
            CODE_BITS * flip_probs * (1 - flip_probs)
        )
        return (
            np.ceil(CODE_BITS * flip_probs + margins)
            .clip(0, CODE_BITS)
            .astype(np.uint8)
        )


def fit_coder(unit_vectors: np.ndarray, seed: int = 0) -> BinaryCoder:
    """Fit a coder by projecting the sample onto its principal axes and rotating to minimize quantization error.

    Vectors with fewer than `CODE_BITS` dimensions use several independently initialized rotations.
    """
    centre = unit_vectors.sum(axis=0) / (len(unit_vectors) + 1)
    centred = unit_vectors - centre
    principal_axes = np.linalg.svd(centred, full_matrices=False).Vh[:CODE_BITS].T
    projected = centred @ principal_axes
    num_components = principal_axes.shape[1]
    rng, planes = np.random.default_rng(seed), []
    for _ in range(ceil(CODE_BITS / num_components)):
        rotation = np.linalg.qr(rng.standard_normal((num_components, num_components))).Q
        for _ in range(_ROTATION_STEPS):
            u, _, vh = np.linalg.svd(
                projected.T @ np.sign(projected @ rotation) + 1e-6 * rotation
            )
            rotation = u @ vh
        planes.append(principal_axes @ rotation)
    return BinaryCoder(
        centre,
        np.hstack(planes)[:, :CODE_BITS],
        np.quantile(np.linalg.norm(centred, axis=1), 0.05),
    )


def make_random_coder(dimensions: int) -> BinaryCoder:
    """Create a deterministic random-hyperplane coder, for use when there are too few vectors to fit one."""
    return BinaryCoder(
        np.zeros(dimensions),
        np.random.default_rng(dimensions).standard_normal((dimensions, CODE_BITS)),
    )


class SubstringLayout:
    """Substring boundaries, sized from the number of `codes` so that each bucket holds only a few codes.

    Each search step increases one substring's search radius by one bit. A code not found in steps
    0 to r is outside the radius of every substring, so it differs in more than r bits.
    """

    def __init__(self, codes: int):
        num_tables = ceil(
            CODE_BITS
            / np.clip((codes // _CODES_PER_BUCKET).bit_length(), *_SUBSTRING_BITS)
        )
        self.bits = [
            range(*bounds)
            for bounds in pairwise(
                CODE_BITS * i // num_tables for i in range(num_tables + 1)
            )
        ]
        self.masks = np.array(
            [2**bits.stop - 2**bits.start for bits in self.bits], np.uint64
        )

    def probes(self, step: int) -> tuple[int, np.ndarray]:
        """Return the index of the table to probe at `step`, and one XOR mask per bucket to probe."""
        radius, table_idx = divmod(step, len(self.bits))
        flip_masks = map(
            sum, combinations([2**bit for bit in self.bits[table_idx]], radius)
        )
        return table_idx, np.fromiter(flip_masks, np.uint64)


class MultiIndex:
    """Task-local index with one hash table per code substring. Lookups read only the probed buckets."""

    def __init__(self, codes: np.ndarray):
        self._substrings = SubstringLayout(len(codes))
        self._probes = {}
        self._tables = []
        for table_idx, bits in enumerate(self._substrings.bits):
            keys = self._keys(codes, table_idx)
            sizes = np.bincount(keys, minlength=2 ** len(bits))
            row_indices = np.argsort(keys)
            self._tables.append(
                (sizes_to_offsets(sizes), sizes, row_indices, codes[row_indices])
            )

    def _keys(self, codes: np.ndarray, table_idx: int) -> np.ndarray:
        return (
            (codes & self._substrings.masks[table_idx])
            >> self._substrings.bits[table_idx].start
        ).view(np.int64)

    def newly_met(
        self, codes: np.ndarray, radii: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of matches within each query's radius that are first found at `step`."""
        if step not in self._probes:
            self._probes[step] = self._substrings.probes(step)
        table_idx, flip_masks = self._probes[step]
        offsets, sizes, row_indices, sorted_codes = self._tables[table_idx]
        buckets = self._keys(codes[:, None] ^ flip_masks, table_idx)
        positions = ranges(offsets[buckets.ravel()], sizes[buckets.ravel()])
        hit_counts = sizes[buckets].sum(axis=1)
        diff_bits = sorted_codes.take(positions) ^ codes.repeat(hit_counts)
        matches = np.flatnonzero(
            np.bitwise_count(diff_bits) <= radii.repeat(hit_counts)
        )
        diff_bits = diff_bits.take(matches)
        is_new = np.ones(len(matches), bool)
        masks = self._substrings.masks
        for mask_idx, mask in enumerate(masks):
            is_new &= np.bitwise_count(diff_bits & mask) >= ceil(
                (step - mask_idx) / len(masks)
            )
        matches = matches[is_new]
        return np.searchsorted(
            np.cumsum(hit_counts), matches, "right"
        ), row_indices.take(positions.take(matches))
