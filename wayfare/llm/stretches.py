"""Content-defined chunking that always puts identical windows in chunks with the same anchor.

A window is a fixed-length substring. Its anchor is the shorter substring within it that has the minimum
hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). A chunk is the text covered by a run of
consecutive windows with the same anchor, so every window belongs to exactly one chunk.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from wayfare.llm.batches import get_utf8_buffers
from wayfare.llm.suffix_sorting import WORD_BYTES, sliding_word_view

# Number of windows processed at once, chosen so that their arrays fit in the CPU cache.
_BLOCK_WINDOWS = 2**15
# Repetitive text can keep the same anchor indefinitely, so split it at this multiple of a normal anchor's run.
_MAX_RUN_LENGTH = 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _doubling_shifts(span: int, target: int) -> list[int]:
    """Return the shifts that grow a rolling aggregate from `span` to `target` positions by repeated doubling."""
    shifts = []
    while span < target:
        shifts.append(min(span, target - span))
        span += shifts[-1]
    return shifts


def _find_anchor_changes(
    data: np.ndarray, window_len: int, anchor_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the hash of each new anchor."""
    hash_shifts = _doubling_shifts(WORD_BYTES, anchor_len)
    min_shifts = _doubling_shifts(1, window_len - anchor_len + 1)
    positions = np.arange(_BLOCK_WINDOWS + window_len, dtype=np.uint64)
    position_mask = np.uint64(2 ** len(positions).bit_length() - 1)
    changes = []
    for start in range(0, len(data) - window_len + 1, _BLOCK_WINDOWS):
        hashes = sliding_word_view(
            data[start : start + _BLOCK_WINDOWS + window_len - 1], "<"
        ) * np.uint64(_HASH_MULTIPLIER)
        hashes ^= hashes >> 32
        for step, shift in enumerate(hash_shifts):
            hashes = (
                hashes[:-shift] * np.uint64(pow(_HASH_MULTIPLIER, 2**step, 2**64))
                + hashes[shift:]
            )
        # Pack the position into the low bits so that ties go to the leftmost hash and its position can be recovered.
        minima = hashes & ~position_mask | positions[: len(hashes)]
        for shift in min_shifts:
            minima = np.minimum(minima[:-shift], minima[shift:])
        window_starts = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        anchor_starts = (minima[window_starts] & position_mask).astype(np.int64)
        changes.append(
            (start + window_starts, start + anchor_starts, hashes[anchor_starts])
        )
    window_starts, anchor_starts, hashes = map(
        np.concatenate, zip(*changes, strict=True)
    )
    is_change = np.diff(anchor_starts, prepend=-1) != 0
    return window_starts[is_change], hashes[is_change].view(np.int64)


def split_into_chunks(
    texts: pa.Array, window_len: int, anchor_len: int
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Split texts of at least `window_len` bytes into chunks, and return each chunk's source row and columns.

    The columns are `start`, `size`, the `anchor` hash, the number of anchor occurrences (`places`) and
    a `digest` of the chunk's bytes. Identical windows never share the same anchor occurrence.
    """
    data, offsets = get_utf8_buffers(texts)
    changes, hashes = _find_anchor_changes(data, window_len, anchor_len)
    # Windows that start at or after a text's limit extend into the next text.
    limits = offsets[1:] - window_len + 1
    boundaries = np.unique(np.concatenate([changes, offsets[:-1], limits]))
    rows = np.searchsorted(offsets, boundaries, "right") - 1
    runs = np.flatnonzero(boundaries < limits[rows])
    starts, ends, rows = boundaries[runs], boundaries[runs + 1], rows[runs]
    anchors = hashes[np.searchsorted(changes, starts, "right") - 1]

    run_keys = np.stack(
        [
            rows,
            anchors,
            (starts - offsets[rows])
            // (_MAX_RUN_LENGTH * (window_len - anchor_len + 1)),
        ]
    )
    first_runs = np.append(
        0, np.flatnonzero((run_keys[:, 1:] != run_keys[:, :-1]).any(axis=0)) + 1
    )
    run_counts = np.diff(first_runs, append=len(runs))
    starts, ends, rows = (
        starts[first_runs],
        ends[first_runs + run_counts - 1] + window_len - 1,
        rows[first_runs],
    )
    raw = data.tobytes()
    digests = [
        xxh3_128_digest(raw[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return rows, {
        "start": pa.array(starts - offsets[rows], pa.int32()),
        "size": pa.array(ends - starts, pa.int32()),
        "anchor": pa.array(anchors[first_runs]),
        "places": pa.array(run_counts, pa.int32()),
        "digest": pa.array(digests),
    }
