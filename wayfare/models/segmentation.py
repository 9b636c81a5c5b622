"""Deterministic k-means clustering of rows by share columns that sum to 1.

Centroids are initialized from a coarse histogram of the shares, whose size is bounded by the grid
rather than the row count. They are then refined with Lloyd's algorithm on the full dataset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import aliased_exprs, derive
from wayfare.models import NotConvergedError
from wayfare.storage import materialize

# With five share columns, this grid yields fewer than 40,000 bins.
_GRID_STEPS = 20
_NUM_STARTS = 16
_MAX_ITERATIONS = 100
# Stop iterating once at most this fraction of rows changes segment.
_CONVERGENCE_TOLERANCE = 0.002
# Shares are summed as fixed-point integers so that sums do not depend on row order.
_FIXED_POINT_SCALE = 2**24


def _compute_bin_means(
    rows: DataFrame, share_cols: Sequence[str], bin_exprs: list[str]
) -> tuple[np.ndarray, ...]:
    """Return the key, row count and mean shares of each non-empty bin, sorted by key."""
    sums = [
        F.expr(f"sum(bigint({share} * {_FIXED_POINT_SCALE}))") for share in share_cols
    ]
    bin_stats = np.array(
        sorted(
            rows.groupBy(*map(F.expr, bin_exprs)).agg(F.count("*"), *sums).collect()
        ),
        float,
    )
    keys, counts, totals = np.split(
        bin_stats.reshape(-1, len(bin_exprs) + 1 + len(share_cols)),
        [len(bin_exprs), len(bin_exprs) + 1],
        axis=1,
    )
    return keys.astype(int), counts[:, 0], totals / counts / _FIXED_POINT_SCALE


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _update_centroids(
    centroids: np.ndarray, points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    updated = centroids.copy()
    for label in np.unique(labels):
        updated[label] = np.average(
            points[labels == label], axis=0, weights=weights[labels == label]
        )
    return updated


def _fit_kmeans(
    points: np.ndarray, weights: np.ndarray, num_segments: int, seed: int
) -> np.ndarray:
    """Run weighted k-means on the histogram from a single k-means++ initialization."""
    rng = np.random.default_rng(seed)
    centroids = np.empty((0, points.shape[1]))
    sampling_weights = weights
    while len(centroids) < num_segments and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        prev_centroids = centroids
        centroids = _update_centroids(
            centroids, points, weights, _squared_distances(points, centroids).argmin(1)
        )
        if np.array_equal(prev_centroids, centroids):
            break
    return centroids


def _nearest(share_cols: Sequence[str], centroids: np.ndarray) -> str:
    distances = [
        " + ".join(
            f"pow({share} - {coord}D, 2)" for share, coord in zip(share_cols, centroid)
        )
        for centroid in centroids.tolist()
    ]
    candidates = ", ".join(
        f"struct({distance} AS distance, {index} AS no)"
        for index, distance in enumerate(distances)
    )
    return f"array_min(array({candidates})).no"


def segment_by_shares(
    rows: DataFrame, share_cols: Sequence[str], num_segments: int = 5
) -> DataFrame:
    """Cluster rows by their shares and add the zero-based cluster label as `segment_no`."""
    rows = materialize(rows)
    _, weights, points = _compute_bin_means(
        rows, share_cols, [f"floor({share} * {_GRID_STEPS})" for share in share_cols]
    )
    if not len(points):
        return derive(rows, segment_no="0")
    candidates = (
        _fit_kmeans(points, weights, num_segments, seed) for seed in range(_NUM_STARTS)
    )
    centroids = min(
        candidates,
        key=lambda candidate: weights
        @ _squared_distances(points, candidate).min(axis=1),
    )
    centroids = np.array(sorted(centroids.tolist(), reverse=True))
    prev_segment_expr = "-1"
    for _ in range(_MAX_ITERATIONS):
        segment_expr = _nearest(share_cols, centroids)
        labels, weights, points = _compute_bin_means(
            rows,
            share_cols,
            aliased_exprs(segment_no=segment_expr, earlier_no=prev_segment_expr),
        )
        if (
            weights[labels[:, 0] != labels[:, 1]].sum()
            <= _CONVERGENCE_TOLERANCE * weights.sum()
        ):
            return derive(rows, segment_no=segment_expr)
        centroids = _update_centroids(centroids, points, weights, labels[:, 0])
        prev_segment_expr = segment_expr
    raise NotConvergedError(
        f"The segments have not settled in {_MAX_ITERATIONS} iterations"
    )
