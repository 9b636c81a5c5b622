"""Polyline simplification of taxi tracks to the fewest pings within a distance tolerance.

Anchors, such as shift endpoints and occupancy changes, are always retained. Between two anchors, a
shortcut from one ping to a later one is valid if every skipped ping is within the tolerance. The
retained pings form a shortest path of shortcuts (Imai-Iri, with the Chan-Chin cone test).
Spark sorts the tracks, and the geometry is computed on Arrow batches.

Very long runs of pings are simplified in chunks. A second pass removes chunk boundary points
(`is_seam`) where the adjacent shortcuts can be merged. It only needs the convex hull of each
shortcut's skipped pings, since the maximum distance to a segment occurs at a hull vertex. Skewed
tracks are distributed across tasks in whole chunks, so the result does not depend on partitioning.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.ordered import following, latest, row_number
from wayfare.operators.taxi.shifts import SHIFT_ID, with_steps
from wayfare.session import register_pickle_by_value
from wayfare.storage import materialize

register_pickle_by_value(__name__)

# Scale factors for the planar projection used to measure distances, valid at the city's latitude.
METRES_PER_DEGREE_LON = 96_000
METRES_PER_DEGREE_LAT = 111_000

# Maximum number of pings per chunk. Bounds the memory and computation per ping.
CHUNK_PINGS = 2048

_SLICES_PER_TASK = 2
_ROUNDING_METRES = 1e-6
_COLUMNS = ["seq", "taxi_id", "shift_id", "ts", "lon", "lat", "free_flag"]
_SCHEMA = "seq bigint, taxi_id string, shift_id bigint, ts timestamp_ntz, lon double, lat double, free_flag int"
_CHUNKED_SCHEMA = f"{_SCHEMA}, stretch_id bigint, point_no bigint, is_seam boolean, outline array<double>"


def _compute_valid_rays(
    points: np.ndarray, is_anchor: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the rays that pass within the tolerance of all intermediate points.

    Entry `[k, i]` is the ray from point i through point i + k + 1. Points are complex numbers.
    Each skipped point narrows the cone of valid bearings from a start point. A start point is
    dropped once its cone is empty or its ray reaches an anchor.
    """
    starts = np.arange(len(points) - 1)
    axis = np.zeros(len(starts), complex)
    low = np.full(len(starts), -np.inf)
    high = np.full(len(starts), np.inf)
    ray_masks = []
    while len(starts):
        ends = starts + len(ray_masks) + 1
        offset = points[ends] - points[starts]
        distance = np.abs(offset)
        is_unconstrained = axis == 0
        exceeds_tolerance = distance > tolerance
        axis = np.where(is_unconstrained & exceeds_tolerance, offset.conj(), axis)
        bearing = np.angle(offset * axis)
        ray_masks.append(np.zeros(len(points), bool))
        ray_masks[-1][starts] = is_unconstrained | (
            (distance > 0) & (low <= bearing) & (bearing <= high)
        )
        half_angle = np.arcsin(tolerance / distance[exceeds_tolerance])
        low[exceeds_tolerance] = np.maximum(
            low[exceeds_tolerance], bearing[exceeds_tolerance] - half_angle
        )
        high[exceeds_tolerance] = np.minimum(
            high[exceeds_tolerance], bearing[exceeds_tolerance] + half_angle
        )
        is_active = (low <= high) & ~is_anchor[ends]
        starts = starts[is_active]
        axis = axis[is_active]
        low = low[is_active]
        high = high[is_active]
    return np.array(ray_masks)


def simplify_polyline(
    points: np.ndarray, is_anchor: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the sorted point indices of a minimal simplification that retains all anchors and both endpoints."""
    num_points = len(points)
    is_anchor = is_anchor.copy()
    is_anchor[[0, -1]] = True
    forward = _compute_valid_rays(points, is_anchor, tolerance)
    backward = _compute_valid_rays(points[::-1], is_anchor[::-1], tolerance)
    # A segment is within the tolerance of a point if and only if the rays from both endpoints are.
    shortcuts = np.zeros((num_points, min(len(forward), len(backward))), bool)
    max_length = np.ones(num_points, int)
    for length, (forward_mask, backward_mask) in enumerate(zip(forward, backward), 1):
        valid_starts = np.flatnonzero(
            forward_mask[:-length] & backward_mask[::-1][length:]
        )
        shortcuts[valid_starts, length - 1] = True
        max_length[valid_starts] = length
    hops_to_end = np.zeros(num_points, int)
    successor = np.full(num_points, num_points)
    for start in range(num_points - 2, -1, -1):
        ends = start + 1 + shortcuts[start, : max_length[start]].nonzero()[0]
        successor[start] = ends[hops_to_end[ends].argmin()]
        hops_to_end[start] = hops_to_end[successor[start]] + 1
    retained_idx = [0]
    while successor[retained_idx[-1]] < num_points:
        retained_idx.append(successor[retained_idx[-1]])
    return np.array(retained_idx)


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Return the vertices of the convex hull, using Andrew's monotone chain algorithm."""
    sorted_points = np.unique(points).tolist()
    vertices = []
    for sweep in (sorted_points, sorted_points[::-1]):
        chain = []
        for point in sweep:
            while (
                len(chain) > 1
                and ((chain[-1] - chain[-2]).conjugate() * (point - chain[-2])).imag
                <= 0
            ):
                chain.pop()
            chain.append(point)
        vertices += chain
    return np.unique(vertices)


def _is_valid_shortcut(
    start: complex, end: complex, skipped: np.ndarray, tolerance: float
) -> bool:
    projection = (
        np.clip(((skipped - start) / (end - start)).real, 0, 1) if end != start else 0
    )
    return np.abs(skipped - start - projection * (end - start)).max() <= tolerance


def _project_to_plane(lon: pa.Array, lat: pa.Array) -> np.ndarray:
    return (
        np.asarray(lon) * METRES_PER_DEGREE_LON
        + 1j * np.asarray(lat) * METRES_PER_DEGREE_LAT
    )


def _simplify_batch(pings: pa.RecordBatch, tolerance: float) -> pa.RecordBatch:
    """Simplify one batch and return the retained pings.

    If a ping's shortcut touches a chunk boundary, `outline` holds its start, convex hull and end.
    """
    is_run_end = np.append(
        (np.diff(pings["point_no"]) != 1) | (np.diff(pings["shift_id"]) != 0), True
    )
    is_anchor = np.array(pings["is_anchor"]) | is_run_end | np.roll(is_run_end, 1)
    is_boundary = is_anchor & ~np.array(pings["must_stay"])
    precedes_boundary = np.where(
        is_run_end, ~np.array(pings["ends_shift"]), np.roll(is_boundary, -1)
    )
    points = _project_to_plane(pings["lon"], pings["lat"])
    next_points = _project_to_plane(pings["onward_lon"], pings["onward_lat"])
    retained_idx = simplify_polyline(points, is_anchor, tolerance)
    last_covered_idx = np.append(retained_idx[1:], len(points)) - 1
    outlines = [None] * len(retained_idx)
    for i in np.flatnonzero(
        is_boundary[retained_idx] | precedes_boundary[last_covered_idx]
    ):
        start, last = retained_idx[i], last_covered_idx[i]
        outlines[i] = np.hstack(
            [points[start], convex_hull(points[start : last + 1]), next_points[last]]
        ).view(float)
    simplified = (
        pings.select([*_COLUMNS, "stretch_id", "point_no"])
        .take(retained_idx)
        .append_column("is_seam", is_boundary[retained_idx])
    )
    return simplified.append_column(
        "outline", pa.array(outlines, pa.list_(pa.float64()))
    )


def _filter_required_boundaries(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Yield the chunk boundary points that the incoming shortcut cannot be extended past.

    Input pings must be sorted and have a non-null `outline`.
    """
    start, skipped = 0j, np.empty(0, complex)
    for batch in batches:
        required_mask = []
        for is_boundary, outline in zip(
            batch["is_seam"].to_pylist(), batch["outline"], strict=True
        ):
            outline = outline.values.to_numpy().view(complex)
            can_extend = is_boundary and _is_valid_shortcut(
                start, outline[-1], np.append(skipped, outline), tolerance
            )
            start, skipped = (
                (start, convex_hull(np.append(skipped, outline)))
                if can_extend
                else (outline[0], outline)
            )
            required_mask.append(is_boundary and not can_extend)
        yield batch.filter(required_mask).select(_COLUMNS)


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify each batch up to its last anchor and carry over the remainder, so batching does not affect the result."""
    remainder = None
    for batch in batches:
        pings = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_anchor = int(np.flatnonzero(pings["is_anchor"]).max(initial=0))
        remainder = pings[last_anchor:]
        if last_anchor:
            yield _simplify_batch(pings[: last_anchor + 1], tolerance)[:-1]
    if remainder is not None and len(remainder):
        yield _simplify_batch(remainder, tolerance)


def simplify_tracks(valid_pings: DataFrame, tolerance_metres: float = 50) -> DataFrame:
    """Return a subset of pings such that every dropped ping is within the tolerance of the simplified track."""
    tracks = (
        with_steps(valid_pings)
        .derive(
            must_stay="opens_shift OR ends_shift OR free_flag != previous_free_flag"
        )
        # Consecutive duplicate positions are equally far from the simplified track, so repeats can be dropped.
        .where("must_stay OR lon != previous_lon OR lat != previous_lat")
        .scan(
            shift_id=SHIFT_ID,
            stretch_id=latest("IF(must_stay, seq, NULL)"),
            point_no=row_number(),
            onward_lon=following("lon"),
            onward_lat=following("lat"),
        )
        .derive(
            is_anchor=f"must_stay OR point_no % {CHUNK_PINGS} IN (0, {CHUNK_PINGS - 1})"
        )
    )
    required_columns = [
        *_COLUMNS,
        "stretch_id",
        "point_no",
        "onward_lon",
        "onward_lat",
        "must_stay",
        "ends_shift",
        "is_anchor",
    ]
    pings = tracks.rows_by_slice.where("slice_no IS NULL").select(*required_columns)
    if tracks.hot_slices:
        skewed_pings = tracks.rows_by_slice.where("slice_no IS NOT NULL").select(
            *required_columns
        )
        num_partitions = tracks.hot_slices // _SLICES_PER_TASK + 1
        pings = pings.union(
            skewed_pings.repartition(
                num_partitions, "taxi_id", F.expr(f"point_no div {CHUNK_PINGS}")
            )
        )
    tolerance = tolerance_metres - _ROUNDING_METRES
    sorted_pings = pings.sortWithinPartitions("taxi_id", "ts", "seq")
    simplified_chunks = materialize(
        sorted_pings.mapInArrow(
            partial(_simplify_batches, tolerance=tolerance), _CHUNKED_SCHEMA
        )
    )
    required_boundaries = (
        simplified_chunks.where("outline IS NOT NULL")
        .repartition("stretch_id")
        .sortWithinPartitions("stretch_id", "point_no")
        .mapInArrow(partial(_filter_required_boundaries, tolerance=tolerance), _SCHEMA)
    )
    return (
        simplified_chunks.where("NOT is_seam")
        .select(*_COLUMNS)
        .unionByName(required_boundaries)
    )
