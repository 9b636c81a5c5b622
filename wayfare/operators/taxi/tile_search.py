"""Nearest-neighbour search over the pings of a single task, using a grid that is refined in dense areas."""

from itertools import product

import numpy as np
import pyarrow as pa

from wayfare.functions.geo import EARTH_RADIUS_KM
from wayfare.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Allows for floating-point error in the chord distance, which is only used to prefilter candidate pairs.
TOLERANCE_KM = 1e-9

_RADIUS_GROWTH = 4
_MIN_RADIUS_KM = 0.0001
_MAX_PAIRS_PER_BATCH = 2**18
# Cube coordinates and period are hashed into one key. Collisions only add candidates that are filtered out later.
_HASH_MULTIPLIERS = np.array(
    [0x1E3779B97F4A7C15, 0x42B2AE3D27D4EB4F, 0x165667B19E3779F9]
)

Points = dict[str, np.ndarray]


def _to_points(table: pa.Table, taxi_codes: np.ndarray) -> Points:
    points = {
        name: table[name].to_numpy()
        for name in ("id", "period", "second", "lon", "lat")
    }
    lon = np.radians(points["lon"])
    lat = np.radians(points["lat"])
    xyz = EARTH_RADIUS_KM * np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return {**points, "place": xyz, "taxi": taxi_codes, "row": np.arange(len(table))}


def _select_points(points: Points, indexer: np.ndarray) -> Points:
    return {name: values[indexer] for name, values in points.items()}


def _haversine_km(origin: Points, destination: Points) -> np.ndarray:
    lon_term, lat_term = (
        np.sin(np.radians(destination[axis] - origin[axis]) / 2) ** 2
        for axis in ("lon", "lat")
    )
    haversine = (
        lat_term
        + np.cos(np.radians(origin["lat"]))
        * np.cos(np.radians(destination["lat"]))
        * lon_term
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def _find_neighbour_cubes(
    searches: Points, pings: Points, reach: float
) -> tuple[Points, np.ndarray, np.ndarray]:
    """Return the pings sorted by cube hash, plus the offsets and ping counts of the eight cubes around each search."""
    cube_size = 2 * reach
    ping_hashes = (
        np.floor(pings["place"] / cube_size).astype(np.int64) @ _HASH_MULTIPLIERS
        + pings["period"]
    )
    order = np.argsort(ping_hashes)
    corner_hashes = (
        np.floor((searches["place"] - reach) / cube_size).astype(np.int64)
        @ _HASH_MULTIPLIERS
        + searches["period"]
    )
    neighbour_hashes = (
        corner_hashes[:, None]
        + np.array(list(product((0, 1), repeat=3))) @ _HASH_MULTIPLIERS
    )
    starts, ends = (
        np.searchsorted(ping_hashes[order], neighbour_hashes, side)
        for side in ("left", "right")
    )
    return _select_points(pings, order), starts, ends - starts


def _nearest(
    searches: Points,
    pings: Points,
    radius_km: float,
    max_age: int,
    refine_threshold: int,
) -> np.ndarray:
    """Return the `row` index of the nearest ping within the radius for each search, or -1 if there is none."""
    padded_radius = radius_km + TOLERANCE_KM
    nearest_rows = np.full(len(searches["row"]), -1)
    pings, starts, counts = _find_neighbour_cubes(
        searches, pings, padded_radius + TOLERANCE_KM
    )
    if (
        radius_km > _MIN_RADIUS_KM
        and (is_dense := counts.sum(axis=1) > refine_threshold).any()
    ):
        bounds = (starts[is_dense], starts[is_dense] + counts[is_dense])
        start_counts, end_counts = (
            np.bincount(bound.ravel(), minlength=len(pings["row"]) + 1)
            for bound in bounds
        )
        nearby_pings = _select_points(
            pings, np.flatnonzero(np.cumsum(start_counts - end_counts))
        )
        nearest_rows[is_dense] = _nearest(
            _select_points(searches, is_dense),
            nearby_pings,
            radius_km / _RADIUS_GROWTH,
            max_age,
            refine_threshold,
        )
        counts[nearest_rows >= 0] = 0
    pair_counts = counts.sum(axis=1)
    min_chord = np.full(len(counts), padded_radius)
    for batch in np.split(
        np.arange(len(pair_counts)),
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _MAX_PAIRS_PER_BATCH)) + 1,
    ):
        lengths = counts[batch].ravel()
        search_idx = np.repeat(batch, pair_counts[batch])
        ping_idx = np.arange(len(search_idx)) + np.repeat(
            starts[batch].ravel() + lengths - np.cumsum(lengths), lengths
        )
        age = searches["second"][search_idx] - pings["second"][ping_idx]
        is_eligible = (
            (age >= 0)
            & (age <= max_age)
            & (searches["taxi"][search_idx] != pings["taxi"][ping_idx])
        )
        search_idx = search_idx[is_eligible]
        ping_idx = ping_idx[is_eligible]
        chord = np.linalg.norm(
            searches["place"][search_idx] - pings["place"][ping_idx], axis=1
        )
        np.minimum.at(min_chord, search_idx, chord)
        is_candidate = (min_chord[search_idx] < padded_radius) & (
            chord <= min_chord[search_idx] + TOLERANCE_KM
        )
        search_idx = search_idx[is_candidate]
        candidates = _select_points(pings, ping_idx[is_candidate])
        order = np.lexsort(
            (
                ~candidates["id"],
                -candidates["second"],
                _haversine_km(_select_points(searches, search_idx), candidates),
                search_idx,
            )
        )
        matched_idx, best_idx = np.unique(search_idx[order], return_index=True)
        nearest_rows[matched_idx] = candidates["row"][order[best_idx]]
    return nearest_rows


def find_nearest_pings(
    searches: pa.Table,
    pings: pa.Table,
    radius_km: float,
    max_age: int,
    refine_threshold: int,
) -> pa.Table:
    """Match each search to the nearest recent ping from another taxi in the same period and within the radius.

    Both tables must have `id`, `taxi_id`, `period`, `second`, `lon` and `lat`. Output columns are
    prefixed with `search_` and `ping_`, and unmatched searches are omitted. Ties are broken by latest
    time, then highest id. A search with more than `refine_threshold` candidates tries a smaller
    radius first. Any match there is final, since no ping outside that radius can be nearer.
    """
    taxi_ids = pa.concat_arrays(
        [table["taxi_id"].combine_chunks() for table in (searches, pings)]
    )
    taxi_codes = np.split(
        taxi_ids.dictionary_encode().indices.to_numpy(), [len(searches)]
    )
    nearest_rows = _nearest(
        _to_points(searches, taxi_codes[0]),
        _to_points(pings, taxi_codes[1]),
        radius_km,
        max_age,
        refine_threshold,
    )
    matches = {
        "search": searches.take(np.flatnonzero(nearest_rows >= 0)),
        "ping": pings.take(nearest_rows[nearest_rows >= 0]),
    }
    return pa.table(
        {
            f"{prefix}_{name}": table[name]
            for prefix, table in matches.items()
            for name in table.column_names
        }
    )
