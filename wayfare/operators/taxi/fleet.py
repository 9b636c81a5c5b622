"""Chain rides into as few vehicle duties as possible (Vazifeh et al., 2018).

Each drop-off matched to a reachable pickup saves one vehicle, so a maximum bipartite matching
minimizes the number of duties. Candidate pairs grow quadratically with fleet size and are never
materialized. Instead, slots (matched pairs and unmatched endpoints) are sorted along a space-time
Z-order curve and split into equal-sized blocks, and each block maximizes its local matching with
augmenting paths. Each iteration shifts and rescales the curve, until the improvement is negligible.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import cycle
from operator import or_
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfare.functions.columns import derive
from wayfare.functions.geo import EARTH_RADIUS_KM, globe_position
from wayfare.operators.graph.components import with_components
from wayfare.operators.ordered import first, prepare_ordered_scan, row_number
from wayfare.session import register_pickle_by_value
from wayfare.storage import IterationState, materialize

register_pickle_by_value(__name__)

# Number of slots (matched pairs and unmatched endpoints) per block.
BLOCK_SLOTS = 4096

# A block's time span cycles through: equal to the time to drive across it, much shorter, much longer.
_TIME_SCALE_FACTORS = (1, 1 / 8, 8)
# The Z-order curve has 1 km resolution and only wraps around beyond the Earth's diameter.
_Z_ORDER_BITS = 14
_MIN_IMPROVEMENT = 0.003
_DROPOFFS_PER_BATCH = 64
_ENDPOINT_TYPE = (
    "struct<ride_id: bigint, second: bigint, x: double, y: double, z: double>"
)


@dataclass(frozen=True)
class ReachLimits:
    """Chaining limits: a pickup must be within `gap_seconds` after a drop-off and reachable in time at `speed_kmh`."""

    gap_seconds: int = 900
    speed_kmh: float = 20


def _reachability_matrix(
    dropoff_xyz: np.ndarray,
    dropoff_times: np.ndarray,
    pickup_xyz: np.ndarray,
    pickup_times: np.ndarray,
    reach: ReachLimits,
) -> np.ndarray:
    """Return a boolean matrix where `[i, j]` is true if pickup j is reachable from drop-off i.

    A single matrix product gives each pair's squared chord length minus its squared drivable distance.
    Great-circle distance is computed only where rounding or the Earth's curvature could flip the sign.
    """
    km_per_second = reach.speed_kmh / 3600
    signs = np.array([1, 1, 1, -1])
    left = np.column_stack(
        [
            dropoff_xyz - dropoff_xyz[0],
            km_per_second * (dropoff_times - dropoff_times[0]),
        ]
    )
    right = np.column_stack(
        [pickup_xyz - dropoff_xyz[0], km_per_second * (pickup_times - dropoff_times[0])]
    )
    tolerance = (
        (km_per_second * reach.gap_seconds) ** 4 / EARTH_RADIUS_KM**2
        + 1e-9
        + 1e-13 * (np.max(left**2) + np.max(right**2))
    )
    left = np.column_stack([-2 * signs * left, left**2 @ signs, np.ones(len(left))])
    excess = left @ np.vstack([right.T, np.ones(len(right)), right**2 @ signs])
    reachable = (
        (excess <= tolerance)
        & (pickup_times > dropoff_times[:, None])
        & (pickup_times <= dropoff_times[:, None] + reach.gap_seconds)
    )
    dropoff_idx, pickup_idx = np.divmod(
        np.flatnonzero(reachable & (excess >= -tolerance)), len(pickup_times)
    )
    half_chords = np.linalg.norm(
        pickup_xyz[pickup_idx] - dropoff_xyz[dropoff_idx], axis=1
    ) / (2 * EARTH_RADIUS_KM)
    distance_km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(half_chords, 1))
    reachable[dropoff_idx, pickup_idx] = 3600 * distance_km <= reach.speed_kmh * (
        pickup_times[pickup_idx] - dropoff_times[dropoff_idx]
    )
    return reachable


def _build_successor_bitmasks(
    dropoffs: pa.StructArray, pickups: pa.StructArray, reach: ReachLimits
) -> list[int]:
    """Return a bitmask of reachable pickups for each drop-off. `pickups` must be sorted by time."""
    (dropoff_times, dropoff_xyz), (pickup_times, pickup_xyz) = (
        (
            endpoints.field("second").to_numpy(),
            np.column_stack([endpoints.field(axis) for axis in "xyz"]),
        )
        for endpoints in (dropoffs, pickups)
    )
    successor_masks = [0] * len(dropoff_times)
    time_order = np.argsort(dropoff_times)
    for offset in range(0, len(dropoff_times), _DROPOFFS_PER_BATCH):
        batch_idx = time_order[offset : offset + _DROPOFFS_PER_BATCH]
        low, high = np.searchsorted(
            pickup_times,
            [
                dropoff_times[batch_idx[0]],
                dropoff_times[batch_idx[-1]] + reach.gap_seconds,
            ],
            "right",
        ).tolist()
        if low < high:
            reachable = _reachability_matrix(
                dropoff_xyz[batch_idx],
                dropoff_times[batch_idx],
                pickup_xyz[low:high],
                pickup_times[low:high],
                reach,
            )
            for left, bits in zip(
                batch_idx.tolist(),
                np.packbits(reachable, axis=1, bitorder="little"),
                strict=True,
            ):
                successor_masks[left] = int.from_bytes(bits.tobytes(), "little") << low
    return successor_masks


def augment_matching(
    successor_masks: list[int], matching: dict[int, int]
) -> dict[int, int]:
    """Extend `matching` to a maximum one, keeping its vertices matched. Bit j of `successor_masks[i]` marks edge (i, j)."""
    matching, right_to_left = dict(matching), {
        right: left for left, right in matching.items()
    }
    # Vertices visited by a failed search cannot be on a later augmenting path, so they are pruned.
    candidates = reduce(or_, successor_masks, 0)
    unmatched = candidates & ~sum(1 << right for right in right_to_left)
    for root in (left for left in range(len(successor_masks)) if left not in matching):
        unvisited = candidates
        parents = {root: None}
        queue = [root]
        queue_iter, left, neighbours = iter(queue), root, 0
        while not successor_masks[left] & unmatched:
            while not neighbours and (parent := next(queue_iter, None)) is not None:
                neighbours = successor_masks[parent] & unvisited
                unvisited ^= neighbours
            if not neighbours:
                candidates = unvisited
                break
            right = neighbours.bit_length() - 1
            neighbours ^= 1 << right
            left = right_to_left[right]
            parents[left] = parent
            queue.append(left)
        else:
            neighbours = successor_masks[left] & unmatched
            right = (neighbours & -neighbours).bit_length() - 1
            unmatched ^= 1 << right
            while left is not None:
                right_to_left[right], matching[left], right = (
                    left,
                    right,
                    matching.get(left),
                )
                left = parents[left]
    return matching


def _rematch_slots(slots: pa.Table, reach: ReachLimits) -> pa.Table:
    """Rematch a block's slots to maximize the number of pairs. Each slot has a `dropoff`, a `pickup` or both."""
    slots = slots.append_column("start", slots.flatten()["pickup.second"]).sort_by(
        "start"
    )
    dropoffs, pickups = (
        slots[endpoint].drop_null().combine_chunks()
        for endpoint in ("dropoff", "pickup")
    )
    # Slots with a pickup sort first, so their slot index equals their pickup index.
    dropoff_slots = enumerate(np.flatnonzero(slots["dropoff"].is_valid()).tolist())
    matching = augment_matching(
        _build_successor_bitmasks(dropoffs, pickups, reach),
        {left: slot for left, slot in dropoff_slots if slot < len(pickups)},
    )
    pairs = [(left, matching.get(left)) for left in range(len(dropoffs))]
    pairs += [
        (None, right) for right in set(range(len(pickups))) - set(matching.values())
    ]
    dropoff_idx, pickup_idx = (
        pa.array(indices, pa.int64()) for indices in zip(*pairs, strict=True)
    )
    return pa.table(
        {"dropoff": dropoffs.take(dropoff_idx), "pickup": pickups.take(pickup_idx)}
    )


def _rematch_blocks(
    batches: Iterator[pa.RecordBatch], reach: ReachLimits, block_slots: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > block_slots:
            yield from _rematch_slots(
                pa.table(buffer[:block_slots]), reach
            ).to_batches()
            buffer = buffer[block_slots:]
    if buffer:
        yield from _rematch_slots(pa.table(buffer), reach).to_batches()


def _sort_by_z_order(
    slots: DataFrame, seconds_per_step: float, rng: Random
) -> DataFrame:
    """Sort slots along a Z-order curve with a random origin, breaking ties randomly."""
    scales = {"x": 1, "y": 1, "z": 1, "second": seconds_per_step}
    grid_coords = {
        axis: f"floor(nvl(pickup, dropoff).{axis} / {scale}D + {rng.uniform(0, 2**_Z_ORDER_BITS)}D)"
        for axis, scale in scales.items()
    }
    interleave_exprs = (
        " | ".join(
            f"shiftleft({axis} & {2**bit}, {3 * bit + axis_idx})"
            for bit in range(_Z_ORDER_BITS)
        )
        for axis_idx, axis in enumerate(scales)
    )
    sort_keys = {
        "lap": f"shiftright(second, {_Z_ORDER_BITS})",
        "point": " | ".join(f"({expr})" for expr in interleave_exprs),
        "draw": f"xxhash64({rng.getrandbits(31)}, dropoff, pickup)",
    }
    return (
        derive(derive(slots, **grid_coords), **sort_keys)
        .orderBy(*sort_keys)
        .select(*slots.columns)
    )


def _endpoint_sql(endpoint: str) -> str:
    position_sql = ", ".join(
        globe_position(f"{endpoint}_lon", f"{endpoint}_lat").values()
    )
    return f"CAST(struct(ride_id, bigint({endpoint}_ts - TIMESTAMP_NTZ '1970-01-01'), {position_sql}) AS {_ENDPOINT_TYPE})"


def _match_consecutive_rides(
    rides: DataFrame, reach: ReachLimits, block_slots: int
) -> DataFrame:
    """Return edges linking a ride (`src`) to the next ride served by the same vehicle (`dst`)."""
    slots = rides.selectExpr(
        f"stack(2, {_endpoint_sql('dropoff')}, NULL, NULL, {_endpoint_sql('pickup')}) AS (dropoff, pickup)"
    )
    rematch = partial(_rematch_blocks, reach=reach, block_slots=block_slots)
    state = IterationState()
    rng = Random(0)
    duty_counts = []
    for time_scale in cycle(_TIME_SCALE_FACTORS):
        sorted_slots = _sort_by_z_order(slots, time_scale * 3600 / reach.speed_kmh, rng)
        slots = state.store(
            sorted_slots.mapInArrow(
                rematch, f"dropoff {_ENDPOINT_TYPE}, pickup {_ENDPOINT_TYPE}"
            )
        )
        duty_counts = [
            *duty_counts[-len(_TIME_SCALE_FACTORS) :],
            slots.where("dropoff IS NULL").count(),
        ]
        if (
            len(duty_counts) > len(_TIME_SCALE_FACTORS)
            and duty_counts[0] <= (1 + _MIN_IMPROVEMENT) * duty_counts[-1]
        ):
            return slots.selectExpr(
                "dropoff.ride_id AS src", "pickup.ride_id AS dst"
            ).dropna()


def chain_duties(
    rides: DataFrame, reach: ReachLimits | None = None, block_slots: int = BLOCK_SLOTS
) -> DataFrame:
    """Assign each ride a `duty_id` (the id of the duty's first ride) and a 1-based `ride_no` within that duty."""
    endpoint_columns = (
        f"{endpoint}_{field}"
        for endpoint in ("pickup", "dropoff")
        for field in ("ts", "lon", "lat")
    )
    rides = materialize(rides.select("ride_id", *endpoint_columns))
    ride_times = rides.selectExpr("ride_id AS node", "pickup_ts", "dropoff_ts")
    chained_rides = with_components(
        ride_times, _match_consecutive_rides(rides, reach or ReachLimits(), block_slots)
    )
    duties = prepare_ordered_scan(
        chained_rides, ["component"], ["pickup_ts"], costly=True
    )
    numbered_rides = duties.scan(duty_id=first("node"), place=row_number()).rows
    return numbered_rides.selectExpr(
        "node AS ride_id", "pickup_ts", "dropoff_ts", "duty_id", "int(place) AS ride_no"
    )
