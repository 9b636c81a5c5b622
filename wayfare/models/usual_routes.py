"""Learn the usual routes between cell pairs and detect off-route rides.

A cell is 3 km wide, so rides are compared by shape rather than position. A ride's shape is its
offset from the straight line between its endpoints, normalized by ride length: `bow` is the mean
offset, and `twist` is the change in offset from the first half to the second. These are the first
two Legendre coefficients of the offset, so the distance between two shapes is the root mean square
distance between the smoothed trajectories. Both are computed as simple sums over the pings.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfare.functions.columns import (
    aliased_exprs,
    derive,
    first_matching_reason,
    aliased_columns,
)
from wayfare.functions.geo import EARTH_RADIUS_KM
from wayfare.operators.lookup import lookup_join
from wayfare.operators.ordered import running_sum
from wayfare.operators.taxi.market import CELL_PAIR_KEY
from wayfare.operators.taxi.shifts import summarise_rides, with_steps
from wayfare.session import register_pickle_by_value
from wayfare.storage import materialize

register_pickle_by_value(__name__)

_SHAPE_COLUMNS = ("bow_lon", "bow_lat", "twist_lon", "twist_lat")
_ROUTE_COLUMNS = ("route_share", "usual_km", *_SHAPE_COLUMNS)
_ROUTE_SCHEMA = ", ".join(
    [
        *(f"{name} int" for name in CELL_PAIR_KEY),
        *(f"{name} double" for name in _ROUTE_COLUMNS),
    ]
)


def compute_ride_shapes(valid_pings: DataFrame) -> DataFrame:
    """Compute each ride's shape features, which are null if the ride has a GPS jump or zero length."""
    agg_exprs = {
        "jumps": "count_if(is_jump AND NOT is_pickup)",
        "start_km": "min(odometer)",
    }
    shape_exprs = {}
    for axis, scale in (("lon", "cos(radians(pickup_lat))"), ("lat", "1")):
        midpoint = f"({axis} + previous_{axis}) / 2"
        delta = f"({axis} - previous_{axis})"
        moment = f"(odometer - driven_km / 2) * {midpoint} + driven_km * {delta} / 12"
        agg_exprs[f"{axis}_sum"] = (
            f"sum(driven_km * {midpoint}) FILTER (WHERE NOT is_pickup)"
        )
        agg_exprs[f"{axis}_moment"] = (
            f"sum(driven_km * ({moment})) FILTER (WHERE NOT is_pickup)"
        )
        mean = f"{axis}_sum / ride_km"
        slope = (
            f"2 * ({axis}_moment - start_km * {axis}_sum) / pow(ride_km, 2) - {mean}"
        )
        offsets = {
            f"bow_{axis}": f"{mean} - (pickup_{axis} + dropoff_{axis}) / 2",
            f"twist_{axis}": f"sqrt(3) * ({slope} - (dropoff_{axis} - pickup_{axis}) / 6)",
        }
        for name, degrees in offsets.items():
            shape_exprs[name] = (
                f"IF(is_tracked, radians({degrees}) * {scale} * {EARTH_RADIUS_KM} / ride_km, NULL)"
            )
    steps = with_steps(valid_pings).scan(odometer=running_sum("driven_km"))
    return summarise_rides(steps, **agg_exprs).selectExpr(
        "ride_id",
        "taxi_id",
        *CELL_PAIR_KEY,
        "ride_km",
        *aliased_exprs(is_tracked="jumps = 0 AND ride_km > 0", **shape_exprs),
    )


def _shape_distance_sql(centroid: str) -> str:
    return f"sqrt({' + '.join(f'pow({name} - {centroid}.{name}, 2)' for name in _SHAPE_COLUMNS)})"


def _cluster_cell_pair_routes(
    bins: pa.Table, tolerance: float, min_rides: int, min_share: float
) -> pa.Table:
    """Cluster a cell pair's shape bins into routes with mean shift, trying the densest seeds first.

    Each seed shifts to the mean of its unassigned neighbours while the ride count increases. Bins are
    assigned only if the cluster is large enough for a route, so outliers never claim any.
    """
    bins = bins.sort_by([(name, "ascending") for name in _SHAPE_COLUMNS])
    shapes = np.column_stack(bins.select(_SHAPE_COLUMNS).columns)
    ride_counts = np.array(bins["rides"])
    km = np.array(bins["km"])
    min_cluster_size = max(min_rides, min_share * ride_counts.sum())
    unassigned = np.ones(len(ride_counts), bool)
    routes = []

    def find_neighbours(centroid: np.ndarray) -> np.ndarray:
        return unassigned & (np.linalg.norm(shapes - centroid, axis=1) <= tolerance)

    for seed in np.argsort(
        [-ride_counts[find_neighbours(shape)].sum() for shape in shapes], kind="stable"
    ):
        if ride_counts[unassigned].sum() < min_cluster_size:
            break
        if not unassigned[seed]:
            continue
        members = np.zeros_like(unassigned)
        candidates = find_neighbours(shapes[seed])
        while ride_counts[candidates].sum() > ride_counts[members].sum():
            members, centroid = candidates, np.average(
                shapes[candidates], axis=0, weights=ride_counts[candidates]
            )
            candidates = find_neighbours(centroid)
        if (cluster_size := ride_counts[members].sum()) >= min_cluster_size:
            routes.append(
                [
                    cluster_size / ride_counts.sum(),
                    km[members].sum() / cluster_size,
                    *centroid,
                ]
            )
            unassigned[members] = False
    pair_keys = bins.select(CELL_PAIR_KEY).take(np.zeros(len(routes), int))
    return pa.table(
        [*pair_keys.columns, *np.reshape(routes, (-1, len(_ROUTE_COLUMNS))).T],
        [*CELL_PAIR_KEY, *_ROUTE_COLUMNS],
    )


def learn_routes(
    shapes: DataFrame, tolerance: float, min_rides: int, min_share: float
) -> DataFrame:
    """Return a `routes` array of common ride shapes for each cell pair, most frequent first.

    Rides are first binned by shape. Offsets cannot exceed the ride length, so the number of bins per
    pair is bounded regardless of ride count. Pairs whose routes cover at most half of their rides
    are dropped.
    """
    return (
        shapes.groupBy(
            *CELL_PAIR_KEY,
            *aliased_columns(
                **{
                    f"box_{name}": f"rint({name} / {tolerance})"
                    for name in _SHAPE_COLUMNS
                }
            ),
        )
        .agg(
            *aliased_columns(
                rides="count(*)",
                km="sum(ride_km)",
                **{name: f"avg({name})" for name in _SHAPE_COLUMNS},
            )
        )
        .transform(
            derive,
            pair_rides=f"sum(rides) OVER (PARTITION BY {', '.join(CELL_PAIR_KEY)})",
        )
        .where(f"pair_rides >= {min_rides}")
        .groupBy(*CELL_PAIR_KEY)
        .applyInArrow(
            lambda bins: _cluster_cell_pair_routes(
                bins, tolerance, min_rides, min_share
            ),
            _ROUTE_SCHEMA,
        )
        .groupBy(*CELL_PAIR_KEY)
        .agg(
            *aliased_columns(
                routes=f"sort_array(collect_list(struct({', '.join(_ROUTE_COLUMNS)})), false)",
                covered="sum(route_share)",
            )
        )
        .where("covered > 0.5")
        .drop("covered")
    )


def match_usual_routes(
    valid_pings: DataFrame,
    tolerance: float = 0.1,
    tolerance_km: float = 0.75,
    min_rides: int = 3,
    min_share: float = 0.15,
) -> DataFrame:
    """Match each ride between two different cells to its nearest usual route and assign a `verdict`.

    The verdict is `usual`, `off_route`, `no_usual_route` (routes cover at most half of the pair's rides)
    or `bad_track` (GPS jump). A ride is off route if its `deviation` from every usual route exceeds
    `tolerance` and, scaled by ride length, `tolerance_km`. The latter defaults to a quarter of a cell,
    because smaller deviations come from where the ride starts and ends within its cells.
    """
    shapes = materialize(
        compute_ride_shapes(valid_pings).where("from_x != to_x OR from_y != to_y")
    )
    routes = learn_routes(shapes.where("is_tracked"), tolerance, min_rides, min_share)
    candidate_expr = f"struct({_shape_distance_sql('route')} AS deviation, place + 1 AS route_no, route.route_share, route.usual_km)"
    verdict_expr = first_matching_reason(
        "usual",
        bad_track="NOT is_tracked",
        no_usual_route="routes IS NULL",
        off_route=f"nearest.deviation > {tolerance} AND nearest.deviation * ride_km > {tolerance_km}",
    )
    return (
        lookup_join(shapes, routes, CELL_PAIR_KEY, "left")
        .transform(
            derive,
            nearest=f"IF(is_tracked, array_min(transform(routes, (route, place) -> {candidate_expr})), NULL)",
        )
        .selectExpr(
            "ride_id",
            "taxi_id",
            *CELL_PAIR_KEY,
            "ride_km",
            *aliased_exprs(verdict=verdict_expr),
            "nearest.*",
        )
    )
