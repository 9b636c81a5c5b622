"""Plan hourly minimum-distance moves of vacant taxis from surplus cells to deficit cells.

Spark aggregates segments to one net balance per cell and hour, so each hour's problem size is bounded
by the grid regardless of fleet size. The hours are then solved exactly, in parallel, as transportation problems.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfare.functions.clock import hour_start
from wayfare.functions.columns import aliased_columns
from wayfare.operators.taxi.pings import CELL_KEY
from wayfare.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

_MOVES_SCHEMA = "hour_ts timestamp_ntz, from_x int, from_y int, to_x int, to_y int, taxis bigint, cell_steps int"


def _find_shortest_paths(
    costs: np.ndarray, flows: np.ndarray, has_supply: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Bellman-Ford from sources with remaining supply. Return each sink's parent source and each source's parent sink.

    An exhausted source is reached by cancelling flow to its parent sink. All other sources have parent -1.
    """
    source_dist = np.where(has_supply, 0, np.inf)
    sink_dist = np.full(costs.shape[1], np.inf)
    source_parents = np.full(len(costs), -1)
    sink_parents = np.zeros(costs.shape[1], np.int64)
    updated_sources = np.flatnonzero(has_supply)
    while len(updated_sources):
        forward_dist = source_dist[updated_sources, None] + costs[updated_sources]
        if not len(
            updated_sinks := np.flatnonzero(forward_dist.min(axis=0) < sink_dist)
        ):
            break
        forward_dist = forward_dist[:, updated_sinks]
        sink_dist[updated_sinks], sink_parents[updated_sinks] = (
            forward_dist.min(axis=0),
            updated_sources[forward_dist.argmin(axis=0)],
        )
        reverse_dist = np.where(
            flows[:, updated_sinks] > 0,
            sink_dist[updated_sinks] - costs[:, updated_sinks],
            np.inf,
        )
        updated_sources = np.flatnonzero(reverse_dist.min(axis=1) < source_dist)
        reverse_dist = reverse_dist[updated_sources]
        source_dist[updated_sources], source_parents[updated_sources] = (
            reverse_dist.min(axis=1),
            updated_sinks[reverse_dist.argmin(axis=1)],
        )
    return sink_parents, source_parents


def solve_min_cost_flow(
    supplies: np.ndarray, demands: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flows from sources (rows) to sinks (columns) that move the lesser of total supply and demand."""
    if supplies.sum() < demands.sum():
        return solve_min_cost_flow(demands, supplies, costs.T).T
    supplies = supplies.copy()
    demands = demands.copy()
    flows = np.zeros(costs.shape, np.int64)
    while demands.any():
        sink_parents, source_parents = _find_shortest_paths(costs, flows, supplies > 0)
        # A path remains shortest while it has residual capacity, so one tree can be reused for all sinks.
        for sink in np.flatnonzero(demands):
            path_sinks = [sink]
            while source_parents[sink_parents[path_sinks[-1]]] >= 0:
                path_sinks.append(source_parents[sink_parents[path_sinks[-1]]])
            path_sources = sink_parents[path_sinks]
            path_flow = min(
                demands[sink],
                supplies[path_sources[-1]],
                *flows[path_sources[:-1], path_sinks[1:]],
            )
            flows[path_sources, path_sinks] += path_flow
            flows[path_sources[:-1], path_sinks[1:]] -= path_flow
            demands[sink] -= path_flow
            supplies[path_sources[-1]] -= path_flow
    return flows


def _plan_hour(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by([(name, "ascending") for name in CELL_KEY])
    x, y, balances = (cells[name].to_numpy() for name in (*CELL_KEY, "balance"))
    sources = np.flatnonzero(balances > 0)
    sinks = np.flatnonzero(balances < 0)
    distances = np.abs(x[sources, None] - x[sinks]) + np.abs(
        y[sources, None] - y[sinks]
    )
    flows = solve_min_cost_flow(balances[sources], -balances[sinks], distances)
    moves = np.nonzero(flows)
    from_idx = sources[moves[0]]
    to_idx = sinks[moves[1]]
    endpoint_columns = {
        "from_x": x[from_idx],
        "from_y": y[from_idx],
        "to_x": x[to_idx],
        "to_y": y[to_idx],
    }
    measure_columns = {"taxis": flows[moves], "cell_steps": distances[moves]}
    return pa.table(
        {
            "hour_ts": cells["hour_ts"].take(from_idx),
            **endpoint_columns,
            **measure_columns,
        }
    )


def plan_rebalancing(segments: DataFrame) -> DataFrame:
    """Plan hourly moves of `taxis` from cells with net drop-offs to cells with net pickups, minimizing Manhattan distance.

    Each hour moves the lesser of its total surplus and total deficit, so it produces no rows if either is zero.
    """
    return (
        segments.where("pickup != dropoff")
        .groupBy(*aliased_columns(hour_ts=hour_start("bucket_ts")), *CELL_KEY)
        .agg(*aliased_columns(balance="sum(dropoff - pickup)"))
        .where("balance != 0")
        .repartition(get_shuffle_partitions(segments.sparkSession), "hour_ts")
        .groupBy("hour_ts")
        .applyInArrow(_plan_hour, _MOVES_SCHEMA)
    )
