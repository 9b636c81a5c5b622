"""Road speed metrics from occupied taxis. All functions take the output of `pings.filter_speed_samples`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.clock import (
    BUCKET_MINUTES,
    BUCKET_SECONDS,
    day_class,
    period_index,
    period_start,
)
from wayfare.functions.columns import derive, aliased_columns
from wayfare.functions.geo import CELL_ID_EAST, CELL_ID_RANGE, cell_id
from wayfare.operators.graph.components import with_lattice_components
from wayfare.operators.quantiles import quantile, rank_frequencies
from wayfare.operators.taxi.pings import CELL_KEY, STANDING_SPEED
from wayfare.storage import materialize


def compute_congestion_index(
    samples: DataFrame, free_flow_percentile: int = 85
) -> DataFrame:
    """Compute the ratio of each cell's free-flow speed to its mean speed per day class and hour."""
    speed_histogram = samples.groupBy(*CELL_KEY, "speed").agg(
        *aliased_columns(frequency="count(*)")
    )
    free_flow_speeds = (
        rank_frequencies(speed_histogram, CELL_KEY, "speed")
        .groupBy(*CELL_KEY)
        .agg(*aliased_columns(free_flow_speed=quantile("speed", free_flow_percentile)))
    )
    return (
        samples.groupBy(
            *CELL_KEY,
            *aliased_columns(day_class=day_class("ts"), hour_of_day="hour(ts)"),
        )
        .agg(*aliased_columns(samples="count(*)", mean_speed="avg(speed)"))
        .join(free_flow_speeds, list(CELL_KEY))
        .transform(derive, congestion_index="try_divide(free_flow_speed, mean_speed)")
    )


def compute_sliding_speeds(samples: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Aggregate speeds per cell over windows that slide every five minutes. Also supports streaming input."""
    return (
        samples.groupBy(
            *CELL_KEY,
            F.window("ts", f"{window_minutes} minutes", f"{BUCKET_MINUTES} minutes"),
        )
        .agg(
            *aliased_columns(
                samples="count(*)",
                slow_samples=f"count_if(speed < {STANDING_SPEED})",
                mean_speed="avg(speed)",
            )
        )
        .selectExpr(
            *CELL_KEY,
            "window.start AS start_ts",
            "samples",
            "slow_samples",
            "mean_speed",
        )
    )


def detect_jams(samples: DataFrame, jam_speed: float = 20) -> DataFrame:
    """Return one row per traffic jam, defined as a connected component of congested (cell, time bucket) nodes.

    A node is congested if most of its samples are below `jam_speed`. It is connected to adjacent
    cells in the same bucket and to the same cell in the next five-minute bucket.
    """
    congested_nodes = materialize(
        samples.groupBy(
            *aliased_columns(bucket_no=period_index("ts", BUCKET_SECONDS)), *CELL_KEY
        )
        .agg(
            *aliased_columns(samples="count(*)", slow=f"count_if(speed < {jam_speed})")
        )
        .where("2 * slow > samples")
        .transform(derive, node=f"bucket_no * {CELL_ID_RANGE} + {cell_id(*CELL_KEY)}")
    )
    return (
        with_lattice_components(congested_nodes, [1, CELL_ID_EAST, CELL_ID_RANGE])
        .groupBy("component")
        .agg(
            *aliased_columns(
                start_ts=period_start("min(bucket_no)", BUCKET_SECONDS),
                start_x="min_by(cell_x, node)",
                start_y="min_by(cell_y, node)",
                last_ts=period_start("max(bucket_no)", BUCKET_SECONDS),
                spots="count(*)",
                cells="count(DISTINCT cell_x, cell_y)",
                samples="sum(samples)",
            )
        )
        .drop("component")
    )
