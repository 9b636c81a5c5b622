"""Gate throughput and train and platform load, aggregated by station and five-minute bucket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wayfare.functions.clock import time_bucket
from wayfare.functions.columns import aliased_columns
from wayfare.functions.stations import display_name

THROUGHPUT_SCHEMA = "station_id string, bucket_ts timestamp_ntz, display_name string, entries bigint, exits bigint, total bigint"

LOAD_KEY = ("station_id", "bucket_ts")
# Count column names, indexed by `rider_state` (0 to 3).
LOAD_COUNTS = ("riding_up", "riding_down", "waiting_up", "waiting_down")
LOAD_SCHEMA = (
    "station_id string, bucket_ts timestamp_ntz, station_key string, "
    + ", ".join(f"{name} bigint" for name in LOAD_COUNTS)
)


def explode_gate_events(routed_trips: DataFrame) -> DataFrame:
    """Explode each routed trip into an entry row and an exit row in a single pass."""
    return routed_trips.selectExpr(
        "stack(2, true, entry_id, origin_key, in_ts, false, exit_id, dest_key, out_ts)"
        " AS (is_entry, station_id, tapped_key, ts)"
    )


def count_throughput(routed_trips: DataFrame) -> DataFrame:
    """Count entries and exits per station ID and five-minute bucket.

    Each row takes the maximum display name among its taps. Counts are pre-aggregated before the
    name is selected, because a string aggregate would force a sort of all events.
    """
    return (
        explode_gate_events(routed_trips)
        .groupBy(
            "station_id", *aliased_columns(bucket_ts=time_bucket("ts")), "tapped_key"
        )
        .agg(*aliased_columns(entries="count_if(is_entry)", total="count(*)"))
        .groupBy("station_id", "bucket_ts")
        .agg(
            *aliased_columns(
                display_name=f"max({display_name('station_id', 'tapped_key')})",
                entries="sum(entries)",
                exits="sum(total - entries)",
                total="sum(total)",
            )
        )
    )


def count_load(
    presence: DataFrame, weight_expr: str = "1", apart: Sequence[str] = ()
) -> DataFrame:
    """Count riders in each of the four states per station ID and five-minute bucket.

    `weight_expr` gives the number of riders each row represents. `apart` lists extra grouping
    columns, producing partial aggregates for each combination of their values.
    """
    count_exprs = {
        name: f"sum(IF(rider_state = {state}, {weight_expr}, 0))"
        for state, name in enumerate(LOAD_COUNTS)
    }
    return presence.groupBy(*LOAD_KEY, "station_key", *apart).agg(
        *aliased_columns(**count_exprs)
    )
