"""Predict a metro rider's exit station at entry time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.clock import timestamp_literal
from wayfare.functions.columns import aliased_columns
from wayfare.operators.lookup import lookup_join
from wayfare.operators.sizing import broadcast_if_small
from wayfare.storage import materialize

# Feature sets available at entry time, in fallback order from most to least predictive.
_CONTEXTS = (
    ("card_id", "place"),
    ("card_id", "afternoon"),
    ("place", "afternoon"),
    ("place",),
)


def _with_place(
    trips: DataFrame, stations: DataFrame, station_id: str, place: str
) -> DataFrame:
    """Add the station name, so that all lines of an interchange map to one location."""
    station_names = broadcast_if_small(
        stations.selectExpr(f"station_id AS {station_id}", f"bare_name AS {place}")
    )
    return trips.join(station_names, station_id, "left").withColumn(
        place, F.coalesce(place, station_id)
    )


def _most_frequent_exits(
    weighted_exits: DataFrame, context_cols: tuple[str, ...]
) -> DataFrame:
    return (
        weighted_exits.groupBy(*context_cols, "exit_id")
        .agg(*aliased_columns(weight="sum(weight)"))
        .groupBy(*context_cols)
        .agg(*aliased_columns(favourite="min(struct(-weight, exit_id)).exit_id"))
    )


def backtest_destinations(
    routed_trips: DataFrame, stations: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the exit of each trip starting at or after the cutoff, training on trips that ended before it.

    The prediction is the most frequent exit in the most predictive context seen in training.
    Riders tend to make return trips, so each trip also counts in reverse with a lower weight.
    """
    cutoff_sql = timestamp_literal(cutoff)
    trips = materialize(
        routed_trips.transform(_with_place, stations, "entry_id", "place")
        .transform(_with_place, stations, "exit_id", "exit_place")
        .selectExpr(
            "trip_id",
            "card_id",
            "entry_id",
            "exit_id",
            "place",
            "exit_place",
            "hour(in_ts) >= 12 AS afternoon",
            f"out_ts < {cutoff_sql} AS is_past",
            f"in_ts >= {cutoff_sql} AS is_future",
        )
    )
    training_trips = trips.where("is_past")
    both_directions_expr = (
        "stack(2, place, afternoon, exit_id, 3, exit_place, NOT afternoon, entry_id, 2)"
    )
    exit_counts = materialize(
        training_trips.groupBy("exit_id").agg(*aliased_columns(weight="count(*)"))
    )
    # Safe to broadcast: ids have four digits, so there are at most 10,000 exits.
    weighted_exits = training_trips.selectExpr(
        "card_id", f"{both_directions_expr} AS (place, afternoon, exit_id, weight)"
    ).join(F.broadcast(exit_counts), "exit_id", "left_semi")
    predictions = trips.where("is_future").withColumn(
        "predicted_exit_id", F.lit(None).cast("string")
    )
    for context_cols in _CONTEXTS:
        predictions = (
            lookup_join(
                predictions,
                _most_frequent_exits(weighted_exits, context_cols),
                context_cols,
                "left",
            )
            .withColumn(
                "predicted_exit_id", F.coalesce("predicted_exit_id", "favourite")
            )
            .drop("favourite")
        )
    busiest_exit = _most_frequent_exits(exit_counts, ()).first().favourite
    prediction_col = F.coalesce("predicted_exit_id", F.lit(busiest_exit)).alias(
        "predicted_exit_id"
    )
    return predictions.select("trip_id", "entry_id", "exit_id", prediction_col)
