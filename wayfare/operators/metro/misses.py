"""Report failed trip lookups so that gaps in the reference data can be prioritized by impact."""

from pyspark.sql import DataFrame

from wayfare.functions.columns import aliased_columns
from wayfare.operators.checked import ValidationResult
from wayfare.operators.metro.timelines import TimedPaths


def lookup_misses(boarded: ValidationResult, timed_paths: TimedPaths) -> DataFrame:
    """Count affected `trips` per missing `kind` and `item`, with their earliest and latest start times.

    A missing station, path, section or headway rejects the trip; a missing run time defaults to 0 minutes.
    """
    trip_aggs = aliased_columns(
        trips="count(*)", first_ts="min(in_ts)", last_ts="max(in_ts)"
    )
    kind_expr = (
        "IF(reason IN ('short_path', 'unknown_station_on_path'), 'unknown_id', reason)"
    )
    reject_misses = boarded.rejects.selectExpr(
        f"{kind_expr} AS kind", "explode(missing) AS item", "in_ts"
    )
    run_time_misses = (
        timed_paths.nodes.where("by_train AND run_minutes = 0")
        .selectExpr(
            "path_id",
            "least(previous_id, station_id) || '-' || greatest(previous_id, station_id) AS item",
        )
        .distinct()
        .join(boarded.rows.groupBy("path_id").agg(*trip_aggs), "path_id")
        .groupBy(*aliased_columns(kind="'no_run_time'"), "item")
        .agg(
            *aliased_columns(
                trips="sum(trips)", first_ts="min(first_ts)", last_ts="max(last_ts)"
            )
        )
    )
    return (
        reject_misses.groupBy("kind", "item")
        .agg(*trip_aggs)
        .unionByName(run_time_misses)
    )
