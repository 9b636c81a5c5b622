"""Estimate actual run and transfer times from end-to-end trip durations using ridge regression."""

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from wayfare.functions.clock import seconds_between
from wayfare.functions.columns import derive, aliased_columns
from wayfare.models import NotConvergedError
from wayfare.operators.metro.routes import RouteMap
from wayfare.operators.metro.timelines import explode_path_nodes
from wayfare.storage import materialize

# Large enough for every pair of four-digit ids, so no step is dropped from the vocabulary.
_MAX_STEPS = 10**8
_MAX_ITERATIONS = 1000


def _aggregate_observed_paths(
    routed_trips: DataFrame, route_map: RouteMap, run_times: DataFrame, max_seconds: int
) -> DataFrame:
    """Return one row per observed path with its `trips`, `steps` and mean `excess` over the scheduled time."""
    durations = (
        derive(routed_trips, seconds=seconds_between("in_ts", "out_ts"))
        .where(f"seconds <= {max_seconds}")
        .groupBy("path_id")
        .agg(*aliased_columns(trips="count(*)", mean_seconds="avg(seconds)"))
    )
    step_expr = "struct(least(previous_id, station_id) || greatest(previous_id, station_id) AS ids, scheduled_seconds)"
    scheduled_expr = f"60 * CASE WHEN pos = 0 THEN 0 WHEN by_train THEN run_minutes ELSE {route_map.transfer_minutes} END"
    return (
        explode_path_nodes(route_map, run_times)
        .join(durations, "path_id")
        .transform(derive, scheduled_seconds=scheduled_expr)
        .groupBy("path_id", "trips")
        .agg(
            *aliased_columns(
                steps=f"collect_list({step_expr}) FILTER (WHERE pos > 0)",
                excess="max(mean_seconds) - sum(scheduled_seconds)",
                all_known="every(station_key IS NOT NULL)",
            )
        )
        .where("all_known")
    )


def fit_hop_times(
    routed_trips: DataFrame,
    route_map: RouteMap,
    run_times: DataFrame,
    penalty: float = 10,
    max_seconds: int = 10_800,
) -> DataFrame:
    """Fit the seconds for each step between adjacent station ids, plus a shared overhead for gates and waiting.

    The fit minimises the sum of squared trip errors plus `penalty` times the squared deviations from
    the schedule. Trips on the same path share their steps, so they are aggregated into one weighted row.
    """
    paths = materialize(
        _aggregate_observed_paths(routed_trips, route_map, run_times, max_seconds)
    )
    trip_count, mean_excess, step_count = paths.selectExpr(
        "sum(trips)", "sum(trips * excess) / sum(trips)", "sum(size(steps))"
    ).first()
    step_ids, corrections, overhead = [], [], 0.0
    if step_count:
        label_stddev = paths.selectExpr(
            f"sqrt(sum(trips * pow(excess - {mean_excess}D, 2)) / {trip_count})"
        ).first()[0]
        training_df = paths.selectExpr("steps.ids", "excess", "double(trips) AS trips")
        vectorizer = CountVectorizer(
            inputCol="ids", outputCol="features", vocabSize=_MAX_STEPS
        ).fit(training_df)
        # Rescale regParam: MLlib averages the squared errors and divides the penalty by the label's standard deviation.
        model = LinearRegression(
            labelCol="excess",
            weightCol="trips",
            regParam=penalty * label_stddev / trip_count,
            standardization=False,
            tol=1e-12,
            maxIter=_MAX_ITERATIONS,
        ).fit(vectorizer.transform(training_df))
        # Above a few thousand features, MLlib switches from an exact solver to an iterative one.
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise NotConvergedError(
                f"The fit of the hop times has not converged in {_MAX_ITERATIONS} iterations"
            )
        step_ids = vectorizer.vocabulary
        corrections = model.coefficients.toArray()
        overhead = model.intercept
    corrections_table = pa.table(
        {
            "ids": pa.array(step_ids, pa.string()),
            "correction": pa.array(corrections, pa.float64()),
        }
    )
    return (
        paths.selectExpr("inline(steps)", "trips")
        .groupBy("ids", "scheduled_seconds")
        .agg(*aliased_columns(traversals="sum(trips)"))
        .join(paths.sparkSession.createDataFrame(corrections_table), "ids")
        .selectExpr(
            "left(ids, 4) AS low_id",
            "right(ids, 4) AS high_id",
            "traversals",
            "scheduled_seconds",
            "scheduled_seconds + correction AS fitted_seconds",
            f"{overhead}D AS overhead_seconds",
        )
    )
