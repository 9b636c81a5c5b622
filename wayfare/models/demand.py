"""Hourly demand forecasts for metro stations and taxi cells, trained on the week before a cutoff."""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame

from wayfare.functions.clock import BUCKET_MINUTES, is_weekend, timestamp_literal
from wayfare.functions.columns import aliased_exprs, derive, aliased_columns
from wayfare.operators.taxi.pings import CELL_KEY
from wayfare.operators.taxi.segments import ROLLOVER
from wayfare.storage import materialize

TRAINING_HOURS, FORECAST_HOURS = 168, 48

# Smoothing prior: at this expected count, a location's own history and the network profile have equal weight.
_PRIOR_COUNT = 3


def _build_hourly_series(
    df: DataFrame, place: Sequence[str], cutoff: datetime, **agg_exprs: str
) -> DataFrame:
    """Build a dense hourly series over the training and forecast windows for each location with training `demand`.

    `hour_no` is the offset from the cutoff, so it is negative in training. Missing hours are filled with 0.
    """
    hourly = materialize(
        derive(
            df, hour_no=f"floor(bigint(bucket_ts - {timestamp_literal(cutoff)}) / 3600)"
        )
        .where(f"hour_no >= -{TRAINING_HOURS} AND hour_no < {FORECAST_HOURS}")
        .groupBy(*place, "hour_no")
        .agg(*aliased_columns(**agg_exprs))
    )
    return (
        hourly.where("hour_no < 0 AND demand > 0")
        .groupBy(*place)
        .agg(*aliased_columns(baseline=f"sum(demand) / {TRAINING_HOURS}"))
        .transform(
            derive,
            hour_no=f"explode(sequence(-{TRAINING_HOURS}L, {FORECAST_HOURS - 1}))",
        )
        .join(hourly, [*place, "hour_no"], "left")
        .fillna(0, list(agg_exprs))
        .selectExpr(
            "*",
            *aliased_exprs(
                hour_ts=f"{timestamp_literal(cutoff)} + INTERVAL 1 HOUR * hour_no",
                hour_of_day="hour(hour_ts)",
                weekend=is_weekend("hour_ts"),
            ),
        )
    )


def backtest_station_entries(throughput: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast each station's hourly entries for the two days starting at the cutoff.

    The prior is the network's seasonal profile by hour and weekday/weekend, scaled to the station's
    volume. The busier the station, the more weight its own history for that hour gets.
    """
    seasonal_key = ["weekend", "hour_of_day"]
    series = _build_hourly_series(
        throughput, ["station_id"], cutoff, demand="sum(entries)"
    )
    station_totals = (
        series.where("hour_no < 0")
        .groupBy("station_id", *seasonal_key)
        .agg(*aliased_columns(seen="sum(demand)", flat="sum(baseline)"))
    )
    network_profile = station_totals.groupBy(*seasonal_key).agg(
        *aliased_columns(lift="sum(seen) / sum(flat)")
    )
    return (
        series.where("hour_no >= 0")
        .join(station_totals, ["station_id", *seasonal_key])
        .join(network_profile, seasonal_key)
        .selectExpr(
            "station_id",
            "hour_ts",
            "demand AS actual_entries",
            "baseline AS baseline_entries",
            f"baseline * lift * (seen + {_PRIOR_COUNT}) / (flat * lift + {_PRIOR_COUNT}) AS predicted_entries",
        )
    )


def _least_squares_sql(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> str:
    """Fit a ridge regression on a few features in one aggregation pass and return its prediction as SQL."""
    product_sum_exprs = [
        f"nvl(sum(double({a}) * {b}), 0)"
        for a in feature_cols
        for b in (*feature_cols, target_col)
    ]
    sums = np.reshape(
        df.selectExpr(*product_sum_exprs).first(), (len(feature_cols), -1)
    )
    weights = np.linalg.solve(sums[:, :-1] + np.eye(len(feature_cols)), sums[:, -1])
    return " + ".join(
        f"{weight}D * {feature}"
        for weight, feature in zip(weights.tolist(), feature_cols)
    )


def backtest_cell_pickups(segments: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast each cell's pickups one hour ahead, for the two days starting at the cutoff.

    Pickups depend on taxi supply, so in addition to the cell's seasonal mean the regression uses the
    number of taxis still on the road at the end of the previous hour, both per cell and citywide.
    """
    cell_key_sql = ", ".join(CELL_KEY)
    lag_window = f"OVER (PARTITION BY {cell_key_sql} ORDER BY hour_no)"
    seasonal_window = f"OVER (PARTITION BY {cell_key_sql}, hour_of_day)"
    active_at_hour_end = (
        f"minute(bucket_ts) = {60 - BUCKET_MINUTES} AND move_dir = {ROLLOVER}"
    )
    series = _build_hourly_series(
        segments,
        CELL_KEY,
        cutoff,
        demand="sum(pickup)",
        supply=f"count_if({active_at_hour_end})",
    )
    features = materialize(
        series.selectExpr(
            "*", "IF(hour_no < 0, demand, 0) AS known", "int(hour_no < 0) AS is_known"
        )
        .selectExpr(
            "*",
            f"lag(demand, 1, 0) {lag_window} AS recent_demand",
            f"lag(supply, 1, 0) {lag_window} AS recent_supply",
            # Use a leave-one-out mean for training hours, or target leakage would overweight this feature.
            f"(sum(known) {seasonal_window} - known) / (sum(is_known) {seasonal_window} - is_known) AS usual_demand",
        )
        .transform(
            derive,
            city_supply="baseline * avg(recent_supply) OVER (PARTITION BY hour_no)",
        )
        .transform(
            derive,
            city_demand="baseline * avg(recent_demand) OVER (PARTITION BY hour_no)",
        )
        .transform(
            derive,
            city_usual="baseline * avg(usual_demand) OVER (PARTITION BY hour_no)",
        )
    )
    prediction_expr = _least_squares_sql(
        features.where(f"hour_no < 0 AND hour_no > -{TRAINING_HOURS}"),
        [
            "baseline",
            "usual_demand",
            "recent_demand",
            "recent_supply",
            "city_usual",
            "city_demand",
            "city_supply",
        ],
        "demand",
    )
    return features.where("hour_no >= 0").selectExpr(
        *CELL_KEY,
        "hour_ts",
        "demand AS actual_pickups",
        "baseline AS baseline_pickups",
        f"greatest({prediction_expr}, 0D) AS predicted_pickups",
    )
