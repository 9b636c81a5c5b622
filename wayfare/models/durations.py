"""Predict the duration of bus links and taxi rides.

A duration is modelled as a baseline times one factor per grouping, such as street or hour. Each
factor is fitted in log space to the residuals of the previous ones. Missing reports cause a few
extreme outliers, so each factor uses the interquartile mean of its group.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from wayfare.functions.clock import is_weekend, timestamp_literal
from wayfare.functions.columns import aliased_exprs, derive, aliased_columns
from wayfare.functions.geo import great_circle_km
from wayfare.operators.bus.links import STREET_KEY
from wayfare.operators.lookup import lookup_join
from wayfare.operators.quantiles import duration_histogram, interquartile_mean
from wayfare.storage import materialize

# Log ratios are binned in steps of 0.5% to keep each group's histogram small.
_STEPS_PER_UNIT = 200

_TIME_OF_WEEK = ("weekend", "hour_of_day")


@dataclass(frozen=True)
class DurationModel:
    """A fitted model: a SQL expression for the log baseline, and a table of log factors per grouping."""

    log_guess: str
    factors: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        duration_col: str,
        log_baseline: str,
        groupings: Sequence[tuple[Sequence[str], float]],
    ) -> "DurationModel":
        """Fit the factors sequentially, one per (group columns, prior count) pair in `groupings`.

        The prior count is the group size at which a log factor is shrunk by half.
        `df` is scanned once per factor, so it should be materialized.
        """
        intercept_row = (
            cls(log_baseline)
            ._unexplained(derive(df, everywhere="0"), duration_col, ["everywhere"], 0)
            .first()
        )
        model = cls(
            f"{log_baseline} + {intercept_row.log_factor if intercept_row else 0}D"
        )
        for group_cols, prior_count in groupings:
            factor = materialize(
                model._unexplained(df, duration_col, group_cols, prior_count)
            )
            model = replace(model, factors=(*model.factors, factor))
        return model

    def _unexplained(
        self,
        df: DataFrame,
        duration_col: str,
        group_cols: Sequence[str],
        prior_count: float,
    ) -> DataFrame:
        residual_bin = f"bigint(rint({_STEPS_PER_UNIT} * ln(greatest({duration_col}, 1) / predicted_seconds)))"
        shrinkage_weight = f"sum(frequency) / (sum(frequency) + {prior_count}D)"
        return (
            duration_histogram(
                derive(self.predict(df), ratio=residual_bin), group_cols, "ratio"
            )
            .groupBy(*group_cols)
            .agg(
                *aliased_columns(
                    log_factor=f"{shrinkage_weight} * {interquartile_mean('ratio')} / {_STEPS_PER_UNIT}"
                )
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_seconds`. Groups not seen in training get a factor of 1."""
        df = derive(df, log_seconds=self.log_guess)
        for factor in self.factors:
            df = (
                lookup_join(df, factor, factor.columns[:-1], "left", stored=True)
                .transform(derive, log_seconds="log_seconds + nvl(log_factor, 0)")
                .drop("log_factor")
            )
        return derive(df, predicted_seconds="exp(log_seconds)").drop("log_seconds")


def backtest_link_times(links: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict link durations by street, hour and line.

    Trains on links that arrived before the cutoff and predicts those departing at or after it.
    """
    cutoff_sql = timestamp_literal(cutoff)
    links = materialize(
        links.selectExpr(
            "link_id",
            "line_id",
            "link_seconds",
            *STREET_KEY,
            *aliased_exprs(
                weekend=is_weekend("depart_ts"),
                hour_of_day="hour(depart_ts)",
                is_past=f"depart_ts + INTERVAL 1 SECOND * link_seconds < {cutoff_sql}",
                is_future=f"depart_ts >= {cutoff_sql}",
            ),
        )
    )
    groupings = [
        (STREET_KEY, 0.5),
        (_TIME_OF_WEEK, 5),
        (("line_id", *STREET_KEY), 1),
        (_TIME_OF_WEEK, 5),
    ]
    model = DurationModel.fit(
        links.where("is_past"), "link_seconds", "ln(120)", groupings
    )
    return model.predict(links.where("is_future")).select(
        "link_id", "line_id", "link_seconds", "predicted_seconds"
    )


def backtest_ride_times(rides: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict ride durations by distance, hour and pickup cell.

    Trains on rides that ended before the cutoff and predicts those starting at or after it.
    """
    cutoff_sql = timestamp_literal(cutoff)
    east_km = great_circle_km("pickup_lon", "pickup_lat", "dropoff_lon", "pickup_lat")
    north_km = great_circle_km(
        "dropoff_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"
    )
    rides = materialize(
        rides.selectExpr(
            "ride_id",
            "ride_seconds",
            "from_x",
            "from_y",
            *aliased_exprs(
                street_km=f"{east_km} + {north_km} + 0.1",
                distance_band="floor(log2(street_km))",
                weekend=is_weekend("pickup_ts"),
                hour_of_day="hour(pickup_ts)",
                is_past=f"dropoff_ts < {cutoff_sql}",
                is_future=f"pickup_ts >= {cutoff_sql}",
            ),
        )
    )
    groupings = [
        (("distance_band",), 1),
        (_TIME_OF_WEEK, 5),
        (("from_x", "from_y"), 10),
    ]
    model = DurationModel.fit(
        rides.where("is_past"), "ride_seconds", "ln(120 * street_km)", groupings
    )
    return model.predict(rides.where("is_future")).select(
        "ride_id", "ride_seconds", "predicted_seconds"
    )
