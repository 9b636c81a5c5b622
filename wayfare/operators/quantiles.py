"""Compute exact medians and quantiles without collecting a group's rows in one task.

Rows are first counted by group and value, which distributes a hot group across the cluster. Only that
histogram is ranked, and `median` or `quantile` then aggregates it in an ordinary `groupBy`:

    histogram = duration_histogram(links, ["line_id"], "link_seconds")
    histogram.groupBy("line_id").agg(*aliased_columns(usual_seconds=median("link_seconds")))
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wayfare.functions.columns import aliased_columns
from wayfare.operators.ordered import (
    Ordered,
    prepare_ordered_scan,
    key_total,
    running_sum,
)


def _rank_histogram(histogram: Ordered) -> DataFrame:
    return histogram.scan(
        cumulative=running_sum("frequency"), group_size=key_total("frequency")
    ).rows


def duration_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    distinct: str | None = None,
    **measures: str,
) -> DataFrame:
    """Build a ranked histogram of an integer column, such as seconds, whose range bounds the histogram size.

    Each row has the `frequency` of its value (0 for null) and any additional `measures`, which must
    support re-aggregation. With `distinct`, the same pass produces a `distinct_count` column that sums
    to the group's exact distinct count of that expression.
    """
    if distinct:
        if measures:
            raise ValueError(
                "A distinct count doubles the rows, so it cannot be combined with other measures"
            )
        df = df.selectExpr(
            *keys, f"stack(2, {value}, NULL, NULL, {distinct}) AS ({value}, member)"
        )
        measures = {"distinct_count": "count(DISTINCT member)"}
    counts = df.groupBy(*keys, value).agg(
        *aliased_columns(frequency=f"count({value})", **measures)
    )
    return _rank_histogram(Ordered(counts, tuple(keys), (value,)))


def rank_frequencies(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rank a histogram of any size, given one `frequency` per group and non-null value."""
    return _rank_histogram(prepare_ordered_scan(counts, keys, [value], costly=True))


def median(value: str) -> str:
    """Return SQL for the exact median of a ranked histogram, averaging the two middle values for even counts."""
    lower = f"min(IF(2 * cumulative >= group_size, {value}, NULL))"
    upper = f"min(IF(2 * cumulative > group_size, {value}, NULL))"
    return f"(({lower} + {upper}) / 2)"


def quantile(value: str, percent: int) -> str:
    """Return SQL for the smallest value in a ranked histogram whose cumulative percentage is at least `percent`."""
    return f"min(IF(100 * cumulative >= {percent} * group_size, {value}, NULL))"


def interquartile_mean(value: str) -> str:
    """Return SQL for the mean of the middle 50% of observations in a ranked histogram."""
    low = "greatest(4 * (cumulative - frequency), group_size)"
    high = "least(4 * cumulative, 3 * group_size)"
    weight = f"greatest({high} - {low}, 0)"
    return f"try_divide(sum(double({value}) * {weight}), sum({weight}))"


def mean(value: str) -> str:
    """Return SQL for the frequency-weighted mean of a histogram."""
    return f"try_divide(sum(double({value}) * frequency), sum(frequency))"
