"""Merge partial count aggregates, such as station loads computed from separate subsets of trips."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from wayfare.functions.columns import aliased_columns


def sum_partial_counts(*partial_dfs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union DataFrames with the same columns and sum them by key. All non-key columns must be counts."""
    union_df = reduce(DataFrame.unionByName, partial_dfs)
    return union_df.groupBy(*keys).agg(
        *aliased_columns(
            **{name: f"sum({name})" for name in union_df.columns if name not in keys}
        )
    )
