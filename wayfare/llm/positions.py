"""Skew-tolerant row numbering within each key."""

from pyspark.sql import DataFrame

from wayfare.functions.columns import derive, aliased_columns
from wayfare.operators.lookup import lookup_join
from wayfare.storage import materialize


def with_positions(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Add a zero-based `position` within each `key`, which must be non-null. The input is evaluated once.

    Rows are range-partitioned evenly regardless of key skew, and the running sum covers only per-partition
    counts. Ties are ordered arbitrarily, so even a large group of tied rows is split across partitions.
    """
    order_by = [key, *order_by, "arrival"]
    input_df = materialize(derive(df, arrival="monotonically_increasing_id()"))
    sorted_df = (
        input_df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .drop("arrival")
    )
    indexed_df = materialize(
        derive(
            sorted_df,
            range="spark_partition_id()",
            counter="monotonically_increasing_id()",
        )
    )
    offsets_df = (
        indexed_df.groupBy(key, "range")
        .agg(*aliased_columns(size="count(*)", first="min(counter)"))
        .selectExpr(
            key,
            "range",
            f"sum(size) OVER (PARTITION BY {key} ORDER BY range) - size - first AS shift",
        )
    )
    joined_df = lookup_join(
        indexed_df, materialize(offsets_df), [key, "range"], stored=True
    )
    return joined_df.selectExpr(*df.columns, "counter + shift AS position")
