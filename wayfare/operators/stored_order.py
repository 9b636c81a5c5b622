"""Reuse a table's on-disk sort order, which a plain directory scan does not preserve."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched, pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import aliased_columns
from wayfare.operators.ordered import cluster_by_key
from wayfare.storage import read_table

# Reading files in order takes one scan per file. Tables with more files than this are sorted instead.
_MAX_SCANS = 1024


def cluster_stored(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster a full stored table like `cluster_by_key`, skipping the shuffle if its files are already in key order.

    In that case, rows of a key spanning multiple files are not redistributed, so they should be stored in time order.
    """
    files = sorted(table.inputFiles())
    if 0 < len(files) <= _MAX_SCANS:
        scans = [
            read_table(table.sparkSession, unquote(file), table.schema)
            for file in files
        ]
        while len(scans) > 1:
            scans = [reduce(DataFrame.union, pair) for pair in batched(scans, 2)]
        keys = (
            scans[0]
            .select(
                F.spark_partition_id().alias("task"), F.col(columns[0]).alias("key")
            )
            .distinct()
        )
        key_ranges = keys.groupBy("task").agg(
            *aliased_columns(
                low="min(key)", high="max(key)", known="every(key IS NOT NULL)"
            )
        )
        key_ranges = sorted(key_ranges.collect())
        if all(key_range.known for key_range in key_ranges) and all(
            prev.high <= curr.low for prev, curr in pairwise(key_ranges)
        ):
            return scans[0].sortWithinPartitions(*columns)
    return cluster_by_key(table, columns)
