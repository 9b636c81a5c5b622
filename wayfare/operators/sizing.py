"""Size checks for broadcast hints and hot-key detection.

These checks affect the query plan, not the result. A join side that is too large to broadcast gets
no hint, and Spark shuffles it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.session import get_shuffle_partitions

BROADCAST_BYTES = 256 * 2**20
BROADCAST_ROWS = 500_000
TINY_BYTES = 256 * 2**10

# Assumed ratio of parsed in-memory size to compressed file size.
PARSED_SIZE_FACTOR = 32

# Session config key for the minimum slice size that justifies a separate task.
SLICE_ROWS_SETTING = "spark.wayfare.minSliceRows"
DEFAULT_SLICE_ROWS = 125_000
# A key is hot if it fills at least this many slices.
HOT_KEY_MIN_SLICES = 4
_TYPICAL_STORED_ROW_BYTES = 16

# Target rows per task, so that a sort and its downstream windows and aggregates fit in a few hundred megabytes.
TASK_ROWS = 500_000


def source_bytes(frame: DataFrame) -> int:
    """Return a DataFrame's total input size from file listings, or a very large value if it is unknown."""
    sources = frame._jdf.logicalPlan().collectLeaves()
    return sum(
        int(str(sources.apply(i).computeStats().sizeInBytes()))
        for i in range(sources.size())
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a lookup table's estimated in-memory size is within the broadcast threshold."""
    return source_bytes(lookup) * PARSED_SIZE_FACTOR <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table is within the size threshold."""
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup


def broadcast_if_few_rows(lookup: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its known row count is within the threshold."""
    return F.broadcast(lookup) if rows <= BROADCAST_ROWS else lookup


def coalesce_if_tiny(frame: DataFrame) -> DataFrame:
    """Coalesce a tiny input to one partition so that grouping it needs no shuffle."""
    return frame.coalesce(1) if source_bytes(frame) <= TINY_BYTES else frame


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the configured minimum number of rows per hot-key slice."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def may_have_hot_key(frame: DataFrame) -> bool:
    """Return whether a DataFrame's total input is large enough to contain a hot key."""
    return (
        source_bytes(frame)
        >= HOT_KEY_MIN_SLICES
        * get_min_slice_rows(frame.sparkSession)
        * _TYPICAL_STORED_ROW_BYTES
    )


def tasks_for_rows(rows: int) -> int:
    """Return the number of tasks needed to process this many rows within the per-task memory budget."""
    return rows // TASK_ROWS + 1


def task_count(frame: DataFrame) -> int:
    """Return the task count for work that is expensive relative to its input size, such as opening files."""
    spark = frame.sparkSession
    max_tasks = get_shuffle_partitions(spark)
    return (
        max_tasks
        if may_have_hot_key(frame)
        else min(max_tasks, spark.sparkContext.defaultParallelism)
    )
