"""Index of the active dates and latest state of each card, bus or taxi, with one small row per key.

In-order rows depend only on the latest state. A late row depends on its key's neighbouring active
dates, however old they are; the index lists those dates so reads of date-partitioned tables can be
pruned to them. The index is bucketed by key, and a batch reads only the pages containing its keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.columns import derive
from wayfare.sources.upsert_table import UpsertTable
from wayfare.storage import column_names, materialize


class DateIndex:
    """A persisted `table` with one row per key, date arrays named by `date_columns`, and optional `state` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        date_columns: Sequence[str] = ("days",),
        state: str = "",
    ) -> None:
        self._lists = date_columns
        schema = ", ".join(
            filter(
                None,
                [key_schema, *(f"{name} array<date>" for name in date_columns), state],
            )
        )
        # The same keys recur across batches, so compact eagerly to keep superseded rows from accumulating.
        self.table = UpsertTable(
            spark, path, schema, column_names(key_schema), copy_every=1
        )

    def joined_to(self, keys: DataFrame, version: int) -> DataFrame:
        """Left-join `keys` to the index as it was before `version` and materialize the result.

        New keys get empty date arrays. `keys` must have one row per key and is read several times,
        so it should come from a persisted table.
        """
        index_rows = self.table.read(
            before=version, matching=keys.select(*self.table.key)
        )
        joined = keys.join(index_rows, list(self.table.key), "left")
        return materialize(
            derive(joined, **{name: f"nvl({name}, array())" for name in self._lists})
        )


def surrounding_days(affected_days: str, days: str, boundary_days: str) -> str:
    """Return the `days` between the nearest `boundary_days` before and after each affected day, inclusive.

    All arguments are date array expressions.
    """
    date_range = (
        f"struct(nvl(array_max(filter({boundary_days}, stop -> stop < day)), day) AS since,"
        f" array_min(filter({boundary_days}, stop -> stop > day)) AS until)"
    )
    days_in_range = (
        f"filter({days}, day -> day BETWEEN span.since AND nvl(span.until, day))"
    )
    return f"array_distinct(flatten(transform(transform({affected_days}, day -> {date_range}), span -> {days_in_range})))"
