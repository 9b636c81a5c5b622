"""Ingestion of late-arriving files after a feed's initial load.

The initial load is delivery 0 and each merge of late files is the next delivery. `seq` is unique
only within a delivery, so rows with the same timestamp are ordered by delivery first.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame

from wayfare.functions.columns import derive, aliased_columns
from wayfare.operators.lookup import filter_by_keys
from wayfare.sources.layout import any_of
from wayfare.sources.upsert_table import AppendLog, collect_distinct_days
from wayfare.storage import is_complete, mark_complete, materialize, schema_ddl

DELIVERY_ORDER = ("ts", "delivery", "seq")


def deduplicate_late_rows(
    late_df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Drop late rows that duplicate an existing row or an earlier late row, ignoring `seq`."""
    dedup_columns = [name for name in existing_df.columns if name != "seq"]
    candidates = filter_by_keys(
        existing_df, late_df.select(*key_columns, "ts").distinct()
    )
    return (
        late_df.selectExpr(*dedup_columns, "seq", "false AS is_known")
        .unionByName(candidates.selectExpr(*dedup_columns, "seq", "true AS is_known"))
        .groupBy(*dedup_columns)
        .agg(*aliased_columns(seq="min(seq)", is_known="bool_or(is_known)"))
        .where("NOT is_known")
        .drop("is_known")
    )


def _date_range_predicate(days: Collection[date]) -> str:
    """Build a SQL predicate matching `ts` to the given days, using ranges to allow predicate pushdown."""
    runs = groupby(
        enumerate(sorted(days)),
        lambda indexed_day: indexed_day[1].toordinal() - indexed_day[0],
    )
    spans = [[day for _, day in run] for _, run in runs]
    predicates = [
        f"ts BETWEEN TIMESTAMP_NTZ '{span[0]}' AND TIMESTAMP_NTZ '{span[-1]} 23:59:59.999999'"
        for span in spans
    ]
    return any_of(predicates)


@dataclass(frozen=True)
class LateFeed:
    """A feed's initial load, which is never copied, plus an append log of accepted late rows.

    Rows are duplicates if they match on all columns except `seq`. `key` identifies the card or vehicle.
    """

    loaded: DataFrame
    path: str
    key: Sequence[str]

    @property
    def _log(self) -> AppendLog:
        return AppendLog(
            self.loaded.sparkSession, self.path, schema_ddl(self.loaded), self.key
        )

    def rows(self, before: int, matching: DataFrame | None = None) -> DataFrame:
        """Read the deliveries preceding `before`, adding `delivery` and `day` columns.

        `matching` prunes the read to the given keys and days, but other rows may still be returned.
        """
        loaded_df = (
            self.loaded
            if matching is None
            else self.loaded.where(
                _date_range_predicate(collect_distinct_days(matching))
            )
        )
        late_df = self._log.read(before, matching).withColumnRenamed(
            "version", "delivery"
        )
        return loaded_df.selectExpr(
            "*", "0L AS delivery", "date(ts) AS day"
        ).unionByName(late_df)

    def has(self, delivery: int) -> bool:
        """Return whether all accepted rows of a delivery have been written."""
        return is_complete(self.loaded.sparkSession, self._log.folder(delivery))

    def accept(self, delivery: int, late_df: DataFrame) -> DataFrame:
        """Deduplicate late rows against earlier deliveries and each other, then write and return them."""
        late_df = materialize(late_df)
        existing_df = self.rows(delivery, derive(late_df, day="date(ts)")).select(
            *self.loaded.columns
        )
        written_df = self._log.write(
            delivery, deduplicate_late_rows(late_df, existing_df, self.key)
        )
        mark_complete(self.loaded.sparkSession, self._log.folder(delivery))
        return derive(written_df, delivery=f"{delivery}L")
