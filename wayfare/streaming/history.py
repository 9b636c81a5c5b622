"""Persisted feed history, for results in which a row depends on one earlier row with the same key.

Spark's keyed state would have to hold all of a card's rows in one task to insert a late row in order.
Instead, rows are stored in Parquet by day and key, along with a summary holding the last row per key
and day, and a date index holding the last row per key. In-order rows read only the date index. A late
row triggers reprocessing of the days it falls in or whose preceding row it replaces, and reads only
the Parquet pages for its key on those days.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.columns import derive, aliased_columns
from wayfare.incremental.calendars import DateIndex, surrounding_days
from wayfare.operators.lookup import filter_by_keys
from wayfare.operators.ordered import TIME_ORDER, Ordered, prepare_ordered_scan
from wayfare.session import run_concurrently
from wayfare.sources.layout import Layout
from wayfare.sources.upsert_table import AppendLog, UpsertTable
from wayfare.storage import materialize, schema_ddl

# Date index columns: the days on which a key has any row, and those on which it has a row matching `leads`.
_CALENDAR = ("days", "leading_days")


@dataclass(frozen=True)
class FeedHistory:
    """The full history of a feed. The `leads` predicate selects predecessors: rows that later rows can depend on."""

    spark: SparkSession
    path: str
    key: Sequence[str]
    leads: str = "true"
    order: Sequence[str] = TIME_ORDER

    def add(self, version: int, batch_df: DataFrame) -> Ordered:
        """Append a batch and return the rows of each affected key and `day`, flagging the batch's rows `is_new`.

        Each day is prefixed with the last predecessor before it and, if that row is new, with the
        predecessor it replaced. These rows are context only, and their `ts` is earlier than their `day`.
        If all new rows of a key follow its existing rows, its last predecessor is used instead of those rows.
        """
        log = AppendLog(self.spark, f"{self.path}/rows", schema_ddl(batch_df), self.key)
        daily_key = [*self.key, "day"]
        sort_key = f"struct({', '.join(self.order)})"
        value_columns = [
            *self.order,
            *(
                name
                for name in batch_df.columns
                if name not in (*self.key, *self.order)
            ),
        ]
        stored_df = derive(log.write(version, batch_df), version=f"{version}L")
        last_expr = f"max(struct({', '.join(value_columns)}, version)) FILTER (WHERE {self.leads})"
        batch_summary_df = stored_df.groupBy(*daily_key).agg(
            *aliased_columns(
                last=last_expr, start=f"min({sort_key})", end=f"max({sort_key})"
            )
        )
        affected_days_df = self._reopened_days(version, materialize(batch_summary_df))
        if version == 0:
            return prepare_ordered_scan(
                derive(stored_df, is_new="true").drop("version"), self.key, self.order
            )

        lookup_keys_df = affected_days_df.where("is_logged").select(*daily_key)
        history_df = filter_by_keys(
            log.read(version, near=lookup_keys_df), lookup_keys_df, stored=True
        )
        with_context_df = stored_df.unionByName(history_df).unionByName(
            affected_days_df.selectExpr(*daily_key, "inline(heads)")
        )
        return prepare_ordered_scan(
            derive(with_context_df, is_new=f"version = {version}").drop("version"),
            daily_key,
            self.order,
            costly=True,
        )

    def _reopened_days(self, version: int, batch_summary_df: DataFrame) -> DataFrame:
        """Record the `last` predecessor for each key and day in a batch, and return the days to reprocess.

        Each day has its context rows in `heads`, and `is_logged` is true if its earlier rows must be read.
        """
        daily_key = [*self.key, "day"]
        key_sql = ", ".join(self.key)
        summary_schema, key_schema = (
            schema_ddl(batch_summary_df.select(*names))
            for names in ([*daily_key, "last"], self.key)
        )
        summary_table = UpsertTable(
            self.spark,
            f"{self.path}/days",
            summary_schema,
            daily_key,
            Layout("day", self.key),
        )
        state_schema = schema_ddl(batch_summary_df.select("last", "end"))
        date_index = DateIndex(
            self.spark, f"{self.path}/calendars", key_schema, _CALENDAR, state_schema
        )
        batch_aggs = aliased_columns(
            new_days="collect_list(day)",
            new_leading_days="collect_list(day) FILTER (WHERE last IS NOT NULL)",
            new_last="max(last)",
            new_start="min(start)",
            new_end="max(end)",
        )
        key_state_df = date_index.joined_to(
            batch_summary_df.groupBy(*self.key).agg(*batch_aggs), version
        )
        surrounding_days_expr = surrounding_days("new_days", "days", "leading_days")
        lookup_keys_df = key_state_df.where("new_start <= end").selectExpr(
            *self.key, f"explode({surrounding_days_expr}) AS day"
        )
        old_summary_df = summary_table.read(
            version, matching=lookup_keys_df
        ).selectExpr(*daily_key, "last AS old_last", "true AS is_logged")
        in_order_df = key_state_df.where("new_start > end AND last IS NOT NULL")
        prior_days_window = f"OVER (PARTITION BY {key_sql} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        affected_days_df = materialize(
            batch_summary_df.selectExpr(*daily_key, "last", "true AS is_touched")
            .join(
                old_summary_df.union(
                    in_order_df.selectExpr(*self.key, "date(last.ts)", "last", "false")
                ),
                daily_key,
                "full",
            )
            .transform(derive, last="greatest(last, old_last)")
            .transform(
                derive,
                head=f"max(last) {prior_days_window}",
                old_head=f"max(old_last) {prior_days_window}",
            )
            .where(f"is_touched OR head.version = {version}")
        )
        updated_index_df = derive(
            key_state_df,
            **{name: f"array_union({name}, new_{name})" for name in _CALENDAR},
            **{name: f"greatest({name}, new_{name})" for name in ("last", "end")},
        )
        run_concurrently(
            self.spark,
            lambda: summary_table.commit(version, affected_days_df.where("is_touched")),
            lambda: date_index.table.commit(version, updated_index_df),
        )
        context_rows_expr = "array_compact(array_distinct(array(head, old_head, IF(is_logged, NULL, old_last))))"
        return affected_days_df.selectExpr(
            *daily_key, "is_logged", f"{context_rows_expr} AS heads"
        )
