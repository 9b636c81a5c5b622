"""Profile a feed's data quality before downstream processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wayfare.functions.columns import aliased_columns
from wayfare.operators.ordered import prepare_ordered_scan, max_before


def profile_feed(feed: DataFrame, source_columns: Sequence[str]) -> DataFrame:
    """Return a single row counting a feed's sources and its incomplete, duplicate and late rows.

    A source is the card or vehicle identified by `source_columns`. A row counts as resent if it duplicates
    another on every column except `seq`, and as late if its source had already sent a later timestamp.
    """
    value_columns = [name for name in feed.columns if name != "seq"]
    row_stats = (
        feed.groupBy(*value_columns)
        .agg(*aliased_columns(copies="count(*)"))
        .agg(
            *aliased_columns(
                row_count="sum(copies)",
                incomplete_rows=f"sum(copies) FILTER (WHERE {' OR '.join(f'{name} IS NULL' for name in value_columns)})",
                resent_rows="sum(copies - 1)",
                first_ts="min(ts)",
                last_ts="max(ts)",
            )
        )
    )
    source_stats = (
        prepare_ordered_scan(
            feed.dropna(subset=list(source_columns)), source_columns, ["seq"]
        )
        .scan(heard_until=max_before("ts"))
        .rows.groupBy(*source_columns)
        .agg(*aliased_columns(sent="count(*)", late="count_if(ts < heard_until)"))
        .agg(
            *aliased_columns(
                sources="count(*)", top_source_rows="max(sent)", late_rows="sum(late)"
            )
        )
    )
    count_columns = (
        "row_count",
        "incomplete_rows",
        "resent_rows",
        "sources",
        "top_source_rows",
        "late_rows",
    )
    return row_stats.unionByName(source_stats, allowMissingColumns=True).agg(
        *aliased_columns(
            **{name: f"nvl(sum({name}), 0)" for name in count_columns},
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
        )
    )
