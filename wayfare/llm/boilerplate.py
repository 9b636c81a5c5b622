"""Removal of boilerplate lines shared by many sites, such as cookie notices and footers.

Raw line frequency is a poor signal because one site can repeat its own lines many times, so lines
are scored by distinct site count. The count is estimated with a HyperLogLog sketch that is merged
before and after the shuffle, so even a line on every page costs one small row per task.
Only lines whose estimate is too close to the threshold to trust are counted exactly.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.operators.lookup import filter_by_keys
from wayfare.operators.sizing import broadcast_if_few_rows
from wayfare.storage import materialize

# Skip the exact count when an estimate is this many standard errors away from the threshold.
_SAFE_ERRORS = 8
_WHITE_SPACE = " \t\r\x0b\x0c"


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))


def hash_lines(docs: DataFrame, site_column: str = "source") -> DataFrame:
    """Return one row per non-blank line: `doc_id`, `text_hash`, `site`, `line_no` (0-based) and `line_hash`."""
    return (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.col(site_column).cast("string").alias("site"),
            "text",
        )
        .select(
            "doc_id",
            "text_hash",
            "site",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .where(_trim_line(F.col("line")) != "")
        .select(
            "doc_id",
            "text_hash",
            "site",
            "line_no",
            F.unhex(F.md5(_trim_line(F.col("line")))).alias("line_hash"),
        )
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return each `line_hash` found on at least `min_sites` sites, given materialized `hash_lines` output."""
    margin = max(_SAFE_ERRORS * 1.04 / sqrt(2**sketch_bits) * min_sites, 1)
    approx_counts = materialize(
        lines.groupBy("line_hash")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites")
        )
        .where(F.col("sites") >= min_sites - margin)
    )
    is_certain = F.col("sites") > min_sites + margin
    exact_counts = (
        filter_by_keys(
            lines.select("line_hash", "site"),
            approx_counts.where(~is_certain).select("line_hash"),
            stored=True,
        )
        .where("site != ''")
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return approx_counts.where(is_certain).unionByName(exact_counts).select("line_hash")


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 8,
    site_column: str = "source",
    *,
    keep_first: bool = False,
    sketch_bits: int = 12,
    count_column: str = "removed_lines",
) -> DataFrame:
    """Remove lines shared by at least `min_sites` sites from `text`, and add the removed count as `count_column`.

    Lines are split on line feeds and trimmed before comparison; blank lines are kept. Every row is
    returned, with an empty text if all its lines are removed. With `keep_first`, a line is kept in the
    document with the smallest `doc_id` that contains it, so one copy of a widely duplicated article remains.

    A null text stays null. A null or empty site does not count towards a line's site count, but its
    documents are still cleaned. So are rows with a null or duplicate `doc_id`; a null id never counts
    as first. Long texts are not truncated, and empty input gives empty output. An existing
    `count_column` is replaced; all other columns pass through.
    """
    lines = materialize(hash_lines(docs, site_column))
    matches = filter_by_keys(
        lines.drop("site"),
        materialize(find_boilerplate_lines(lines, min_sites, sketch_bits)),
        stored=True,
    )
    if keep_first:
        first_occurrences = matches.groupBy("line_hash").agg(
            F.min("doc_id").alias("doc_id")
        )
        matches = matches.join(first_occurrences, ["line_hash", "doc_id"], "left_anti")
    removals = (
        matches.groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line_no").alias("line_nos"))
        .alias("removal")
    )

    text = F.col("doc.text")
    line_nos = F.col("removal.line_nos")
    join_condition = F.expr(
        "doc.doc_id <=> removal.doc_id AND xxhash64(doc.text) = removal.text_hash"
    )
    # The removals are far smaller than the texts, so use a shuffle hash join to avoid sorting the texts.
    joined = docs.alias("doc").join(
        removals.hint("shuffle_hash"), join_condition, "left"
    )
    updated_columns = {
        "text": F.when(line_nos.isNull(), text).otherwise(
            _remove_lines(text, line_nos)
        ),
        count_column: F.coalesce(F.array_size(line_nos), F.lit(0)).cast("bigint"),
    }
    columns = {
        name: F.col(f"doc.`{name}`") for name in docs.drop(count_column).columns
    } | updated_columns
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def get_original_texts(cleaned: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the original `doc_id` and `text`, excluding ids whose cleaned text has lines not in the original."""

    def to_line_sets(docs: DataFrame, output_column: str) -> DataFrame:
        line_hashes_expr = "array_distinct(transform(array_remove(split(text, '\\n'), ''), line -> hash(line)))"
        return docs.selectExpr(
            "doc_id", f"nvl({line_hashes_expr}, array()) AS {output_column}"
        )

    # If several originals share an id, a single one must cover all cleaned rows with that id.
    original_lines = materialize(
        to_line_sets(originals, "lines")
        .groupBy("doc_id")
        .agg(F.max("lines").alias("offered"))
    )
    mismatched = (
        to_line_sets(cleaned, "left")
        .join(original_lines, "doc_id")
        .where("size(array_except(left, offered)) > 0")
    )
    mismatched = materialize(mismatched.select("doc_id").distinct())
    return originals.select("doc_id", "text").join(
        broadcast_if_few_rows(mismatched, mismatched.count()), "doc_id", "left_anti"
    )


def _remove_lines(text: Column, line_nos: Column) -> Column:
    """Remove the given lines from a text in linear time: the text is split once, not once per line."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
