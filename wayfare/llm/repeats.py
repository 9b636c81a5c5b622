"""Exact substring deduplication: use suffix arrays to remove every long string that repeats in a corpus.

A corpus-wide suffix array would sort all suffixes, although only identical windows matter. Instead,
texts are split into chunks so that identical windows share an anchor (see `stretches`). Each anchor
gets its own small suffix array (see `suffix_sorting`), in which repeated windows are adjacent.

1. Drop anchors that occur once, as they cannot have repeats. This prunes most chunks using only metadata.
2. Deduplicate identical chunks, keeping one representative of each.
3. Fetch the bytes of only the remaining chunks, bucket them by anchor, and sort their suffixes.
4. If an anchor has too many distinct chunks for one bucket, such as at the edge of a very common
   passage, split those chunks again using longer anchors. The final anchor is the full window.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import derive, aliased_columns
from wayfare.llm.batches import ranges, slice_by_text_bytes, get_utf8_buffers
from wayfare.llm.stretches import split_into_chunks
from wayfare.llm.suffix_sorting import WORD_BYTES, sort_suffixes
from wayfare.operators.lookup import filter_by_keys
from wayfare.session import get_shuffle_partitions
from wayfare.storage import materialize

# Target bytes of chunk data to sort at once. No single anchor adds more than this to a bucket.
BUCKET_BYTES = 2**20

# The initial anchor size is a quarter of the window and must be at least `WORD_BYTES`.
_MIN_WINDOW_BYTES = 4 * WORD_BYTES
_SPANS_SCHEMA = pa.schema(
    {"digest": pa.binary(), "start": pa.int32(), "end": pa.int32()}
)


def _chunk_texts(texts: DataFrame, window: int, anchor_size: int) -> DataFrame:
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in slice_by_text_bytes(batch["data"])
        ):
            indices, columns = split_into_chunks(sub_batch["data"], window, anchor_size)
            yield pa.record_batch(
                {
                    "owner": sub_batch["owner"].take(indices),
                    "copied": sub_batch["copied"].take(indices),
                    **columns,
                }
            )

    chunk_fields = "start int, size int, anchor bigint, places int, digest binary"
    return texts.mapInArrow(
        chunk_batches,
        f"owner {dict(texts.dtypes)['owner']}, copied boolean, {chunk_fields}",
    )


def _with_chunk_data(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `data` to materialized chunks by reading the bytes at `start` in the text identified by `owner`."""
    chunks_by_owner = chunks.groupBy("owner").agg(
        *aliased_columns(wanted="collect_list(struct(* EXCEPT (owner)))")
    )
    source_texts = filter_by_keys(
        texts.select("owner", "data"), chunks_by_owner.select("owner")
    ).dropDuplicates(["owner"])
    # Bind the text to a lambda variable so a long text is read once per row instead of once per chunk.
    chunks_expr = "transform(wanted, one -> struct(one, substring(bytes, one.start + 1, one.size) AS data))"
    joined_df = source_texts.join(chunks_by_owner.hint("merge"), "owner")
    return joined_df.selectExpr(
        f"inline_outer(transform(array(data), bytes -> {chunks_expr})[0])"
    ).select("one.*", "data")


def _find_repeats_in_bucket(bucket: pa.Table, window: int) -> pa.Table:
    """Return the spans of each chunk covered by windows that match an adjacent window in the suffix array."""
    bucket = bucket.sort_by("anchor")
    data, offsets = get_utf8_buffers(bucket["data"].combine_chunks())
    window_counts = np.diff(offsets) - window + 1
    windows_per_anchor = np.add.reduceat(
        window_counts, np.unique(bucket["anchor"], return_index=True)[1]
    )
    suffixes, equals_next = sort_suffixes(
        data, ranges(offsets[:-1], window_counts), windows_per_anchor, window
    )
    repeat_offsets = np.sort(suffixes[equals_next | np.roll(equals_next, 1)])
    # Windows in different chunks start at least `window` bytes apart, so spans never cross chunks.
    is_boundary = np.diff(repeat_offsets, prepend=-window, append=len(data)) >= window
    starts = repeat_offsets[is_boundary[:-1]]
    ends = repeat_offsets[is_boundary[1:]] + window
    indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.table(
        [
            bucket["digest"].take(indices),
            starts - offsets[indices],
            ends - offsets[indices],
        ],
        schema=_SPANS_SCHEMA,
    )


def _find_repeats_by_bucket(
    chunks: DataFrame, num_buckets: int, window: int
) -> DataFrame:
    def find_repeats(bucket: pa.Table) -> pa.Table:
        return _find_repeats_in_bucket(bucket, window)

    return (
        chunks.selectExpr(
            f"pmod(xxhash64(anchor), {num_buckets}) AS bucket",
            "anchor",
            "digest",
            "data",
        )
        .repartition(get_shuffle_partitions(chunks.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(find_repeats, "digest binary, start int, end int")
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], bucket_bytes: int
) -> DataFrame:
    """Return spans (`owner`, `start`, `end`) that cover exactly the repeated windows in `texts` (`owner`, `data`).

    Texts already flagged as `copied` are included only to detect repeats in other texts. Every join uses
    a materialized table so that Spark can split partitions skewed by a very common anchor or chunk.
    """
    anchor_size, *larger_sizes = anchor_sizes
    chunks = materialize(_chunk_texts(texts, window, anchor_size))
    repeated_anchors = (
        chunks.groupBy("anchor")
        .agg(*aliased_columns(places="sum(places)"))
        .where("places > 1")
        .select("anchor")
    )
    candidates = materialize(
        chunks.drop("places").join(
            materialize(repeated_anchors).hint("shuffle_hash"), "anchor"
        )
    )
    distinct_chunks = materialize(
        candidates.groupBy("anchor", "digest", "size")
        .agg(
            *aliased_columns(
                copied="count(*) > 1 OR bool_or(copied)",
                example="min(struct(owner, start))",
            )
        )
        .selectExpr("* EXCEPT (example)", "example.*")
    )
    anchor_stats = materialize(
        distinct_chunks.groupBy("anchor")
        .agg(*aliased_columns(bytes="sum(size)", settled="bool_and(copied)"))
        .where("NOT settled")
        .selectExpr(
            "anchor",
            "bytes",
            f"{bool(larger_sizes)} AND bytes > {bucket_bytes} AS crowded",
        )
    )
    spans = distinct_chunks.where("copied").selectExpr(
        "digest", "0 AS start", "size AS end"
    )
    if bytes_by_skew := dict(anchor_stats.groupBy("crowded").sum("bytes").collect()):
        unresolved_chunks = materialize(
            distinct_chunks.join(
                anchor_stats.drop("bytes").hint("shuffle_hash"), "anchor"
            )
        )
        if False in bytes_by_skew:
            regular_chunks = _with_chunk_data(
                unresolved_chunks.where("NOT crowded"), texts
            )
            spans = spans.union(
                _find_repeats_by_bucket(
                    regular_chunks, ceil(bytes_by_skew[False] / bucket_bytes), window
                )
            )
        if True in bytes_by_skew:
            skewed_chunks = _with_chunk_data(
                unresolved_chunks.where("crowded"), texts
            ).selectExpr("digest AS owner", "copied", "data")
            # Merge first, or the join would fan out all of a chunk's small spans to each of its duplicates.
            spans = _merge_spans(
                spans.union(
                    _find_repeated_spans(
                        materialize(skewed_chunks), window, larger_sizes, bucket_bytes
                    )
                ),
                "digest",
            )
    return (
        candidates.selectExpr("digest", "owner", "start AS shift")
        .join(materialize(spans).hint("shuffle_hash"), "digest")
        .selectExpr("owner", "shift + start AS start", "shift + end AS end")
    )


def _merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent spans (`start`, `end`) within each key."""
    window_spec = f"PARTITION BY {key} ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        derive(spans.distinct(), opens=f"start > nvl({prev_max_end}, -1)")
        .transform(derive, span_no=f"sum(int(opens)) OVER ({window_spec})")
        .groupBy(key, "span_no")
        .agg(*aliased_columns(start="min(start)", end="max(end)"))
        .drop("span_no")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of `text` outside `spans`, in time linear in the text length."""

    def concat_uncovered_bytes(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        # `array_join` concatenates in one step but only accepts strings. The casts preserve the bytes.
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    return F.transform(F.array(text.cast("binary")), concat_uncovered_bytes)[0]


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    *,
    bucket_bytes: int = BUCKET_BYTES,
    spans_column: str = "repeated_spans",
    kept_column: str = "kept_bytes",
) -> DataFrame:
    """Find and remove every `window`-byte substring of `text` that occurs more than once in the corpus.

    Returns every row with `spans_column`, the merged repeated byte ranges (zero-based `start`, exclusive
    `end`), and `kept_column`, the remaining UTF-8 bytes, which may be cut mid-character. All occurrences
    are removed, including overlapping ones within a text. Matches never cross document boundaries.

    Null texts are treated as empty, and long texts are read in full. `doc_id` may be null or non-unique:
    each row is a separate document, so duplicate rows count as repeats of each other. Existing columns with
    an output column's name are overwritten; other columns pass through. Empty input gives empty output.
    """
    if window < _MIN_WINDOW_BYTES:
        raise ValueError(f"A window needs at least {_MIN_WINDOW_BYTES} bytes")
    docs = docs.alias("doc")
    doc_key = F.struct(F.col("doc.doc_id"), F.xxhash64("doc.text").alias("text_hash"))
    texts = docs.where(F.octet_length("text") >= window).select(
        doc_key.alias("owner"), *aliased_columns(copied="false", data="binary(text)")
    )
    anchor_sizes = (window // 4, window - window // 16, window)
    merged_spans = _merge_spans(
        _find_repeated_spans(texts, window, anchor_sizes, bucket_bytes), "owner"
    )
    agg_columns = aliased_columns(spans="sort_array(collect_list(struct(start, end)))")
    spans_by_doc = materialize(merged_spans.groupBy("owner").agg(*agg_columns)).alias(
        "found"
    )

    spans = F.coalesce("found.spans", F.array())
    new_columns = {
        spans_column: spans,
        kept_column: _remove_spans(F.coalesce("doc.text", F.lit("")), spans),
    }
    columns = {
        name: F.col(f"doc.`{name}`") for name in docs.drop(*new_columns).columns
    } | new_columns
    # The spans are much smaller than the texts, so use a shuffle hash join to avoid sorting the texts.
    joined_df = docs.join(
        spans_by_doc.hint("shuffle_hash"), doc_key == F.col("found.owner"), "left"
    )
    return joined_df.select(*(column.alias(name) for name, column in columns.items()))
