"""Store a corpus as token ids in ascending `doc_id` order, compressing each shard with a Re-Pair grammar.

A store is a directory of two Parquet tables, so it works on any file system that Spark supports and
task retries leave no orphaned files:

    shards   one row per shard: its document ids, their token counts, and its `grammar.Grammar`
    parts    the global token offset at which each partition's shards start; written last
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.batches import SLICE_BYTES, ids_to_binary, sizes_to_offsets
from wayfare.llm.grammar import Grammar, compress
from wayfare.llm.tokenizing import TokenRun, make_batch_tokenizer
from wayfare.operators.sizing import broadcast_if_small
from wayfare.storage import read_table

_GRAMMAR_COLUMNS = ("alphabet", "rules", "lengths", "sequence")
_SHARDS_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, doc_tokens array<bigint>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_COLUMNS)
)
_PARTS_SCHEMA = "part int, part_start bigint"
# Each shard is a multi-megabyte row, so the writer must check the row group size after every row.
_SHARD_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenize `text`, append `end_id` to each document and write a new store; `path` must not already contain one.

    A shard holds whole documents: up to about `shard_bytes` of text, or a single longer document. Null text
    is treated as empty. Every row is stored, with null ids first and duplicate ids adjacent.
    Other columns are ignored, and empty input produces a readable, empty store.
    """
    spark = docs.sparkSession
    tokenize = make_batch_tokenizer(spark, tokenizer_path, end_id, shard_bytes)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for run in tokenize(batches):
            yield _build_shard_row(TaskContext.get().partitionId(), start, run)
            start += len(run.ids)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").orderBy(
        "doc_id", F.xxhash64("text")
    )
    ordered.mapInArrow(build_shards, _SHARDS_SCHEMA).write.options(
        **_SHARD_PARQUET_OPTIONS
    ).parquet(f"{path}/shards")
    parts = (
        read_table(spark, f"{path}/shards", _SHARDS_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    # There is one row per shuffle partition, so this unpartitioned window stays small regardless of corpus size.
    parts.selectExpr(
        "part", "sum(tokens) OVER (ORDER BY part) - tokens AS part_start"
    ).write.parquet(f"{path}/parts")


def _build_shard_row(part: int, start: int, run: TokenRun) -> pa.RecordBatch:
    list_offsets = [0, len(run.doc_ids)]
    return pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "start_in_part": [start],
            "n_tokens": [len(run.ids)],
            "first_doc_id": run.doc_ids[:1],
            "last_doc_id": run.doc_ids[-1:],
            "doc_ids": pa.ListArray.from_arrays(list_offsets, run.doc_ids),
            "doc_tokens": pa.ListArray.from_arrays(list_offsets, np.diff(run.offsets)),
            **{name: [value] for name, value in compress(run.ids).to_bytes().items()},
        }
    )


def read_token_store(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. If an inclusive `doc_id_range` is given,
    shards outside it are skipped and only the symbols that cover the requested documents are expanded.
    """
    shards = read_table(spark, f"{path}/shards", _SHARDS_SCHEMA)
    slice_exprs = ["0 AS first_doc", "size(doc_ids) AS end_doc"]
    if doc_id_range:
        min_id, max_id = map(int, doc_id_range)
        shards = shards.where(
            f"last_doc_id >= {min_id} AND (first_doc_id <= {max_id} OR first_doc_id IS NULL)"
        )
        slice_exprs = [
            f"size(filter(doc_ids, id -> id IS NULL OR id < {min_id})) AS first_doc",
            f"size(filter(doc_ids, id -> id IS NULL OR id <= {max_id})) AS end_doc",
        ]
    return (
        shards.join(
            broadcast_if_small(read_table(spark, f"{path}/parts", _PARTS_SCHEMA)),
            "part",
        )
        .selectExpr(
            "part_start + start_in_part AS start",
            "doc_ids",
            "doc_tokens",
            *_GRAMMAR_COLUMNS,
            *slice_exprs,
        )
        .where("first_doc < end_doc")
        .mapInArrow(
            _decompress_shards,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )
    )


def _decompress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (shard,) = batch.slice(row_idx, 1).to_pylist()
            first_doc = shard["first_doc"]
            end_doc = shard["end_doc"]
            offsets = sizes_to_offsets(shard["doc_tokens"])[first_doc : end_doc + 1]
            token_ids = Grammar.from_bytes(
                *(shard[name] for name in _GRAMMAR_COLUMNS)
            ).expand(offsets[0], offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"][first_doc:end_doc], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids_to_binary(token_ids, offsets - offsets[0]),
                }
            )
