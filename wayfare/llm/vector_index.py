"""Materialized multi-index hashing (MIH) index: substring hash tables of binary codes, plus vector shards.

The hash tables are narrow and can be looked up by key across the cluster. Each entry points to the
shard that holds its vectors. Shards are bounded ranges of the sorted codes, so similar vectors span
few shards. Vectors of different lengths are not comparable, so each length is indexed separately.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import derive, aliased_columns
from wayfare.llm.batches import cache_per_worker
from wayfare.llm.hamming import (
    CODE_BITS,
    BinaryCoder,
    SubstringLayout,
    fit_coder,
    normalize_rows,
    make_random_coder,
)
from wayfare.llm.positions import with_positions
from wayfare.operators.lookup import lookup_join
from wayfare.operators.ordered import prepare_ordered_scan, row_number
from wayfare.storage import materialize

# Number of floats per shard, which bounds task memory.
SHARD_FLOATS = 2**19
# Buckets with more codes than this are split into parts.
BUCKET_CODES = 2**12

SHARD_KEY = ["length", "shard"]
BUCKET_KEY = ["length", "table", "key"]


class Coders(dict[int, BinaryCoder]):
    """Trained coders keyed by vector length, falling back to a random coder for other lengths."""

    def __missing__(self, length: int) -> BinaryCoder:
        return make_random_coder(length)


@dataclass(frozen=True)
class VectorIndex:
    """The materialized tables of an index, and a function that loads its `coders` on workers.

    `rows` holds each vector's `length`, `shard`, `code` and `copy_no` (its rank by id among duplicate
    vectors). `tables` maps each `table`, `key` and `part` to (`code`, `shard`) entries, each with its
    row count (`rows`) and minimum `copy_no`. `crowded` lists the skewed buckets split into `parts`.
    """

    rows: DataFrame
    tables: DataFrame
    crowded: DataFrame
    substrings: SubstringLayout
    coders: Callable[[], Coders]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id`, `embedding` and `length` for rows with an id and a finite, nonzero vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS length"
    ).where(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def with_codes(valid_vectors: DataFrame, get_coders: Callable[[], Coders]) -> DataFrame:
    """Add each vector's binary `code`."""

    @F.arrow_udf("bigint")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in batches:
            codes = np.empty(len(embeddings), np.uint64)
            for length, indices in _group_rows_by_length(embeddings):
                codes[indices] = get_coders()[length].encode(
                    normalize_rows(embeddings.take(indices))
                )
            yield pa.array(codes.view(np.int64))

    return valid_vectors.withColumn("code", encode("embedding"))


def _group_rows_by_length(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    lengths = pc.list_value_length(embeddings).to_numpy()
    return (
        (length, np.flatnonzero(lengths == length))
        for length in np.unique(lengths).tolist()
    )


def _train_coders(
    valid_vectors: DataFrame, num_vectors: int, sample_rows: int
) -> Callable[[], Coders]:
    """Train a coder per length with at least `CODE_BITS` sampled vectors, so the sample bounds the total coder size."""
    hashed = derive(valid_vectors.select("embedding"), draw="xxhash64(embedding)")
    sample = (
        hashed.where(f"pmod(draw, {num_vectors // sample_rows + 1}) = 0")
        .distinct()
        .orderBy("draw")
        .limit(sample_rows)
    )
    embeddings = sample.toArrow()["embedding"]
    trained_params = {
        length: vars(fit_coder(normalize_rows(embeddings.take(indices))))
        for length, indices in _group_rows_by_length(embeddings)
        if len(indices) >= CODE_BITS
    }

    def build_coders(params_by_length: dict[int, dict]) -> Coders:
        return Coders(
            {
                length: BinaryCoder(**params)
                for length, params in params_by_length.items()
            }
        )

    return cache_per_worker(valid_vectors.sparkSession, build_coders, trained_params)


def _with_copy_numbers(valid_vectors: DataFrame) -> DataFrame:
    hashed = derive(
        valid_vectors,
        content="struct(xxhash64(embedding) AS one, xxhash64(length, embedding) AS other)",
    )
    by_id = prepare_ordered_scan(
        hashed.select("content", "vec_id").distinct(),
        ["content"],
        ["vec_id"],
        costly=True,
    )
    duplicates = by_id.scan(copy_no=row_number()).rows.where("copy_no > 1")
    return derive(
        lookup_join(hashed, duplicates, ["content", "vec_id"], "left"),
        copy_no="nvl(copy_no, 1)",
    ).drop("content")


def build_index(
    vectors: DataFrame,
    sample_rows: int = 10_000,
    shard_floats: int = SHARD_FLOATS,
    bucket_codes: int = BUCKET_CODES,
) -> VectorIndex:
    """Index `vec_id` and `embedding` rows of any vector length, training coders on at most `sample_rows` rows.

    Rows are skipped if the id is null or the vector is null, empty, all zeros, or contains a null or
    non-finite value. Other columns are not read. Searching an empty index returns no results.
    """
    valid_vectors = filter_valid_vectors(vectors)
    num_vectors = valid_vectors.count()
    get_coders = _train_coders(valid_vectors, num_vectors, sample_rows)
    substrings = SubstringLayout(num_vectors)
    positioned = with_positions(
        with_codes(_with_copy_numbers(valid_vectors), get_coders),
        "length",
        ["code", "copy_no", "vec_id"],
    )
    sharded = derive(
        positioned, shard=f"position div greatest({shard_floats} div length, 1)"
    ).drop("position")
    masks = ", ".join(f"{mask}L" for mask in substrings.masks.view(np.int64))
    entries = (
        sharded.groupBy(*SHARD_KEY, "code")
        .agg(*aliased_columns(rows="count(*)", copy_no="min(copy_no)"))
        .selectExpr("*", f"posexplode(array({masks})) AS (table, mask)")
        .selectExpr("* EXCEPT (mask)", "code & mask AS key")
    )
    bucket_parts = entries.groupBy(*BUCKET_KEY).agg(
        *aliased_columns(parts=f"ceil(count(*) / {bucket_codes})")
    )
    skewed_buckets = materialize(bucket_parts.where("parts > 1"))
    entries = lookup_join(entries, skewed_buckets, BUCKET_KEY, "left", stored=True)
    hash_tables = materialize(
        derive(entries, part="pmod(hash(code, shard), nvl(parts, 1))").drop("parts")
    )
    return VectorIndex(sharded, hash_tables, skewed_buckets, substrings, get_coders)
