"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

Joining a query's probe keys to the substring tables (`vector_index`) finds every code within a Hamming
radius, and therefore the shards that hold candidates. Queries are routed only to those shards, where
candidates are reranked on their float vectors (`reranking`). A search runs in three rounds:

1. Search the shard with the most candidates in the query's own buckets to get a score threshold.
2. Derive the radius from that threshold and search all other shards with a code inside it.
3. If the radius still exceeds what the probes cover, search the remaining shards. This is the exact
   fallback for vectors without close neighbours.

Each round shuffles a shard once and streams its queries against it. A hot shard with more than one
task's share of queries, such as one holding a heavily duplicated vector, is replicated to several
tasks that split its queries.
"""

import json
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import derive, aliased_columns
from wayfare.llm.batches import split_batches_by_key
from wayfare.llm.hamming import CODE_BITS, SubstringLayout
from wayfare.llm.reranking import SEARCH_RESULT_SCHEMA, Shard
from wayfare.llm.vector_index import (
    BUCKET_KEY,
    SHARD_KEY,
    VectorIndex,
    filter_valid_vectors,
    with_codes,
)
from wayfare.operators.lookup import lookup_join
from wayfare.operators.sizing import broadcast_if_few_rows
from wayfare.session import get_shuffle_partitions
from wayfare.storage import empty_table, materialize

# Maximum buckets probed per query across the cluster. A wider radius no longer prunes many shards.
MAX_PROBES = 512
# Minimum number of queries that justifies replicating a shard to another task.
QUERIES_PER_TASK = 4096

_PROBES_TYPE = "array<struct<step: int, table: int, mask: bigint, flip: bigint>>"
# Queries are deduplicated on these columns before probing.
_QUERY_KEY = ["length", "code", "radius"]


def search(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = 5,
    confidence: float = 0.97,
    max_probes: int = MAX_PROBES,
    task_queries: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Find the nearest neighbours of each query (`vec_id`, `embedding`), excluding its own id.

    Returns `query_id`, `rank`, `vec_id` and `score`. The score is the cosine similarity in double
    precision, with ties broken by the smaller id. `confidence` is the probability of retrieving a row
    as close as the last one returned; at 1 the search is exact.

    Each query is searched against all vectors of the same dimension. Queries that would be invalid
    for indexing return no rows, and other columns are ignored. An id duplicated in either the queries
    or the index counts once, with its best score.
    """
    probes = _probe_sequence(index.substrings, max_probes)
    max_radius = probes[-1]["step"]
    # Among identical vectors, only the first few ids can appear in any result.
    copy_filter = f"copy_no <= {neighbours + 1}"
    tables = index.tables.where(copy_filter)
    index_rows = index.rows.where(copy_filter)

    def route_to_top_shard(round_queries: DataFrame) -> DataFrame:
        candidate_shards = _find_candidate_shards(
            round_queries, tables, index.crowded, probes[: len(index.substrings.bits)]
        )
        return candidate_shards.groupBy(*_QUERY_KEY).agg(
            *aliased_columns(shard="max_by(shard, struct(candidates, shard))")
        )

    def route_to_candidate_shards(round_queries: DataFrame) -> DataFrame:
        return _find_candidate_shards(round_queries, tables, index.crowded, probes)

    def route_to_all_shards(round_queries: DataFrame) -> DataFrame:
        return derive(index_rows.select(*SHARD_KEY).distinct(), beyond_reach="true")

    encoded_queries = with_codes(filter_valid_vectors(queries).distinct(), index.coders)
    numbered_queries = materialize(
        derive(encoded_queries, query_no="monotonically_increasing_id()")
    )
    top_k = _rank_neighbours(
        empty_table(queries.sparkSession, SEARCH_RESULT_SCHEMA), neighbours
    )
    visited = empty_table(
        queries.sparkSession, "query_no bigint, length int, shard bigint"
    )
    for route in (route_to_top_shard, route_to_candidate_shards, route_to_all_shards):
        thresholds = top_k.where(f"rank = {neighbours}").selectExpr(
            "query_no", "score AS floor", "radius"
        )
        round_queries = numbered_queries.join(thresholds, "query_no", "left").transform(
            derive,
            radius=f"least(radius, {max_radius})",
            beyond_reach=f"nvl(radius, {CODE_BITS}) > {max_radius}",
        )
        routes = materialize(route(round_queries))
        join_keys = [name for name in routes.columns if name in round_queries.columns]
        assignments = round_queries.join(
            broadcast_if_few_rows(routes, routes.count()), join_keys
        )
        assignments = materialize(
            assignments.select(*visited.columns).join(
                visited, visited.columns, "left_anti"
            )
        )
        if not assignments.isEmpty():
            matches = _search_shards(
                index,
                colocate_queries_with_shards(
                    index_rows, round_queries, assignments, task_queries
                ),
                neighbours,
                confidence,
            )
            top_k = materialize(
                _rank_neighbours(matches.unionByName(top_k.drop("rank")), neighbours)
            )
            visited = visited.union(assignments)
    return _rank_neighbours(derive(top_k, query_no="0L"), neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )


def _probe_sequence(
    substrings: SubstringLayout, max_probes: int
) -> list[dict[str, int]]:
    """List the probes (`step`, `table`, `mask`, `flip`) for as many complete steps as `max_probes` allows."""
    sequence = []
    for step in range(CODE_BITS + 1):
        table, flips = substrings.probes(step)
        if sequence and len(sequence) + len(flips) > max_probes:
            break
        base_probe = {
            "step": step,
            "table": table,
            "mask": int(substrings.masks.view(np.int64)[table]),
        }
        sequence += [
            {**base_probe, "flip": flip} for flip in flips.view(np.int64).tolist()
        ]
    return sequence


def _find_candidate_shards(
    queries: DataFrame, tables: DataFrame, skewed_buckets: DataFrame, probes: list[dict]
) -> DataFrame:
    """Count the `candidates` within the radius in the probed buckets, per `code`, `radius` and `shard`."""
    probe_keys = (
        queries.select(*_QUERY_KEY)
        .distinct()
        .select("*", F.inline(F.from_json(F.lit(json.dumps(probes)), _PROBES_TYPE)))
        .where("step <= radius")
        .selectExpr(*_QUERY_KEY, "table", "(code & mask) ^ flip AS key")
    )
    return (
        lookup_join(probe_keys, skewed_buckets, BUCKET_KEY, "left", stored=True)
        .transform(derive, part="explode(sequence(0, nvl(parts, 1) - 1))")
        .join(
            tables.withColumnRenamed("code", "met").hint("shuffle_hash"),
            [*BUCKET_KEY, "part"],
        )
        .where("bit_count(code ^ met) <= radius")
        .groupBy(*_QUERY_KEY, "shard")
        .agg(*aliased_columns(candidates="sum(rows)"))
    )


def colocate_queries_with_shards(
    index_rows: DataFrame,
    queries: DataFrame,
    assignments: DataFrame,
    task_queries: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Replicate each shard's rows to every `part` and salt its queries across those parts.

    `assignments` maps queries to shards and must be materialized. Each part gets about `task_queries`
    queries, or one partition's share of all assignments if that is larger. This limits replication to
    one extra shard copy per partition in total, regardless of the number of queries.
    """
    queries_per_part = max(
        assignments.count() // get_shuffle_partitions(index_rows.sparkSession) + 1,
        task_queries,
    )
    part_counts = materialize(
        assignments.groupBy(*SHARD_KEY).agg(
            *aliased_columns(parts=f"ceil(count(*) / {queries_per_part})")
        )
    )
    shard_rows, assignments_with_parts = (
        lookup_join(df, part_counts, SHARD_KEY, stored=True)
        for df in (index_rows, assignments)
    )
    vector_cols = [*SHARD_KEY, "vec_id", "embedding", "code"]
    shard_rows = shard_rows.selectExpr(
        *vector_cols, "0 AS is_query", "explode(sequence(0, parts - 1)) AS part"
    )
    query_rows = queries.join(
        assignments_with_parts, ["query_no", "length"]
    ).selectExpr(
        *vector_cols,
        "1 AS is_query",
        "pmod(xxhash64(query_no), parts) AS part",
        "query_no",
        "floor",
    )
    return shard_rows.unionByName(query_rows, allowMissingColumns=True)


def _search_shards(
    index: VectorIndex, colocated: DataFrame, neighbours: int, confidence: float
) -> DataFrame:
    """Run each query against its shards, given the output of `colocate_queries_with_shards`."""
    coders = index.coders
    partition_cols = [*SHARD_KEY, "part"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (length, *_, is_query), keyed_batches in groupby(
            split_batches_by_key(batches, [*partition_cols, "is_query"]), itemgetter(0)
        ):
            group_batches = map(itemgetter(1), keyed_batches)
            if not is_query:
                shard = Shard(
                    pa.Table.from_batches(group_batches),
                    coders()[length],
                    neighbours,
                    confidence,
                )
            else:
                yield from (
                    matches
                    for batch in group_batches
                    for matches in shard.answer(batch)
                )

    # Searching a shard is expensive relative to its size in bytes, so these partitions must not be coalesced.
    return (
        colocated.repartition(
            get_shuffle_partitions(colocated.sparkSession), *partition_cols
        )
        .sortWithinPartitions(*partition_cols, "is_query")
        .mapInArrow(search_partition, SEARCH_RESULT_SCHEMA)
    )


def _rank_neighbours(matches: DataFrame, neighbours: int) -> DataFrame:
    """Return the top-scoring distinct ids for each query, using a single shuffle."""
    return (
        matches.repartition("query_id", "query_no")
        .groupBy("query_id", "query_no", "vec_id")
        .agg(*aliased_columns(score="max(score)", radius="min(radius)"))
        .transform(
            derive,
            rank="row_number() OVER (PARTITION BY query_id, query_no ORDER BY score DESC, vec_id)",
        )
        .where(f"rank <= {neighbours}")
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = 5,
    confidence: float = 0.97,
) -> float:
    """Return recall against an exact brute-force search, or 1 if there are no true neighbours."""
    exact, approximate = (
        search(index, queries, neighbours, level) for level in (1, confidence)
    )
    hits = exact.join(
        approximate.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("nvl(avg(nvl(hit, 0)), 1)").first()[0]
