import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.event_log import logged_work
from tests.support import collect_sorted_rows, run_concurrently
from wayfare.llm.hamming import MultiIndex, fit_coder
from wayfare.llm.jobs import nearest_embeddings
from wayfare.llm.neighbours import measure_recall, colocate_queries_with_shards, search
from wayfare.llm.vector_index import build_index

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_recall(results, ids, vectors, query_ids):
    """Validate every rank and score, then return recall@5 against a brute-force search."""
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = 0
    vectors = normalize_vectors(vectors)
    assert {row.query_id for row in results} == set(query_ids)
    for query_id in query_ids:
        cosines = vectors @ vectors[index_by_id[query_id]]
        cosines[index_by_id[query_id]] = -2
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert [row.score for row in neighbours] == pytest.approx(
            [cosines[index_by_id[row.vec_id]] for row in neighbours], abs=1e-12
        )
        hits += len(
            {index_by_id[row.vec_id] for row in neighbours}
            & set(np.argsort(-cosines)[:5])
        )
    return hits / (5 * len(query_ids))


@pytest.mark.parametrize("count", [1, 40, 3000, 70_000])
def test_probing_returns_each_code_within_radius_exactly_once(count):
    rng = np.random.default_rng(count)
    codes = rng.integers(2**64, size=count, dtype=np.uint64) >> rng.integers(
        64, size=count, dtype=np.uint64
    )
    index = MultiIndex(codes)
    queries = np.array([codes[0], ~codes[0], 0], np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ codes)
    for radii in (np.array([64, 64, 64]), np.array([0, 40, 9])):
        match_counts = np.zeros(distances.shape, int)
        for step in range(65):
            np.add.at(match_counts, index.newly_met(queries, radii, step), 1)
            assert (
                match_counts[distances <= np.minimum(radii, step)[:, None]] == 1
            ).all()
        assert (match_counts == (distances <= radii[:, None])).all()


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(0)
    sample = normalize_vectors(
        rng.standard_normal((20, 64))[rng.integers(20, size=800)]
        + 0.3 * rng.standard_normal((800, 64))
    )
    coder = fit_coder(sample)
    random_planes = np.linalg.qr(rng.standard_normal((64, 64))).Q
    learned_margin, random_margin = (
        np.abs((sample - coder.centre) @ planes).mean()
        for planes in (coder.planes, random_planes)
    )
    assert (
        np.allclose(coder.planes.T @ coder.planes, np.eye(64))
        and learned_margin > 1.1 * random_margin
    )


def make_vectors_df(spark, vectors):
    embeddings = pa.ListArray.from_arrays(
        np.arange(0, vectors.size + 1, vectors.shape[1]), vectors.ravel()
    )
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": embeddings})
    )


def make_gaussian_vectors(dimensions, mean):
    return mean + np.random.default_rng(dimensions).standard_normal((900, dimensions))


def make_clustered_vectors(count, clusters=100, noise=0.3):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((clusters, 64))
    return (
        centroids[rng.integers(clusters, size=count)]
        + noise * rng.standard_normal((count, 64))
    ).astype("f4")


def make_vectors_with_ties():
    vectors = np.random.default_rng(0).standard_normal((1400, 16))
    vectors[1370:] = vectors[1370]
    return vectors


def make_vectors_with_duplicates():
    vectors = np.random.default_rng(1).standard_normal((600, 16))
    vectors[::3] = vectors[0]
    return vectors


SHAPES = [(8, 0), (64, 2), (200, 0)]
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [1.0, float("-inf")],
]
EDGE_CASE_VECTORS = [
    *[
        (1, [1.0, 0.0]),
        (4, [1e300, 0.0]),
        (3, [1e-300, 0.0]),
        *[(2, [-1.0, 0.0])] * 2,
        (5, [0.0, 1.0]),
    ],
    *[
        (50, [1.0, 0.0, 0.0]),
        (51, [0.0, 1.0, 0.0]),
        (52, [2.0, 0.0, 0.0]),
        (52, [-1.0, 0.0, 0.0]),
        (60, [1.0]),
    ],
    *[(None, [1.0, 0.0]), *enumerate(INVALID_VECTORS, 10)],
]


@pytest.fixture(scope="module")
def outcomes(spark):
    def search_multiple_shards(dimensions, mean):
        vectors_df = make_vectors_df(spark, make_gaussian_vectors(dimensions, mean))
        index = build_index(vectors_df, sample_rows=500, shard_floats=250 * dimensions)
        return (
            index.rows.select("shard").distinct().count(),
            search(index, vectors_df.where("vec_id % 3 = 0")).collect(),
        )

    def search_small_shards(confidence, max_probes):
        vectors_df = make_vectors_df(spark, make_vectors_with_ties())
        index = build_index(vectors_df, shard_floats=20 * 16, bucket_codes=8)
        results_df = search(
            index,
            vectors_df.where("vec_id % 100 = 99"),
            confidence=confidence,
            max_probes=max_probes,
        )
        assert (
            index.rows.select("shard").distinct().count() == 70
            and not index.crowded.isEmpty()
        )
        return collect_sorted_rows(results_df, "query_id", "rank", "vec_id")

    def search_with_skew():
        vectors_df = make_vectors_df(spark, make_vectors_with_duplicates())
        results_df = search(
            build_index(vectors_df, shard_floats=200 * 16),
            vectors_df,
            confidence=1,
            max_probes=20,
            task_queries=10,
        )
        return collect_sorted_rows(results_df, "query_id", "rank", "vec_id")

    def search_edge_cases():
        vectors_df = spark.createDataFrame(
            EDGE_CASE_VECTORS, VECTORS_SCHEMA
        ).selectExpr("*", "'clash' AS shard", "'clash' AS code")
        index = build_index(vectors_df)
        queries_df = vectors_df.where("vec_id NOT IN (3, 4, 5, 51)")
        return collect_sorted_rows(search(index, queries_df)), measure_recall(
            index, queries_df
        )

    def search_empty_index():
        index = build_index(spark.createDataFrame([], VECTORS_SCHEMA))
        return search(
            index, spark.createDataFrame([(1, [1.0])], VECTORS_SCHEMA)
        ).collect()

    jobs = {
        "odd": (search_edge_cases,),
        "crowded": (search_with_skew,),
        "exact": (search_small_shards, 1, 20),
        "probed": (search_small_shards, 0.97, 512),
        **{shape: (search_multiple_shards, *shape) for shape in SHAPES},
        "empty": (search_empty_index,),
    }
    return run_concurrently(lambda name: jobs[name][0](*jobs[name][1:]), jobs)


@pytest.mark.parametrize("shape", SHAPES)
def test_multi_shard_search_meets_recall_target(outcomes, shape):
    num_shards, results = outcomes[shape].result()
    assert (
        num_shards == 4
        and brute_force_recall(
            results, range(900), make_gaussian_vectors(*shape), range(0, 900, 3)
        )
        >= 0.9
    )


def test_multi_round_search_with_split_buckets_preserves_neighbours_and_ties(outcomes):
    cosines = (
        normalize_vectors(make_vectors_with_ties())[99::100, None]
        * normalize_vectors(make_vectors_with_ties())
    ).sum(axis=2)
    cosines[np.arange(14), np.arange(99, 1400, 100)] = -2
    nearest = np.argsort(-cosines, kind="stable")[:, :5]
    expected = [
        (100 * query + 99, rank + 1, vec_id)
        for (query, rank), vec_id in np.ndenumerate(nearest)
    ]
    assert outcomes["exact"].result() == expected
    actual_pairs = {row[::2] for row in outcomes["probed"].result()}
    assert len(actual_pairs & {row[::2] for row in expected}) >= 0.9 * len(expected)


def test_queries_split_across_shard_replicas_match_brute_force(outcomes):
    cosines = (
        normalize_vectors(make_vectors_with_duplicates())[:, None]
        * normalize_vectors(make_vectors_with_duplicates())
    ).sum(axis=2)
    np.fill_diagonal(cosines, -2)
    nearest = np.ndenumerate(np.argsort(-cosines, kind="stable")[:, :5])
    assert outcomes["crowded"].result() == [
        (query, rank + 1, vec_id) for (query, rank), vec_id in nearest
    ]


def test_only_hot_shards_are_replicated(spark):
    vector_exprs = [
        "1 AS length",
        "id AS vec_id",
        "array(1D) AS embedding",
        "0L AS code",
    ]
    index_df = spark.range(1000).selectExpr(*vector_exprs, "id % 100 AS shard")
    queries_df = spark.range(24_000).selectExpr(
        *vector_exprs, "id AS query_no", "0D AS floor"
    )
    routes_df = queries_df.selectExpr(
        "query_no", "length", "IF(query_no % 3 = 0, 0, query_no % 50) AS shard"
    )
    counts_df = (
        colocate_queries_with_shards(index_df, queries_df, routes_df, task_queries=100)
        .groupBy("shard", "part")
        .pivot("is_query", [0, 1])
        .count()
    )
    shards, _, vector_counts, query_counts = zip(*collect_sorted_rows(counts_df))
    assert shards == (0, 0, *range(50)) and set(vector_counts) == {10}
    assert sum(query_counts) == 24_000 and max(query_counts) <= 24_000 / 8


def test_search_skips_invalid_vectors_supports_mixed_dimensions_and_breaks_ties_by_id(
    outcomes,
):
    rows, recall = outcomes["odd"].result()
    assert recall == 1 and rows == [
        *[(1, 1, 3, 1), (1, 2, 4, 1), (1, 3, 5, 0), (1, 4, 2, -1)],
        *[(2, 1, 5, 0), (2, 2, 1, -1), (2, 3, 3, -1), (2, 4, 4, -1)],
        *[(50, 1, 52, 1), (50, 2, 51, 0), (52, 1, 50, 1), (52, 2, 51, 0)],
    ]


def test_empty_index_returns_no_results(outcomes):
    assert outcomes["empty"].result() == []


def test_shuffle_scales_linearly_on_clustered_vectors_with_duplicates(spark, tmp_path):
    metrics = {}
    for count in (12_000, 24_000):
        vectors = make_clustered_vectors(count)
        vectors[2::3] = vectors[2]
        vectors_df = make_vectors_df(spark, vectors)
        with logged_work(spark, tmp_path / str(count)) as metrics[count]:
            results = search(
                build_index(vectors_df, shard_floats=64 * 100),
                vectors_df.where("vec_id % 50 = 0"),
            ).collect()
        non_duplicate_results = [
            row for row in results if row.query_id % 3 != 2 and row.score < 0.999
        ]
        ids_near_duplicates = {
            row.query_id for row in non_duplicate_results if row.vec_id % 3 == 2
        }
        non_duplicate_results = [
            row
            for row in non_duplicate_results
            if row.query_id not in ids_near_duplicates
        ]
        query_ids = [
            vec_id
            for vec_id in range(0, count, 50)
            if vec_id % 3 != 2 and vec_id not in ids_near_duplicates
        ]
        assert (
            brute_force_recall(
                non_duplicate_results, range(count), vectors.astype("f8"), query_ids
            )
            >= 0.9
        )
        duplicate_results = {
            (row.rank, row.vec_id) for row in results if row.query_id % 3 == 2
        }
        assert duplicate_results == set(enumerate((2, 5, 8, 11, 14), 1))
    assert metrics[24_000].shuffled <= 2.3 * metrics[12_000].shuffled
    assert metrics[24_000].shuffled_bytes <= 2.3 * metrics[12_000].shuffled_bytes


def test_job_meets_recall_target(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    results = nearest_embeddings(spark, data_dir).collect()
    assert (
        brute_force_recall(
            results, ids, vectors, [vec_id for vec_id in ids if vec_id % 50 == 0]
        )
        >= 0.9
    )
