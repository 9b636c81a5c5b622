"""Rerank the candidates in one index shard using their original float embeddings."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from wayfare.llm.hamming import CODE_BITS, BinaryCoder, MultiIndex, normalize_rows

SEARCH_RESULT_SCHEMA = (
    "query_no bigint, query_id bigint, vec_id bigint, score double, radius int"
)

# Batch size limits: query-row pairs per search step, and floats gathered per scoring batch.
_PAIRS_AT_ONCE, _FLOATS_AT_ONCE = 2**20, 2**16


class Shard:
    """In-memory index of equal-dimension vectors (`vec_id`, `embedding`, `code`) that serves a stream of queries."""

    def __init__(
        self, rows: pa.Table, coder: BinaryCoder, neighbours: int, confidence: float
    ):
        self._coder = coder
        self._neighbours = neighbours
        self._confidence = confidence
        self._ids, self._id_places = np.unique(rows["vec_id"], return_inverse=True)
        self._tables = MultiIndex(rows["code"].to_numpy().view(np.uint64))
        self._units = normalize_rows(rows["embedding"])
        # A float32 prefilter, with a tolerance for rounding error, prunes most candidates faster.
        self._coarse = self._units.astype(np.float32)
        self._rounding = (self._units.shape[1] + 4) * float(np.finfo(np.float32).eps)

    def answer(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Return each query's nearest rows in this shard that may reach its `floor`, with each score's search `radius`."""
        batch_size = _PAIRS_AT_ONCE // len(self._units) + 1
        return (
            self._nearest(queries[start : start + batch_size])
            for start in range(0, len(queries), batch_size)
        )

    def _nearest(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Expand each query's Hamming radius until a row as close as its k-th neighbour is unlikely to be missed."""
        unit_vectors = normalize_rows(queries["embedding"])
        codes = queries["code"].to_numpy().view(np.uint64)
        query_ids = queries["vec_id"].to_numpy()
        min_scores = queries["floor"].fill_null(-np.inf).to_numpy().copy()
        vectors_f32 = unit_vectors.astype(np.float32)
        radii = self._coder.radii(unit_vectors, min_scores, self._confidence)
        top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for step in range(CODE_BITS + 1):
            if not len(active := np.flatnonzero(radii >= step)):
                break
            query_idx, row_idx = self._tables.newly_met(
                codes[active], radii[active], step
            )
            query_idx = active[query_idx]
            is_candidate = (
                _score_pairs(np.vecdot, vectors_f32, query_idx, self._coarse, row_idx)
                >= (min_scores - self._rounding)[query_idx]
            )
            is_candidate[is_candidate] = (
                self._ids[self._id_places[row_idx[is_candidate]]]
                != query_ids[query_idx[is_candidate]]
            )
            query_idx = query_idx[is_candidate]
            row_idx = row_idx[is_candidate]
            # Unlike `np.vecdot` above, this sum rounds identically for equal vectors, so their scores tie.
            scores = _score_pairs(
                lambda a, b: (a * b).sum(axis=1),
                unit_vectors,
                query_idx,
                self._units,
                row_idx,
            )
            top_k, is_kth = self._best(
                *map(np.append, top_k, (query_idx, self._id_places[row_idx], scores))
            )
            np.maximum.at(min_scores, top_k[0][is_kth], top_k[2][is_kth])
            radii = self._coder.radii(unit_vectors, min_scores, self._confidence)
        query_idx, id_idx, scores = top_k
        return pa.record_batch(
            {
                "query_no": queries["query_no"].take(query_idx),
                "query_id": query_ids[query_idx],
                "vec_id": self._ids[id_idx],
                "score": scores,
                "radius": self._coder.radii(
                    unit_vectors[query_idx], scores, self._confidence
                ).astype(np.int32),
            }
        )

    def _best(
        self, query_idx: np.ndarray, id_idx: np.ndarray, scores: np.ndarray
    ) -> tuple[tuple, np.ndarray]:
        """Return the top-k results per query, deduplicated by id, and a mask marking each query's k-th result."""
        order = np.lexsort((id_idx, -scores, query_idx))
        order = order[
            np.sort(
                np.unique(
                    (query_idx * len(self._ids) + id_idx)[order], return_index=True
                )[1]
            )
        ]
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        order = order[ranks <= self._neighbours]
        ranks = ranks[ranks <= self._neighbours]
        return (
            query_idx[order],
            id_idx[order],
            scores[order],
        ), ranks == self._neighbours


def _score_pairs(
    score: Callable,
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Score each (query, row) pair, in batches to limit memory use."""
    scores = np.empty(len(rows), vectors.dtype)
    batch_size = _FLOATS_AT_ONCE // vectors.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch_slice = slice(start, start + batch_size)
        scores[batch_slice] = score(
            queries.take(query_idx[batch_slice], axis=0),
            vectors.take(rows[batch_slice], axis=0),
        )
    return scores
