"""Pack documents into evenly filled training windows using Karmarkar-Karp multiway differencing.

Each document is split into as many full windows as possible. Its remainder and those of nearby
documents are balanced over the fewest windows that fit them all. A group of about a thousand documents
needs almost no padding, so its windows are finalized in the task that reads it. Smaller groups leave
underfilled windows, which are marked open and repacked across groups in a second pass.
Only open windows are shuffled, and task memory is bounded in both passes.
"""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.batches import (
    ID_TYPE,
    SLICE_BYTES,
    ids_to_binary,
    sizes_to_offsets,
    ranges,
    get_utf8_buffers,
)
from wayfare.llm.tokenizing import make_batch_tokenizer
from wayfare.storage import materialize

_SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>, "
    "is_open boolean"
)
_SEQUENCES_PER_TASK = 2**32
# Target number of tokens per pool of open windows in the second pass.
_POOL_TOKENS = 2**20


def difference(sizes: list[int], num_windows: int) -> list[tuple[int, tuple[int, ...]]]:
    """Partition items into at most `num_windows` windows with near-equal sums; return each window's sum and items.

    Every item starts as its own partial partition. The two with the largest spread are merged, pairing
    the lightest window of one with the heaviest of the other, until one remains. Each partition is a
    heap of its non-empty windows, so a merge only combines windows that pair with another non-empty one.
    """
    partials = [
        (-size, item, size, [(size, (item,))]) for item, size in enumerate(sizes)
    ]
    heapify(partials)
    while len(partials) > 1:
        (_, tiebreaker, max_load, merged), (_, _, other_max_load, other) = heappop(
            partials
        ), heappop(partials)
        max_load = max(max_load, other_max_load)
        if len(merged) < len(other):
            merged, other = other, merged
        overlap = range(len(merged) + len(other) - num_windows)
        ascending, descending = [heappop(merged) for _ in overlap], reversed(
            [heappop(other) for _ in overlap]
        )
        combined = [
            (load + other_load, items + other_items)
            for (load, items), (other_load, other_items) in zip(
                ascending, descending, strict=True
            )
        ]
        for window in combined + other:
            heappush(merged, window)
            max_load = max(max_load, window[0])
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heappush(partials, (min_load - max_load, tiebreaker, max_load, merged))
    return partials[0][3] if partials else []


def balance(
    sizes: list[int], capacity: int, most_windows: int
) -> list[tuple[int, ...]] | None:
    """Return each window's items, adding windows until none exceeds `capacity`, or None if `most_windows` is too few."""
    num_windows = ceil(sum(sizes) / capacity)
    while num_windows <= most_windows:
        windows = difference(sizes, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return [items for _, items in windows]
        num_windows += ceil(overflow / capacity)
    return None


def plan_windows(
    doc_tokens: list[int], capacity: int, max_padding: float
) -> list[list[tuple[int, int, int]]]:
    """Return each window's pieces as (document, start, length), given the token count of each document.

    Remainders are not split if padding stays within `max_padding` of the total capacity, or one window.
    Otherwise the maximum piece length is halved until they fit.
    """
    full_windows = [
        [(doc, start, capacity)]
        for doc, num_tokens in enumerate(doc_tokens)
        for start in range(0, num_tokens - capacity + 1, capacity)
    ]
    most_windows = ceil(sum(doc_tokens) / (capacity * (1 - max_padding))) - len(
        full_windows
    )
    max_piece_length = capacity
    while True:
        pieces = [
            (doc, start, min(max_piece_length, num_tokens - start))
            for doc, num_tokens in enumerate(doc_tokens)
            for start in range(
                num_tokens - num_tokens % capacity, num_tokens, max_piece_length
            )
        ]
        windows = balance([length for _, _, length in pieces], capacity, most_windows)
        if windows is not None:
            return full_windows + [
                [pieces[item] for item in sorted(items)] for items in windows
            ]
        max_piece_length //= 2


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    max_padding: float = 0.01,
    group_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence: `sequence_id`, `n_tokens`, `ids` and source `pieces`.

    `ids` holds little-endian uint32 token ids, padded to `capacity` with `end_id` unless the token
    count is a power of two. Every token of a row's `text`, however long, including its trailing
    `end_id`, appears in exactly one piece. Unused space is at most `max_padding` of the total capacity,
    plus one window per million tokens, regardless of input partitioning. Which documents share a
    sequence does depend on partitioning, and equal-length remainders are taken in input order.
    Sequence ids are unique but not consecutive.

    Null text is treated as empty. `doc_id` is only a label and may be null or duplicated. Other
    columns are ignored, and empty input returns no sequences.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "The capacity must be positive and the padding a share below 1"
        )
    tokenize = make_batch_tokenizer(
        docs.sparkSession, tokenizer_path, end_id, group_bytes
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for tokenized in tokenize(batches):
            lengths = np.diff(tokenized.offsets)
            doc_columns = {
                "doc_id": tokenized.doc_ids,
                "start": np.zeros_like(lengths),
                "length": lengths,
                "doc_tokens": lengths,
            }
            sequences = _pack_sequences(
                pa.record_batch(doc_columns),
                tokenized.ids,
                next_id,
                capacity,
                max_padding,
            )
            next_id += len(sequences)
            yield sequences

    def pack_pool(windows: pa.Table) -> pa.Table:
        windows = windows.sort_by("sequence_id")
        remainders = pa.RecordBatch.from_struct_array(
            windows["pieces"].combine_chunks().flatten()
        )
        token_ids = get_utf8_buffers(windows["ids"].combine_chunks())[0].view(ID_TYPE)
        first_id = (
            max_partition_id + 1 + windows["pool"][0].as_py()
        ) * _SEQUENCES_PER_TASK
        return pa.table(
            _pack_sequences(remainders, token_ids, first_id, capacity, max_padding)
        )

    sequences = materialize(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            pack_partition, _SEQUENCES_SCHEMA
        )
    )
    open_tokens, max_partition_id = sequences.selectExpr(
        "sum(IF(is_open, n_tokens, 0))", f"max(sequence_id) div {_SEQUENCES_PER_TASK}"
    ).first()
    if open_tokens:
        pool_id = F.pmod(
            F.xxhash64("sequence_id"), F.lit(ceil(open_tokens / _POOL_TOKENS))
        )
        pools = sequences.where("is_open").withColumn("pool", pool_id).groupBy("pool")
        sequences = sequences.where("NOT is_open").union(
            pools.applyInArrow(pack_pool, _SEQUENCES_SCHEMA)
        )
    padded_expr = f"rpad(ids, {capacity * ID_TYPE.itemsize}, X'{np.array(end_id, ID_TYPE).tobytes().hex()}')"
    return sequences.withColumn(
        "ids", F.expr(f"IF(bit_count(n_tokens) = 1, ids, {padded_expr})")
    ).drop("is_open")


def _pack_sequences(
    items: pa.RecordBatch,
    token_ids: np.ndarray,
    first_id: int,
    capacity: int,
    max_padding: float,
) -> pa.RecordBatch:
    """Pack documents or document pieces into sequences, given their concatenated `token_ids`."""
    sizes = items["length"].to_numpy()
    windows = plan_windows(sizes.tolist(), capacity, max_padding)
    item_indices, starts, lengths = np.array(
        [piece for window in windows for piece in window]
    ).T
    piece_offsets = sizes_to_offsets([len(window) for window in windows])
    token_offsets = sizes_to_offsets(lengths)
    window_bounds = token_offsets[piece_offsets]
    pieces = pa.record_batch(
        {
            "doc_id": items["doc_id"].take(item_indices),
            "start": items["start"].to_numpy()[item_indices] + starts,
            "length": lengths,
            "doc_tokens": items["doc_tokens"].take(item_indices),
            "offset": token_offsets[:-1]
            - np.repeat(window_bounds[:-1], np.diff(piece_offsets)),
        }
    )
    min_fill = capacity * (1 - max_padding)
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(windows)),
            "n_tokens": np.diff(window_bounds),
            "ids": ids_to_binary(
                token_ids[
                    ranges(sizes_to_offsets(sizes)[item_indices] + starts, lengths)
                ],
                window_bounds,
            ),
            "pieces": pa.ListArray.from_arrays(piece_offsets, pieces.to_struct_array()),
            "is_open": (np.diff(window_bounds) < min_fill)
            & (len(token_ids) < min_fill * len(windows)),
        }
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and the `ids` at its `offset`."""
    id_bytes = ID_TYPE.itemsize
    pieces_expr = f"transform(pieces, p -> struct(p, substring(ids, p.offset * {id_bytes} + 1, p.length * {id_bytes}) AS ids))"
    return sequences.selectExpr("sequence_id", f"inline_outer({pieces_expr})").select(
        "p.*", "sequence_id", "ids"
    )
