"""Shared task utilities: size-bounded text slices, raw buffer access and per-worker model caching."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Tokenization, packing and compression benefit from large slices; elsewhere they only increase memory use.
SLICE_BYTES, _SMALL_SLICE_BYTES = 4 * 2**20, 2**20
# Token ids are stored and passed downstream as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_ROWS_PER_BATCH = 1024


def cache_per_worker[Model](
    spark: SparkSession, factory: Callable[..., Model], *args: Any
) -> Callable[[], Model]:
    """Return a getter for use in tasks that evaluates `factory(*args)` once per Python worker.

    The arguments are broadcast. The model is cached in the worker's copy of the broadcast value, so
    it is reused across a job's tasks and released when the worker moves on to another job.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_model() -> Model:
        state = broadcast_state.value
        if "model" not in state:
            state["model"] = factory(*state["arguments"])
        return state["model"]

    return get_model


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in order, through `func`; columns missing from an output row are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for output_rows in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever the integer key columns change, yielding (key values, slice) pairs."""
    for batch in filter(len, batches):
        key_values = np.stack([batch[name].to_numpy() for name in keys], axis=1)
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tuple(key_values[start].tolist()), batch[start:end]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is below `limit`."""
    bins = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(bins, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_by_text_bytes(
    texts: pa.Array, limit: int = _SMALL_SLICE_BYTES
) -> Iterator[slice]:
    """Split rows into slices of about `limit` bytes of text, to bound the size of derived arrays."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets; nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each range of ids into one binary value of `ID_TYPE` integers."""
    buffers = [
        None,
        pa.py_buffer(offsets * ID_TYPE.itemsize),
        pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
