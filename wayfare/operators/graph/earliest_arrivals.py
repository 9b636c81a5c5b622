"""Earliest arrival times in temporal graphs, using the Connection Scan Algorithm (Dibbelt et al.).

Each connection has a `period` that identifies an independent graph, `src`, `dst`, and integer
`departs` and `arrives` offsets from the start of that period. The sources of a period are
hash-partitioned into blocks, and each block scans the period's connections in departure order.
A task holds one bit per (node, source) pair of its block, plus the pending arrivals. Every arrival
is final when it is emitted, so results do not need to be stored or shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import batched, chain, groupby
from math import inf
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfare.functions.columns import derive, aliased_columns
from wayfare.operators.lookup import lookup_join
from wayfare.session import register_pickle_by_value, get_shuffle_partitions
from wayfare.storage import materialize

register_pickle_by_value(__name__)

# Approximate number of sources per scan. It does not affect the result.
BLOCK_SOURCES = 4096
_ARRIVALS_PER_BATCH = 512


def _scan_connections(
    connections: Iterable[tuple], source_to_bit: dict[Any, int]
) -> Iterator[tuple[Any, int, int]]:
    """Yield (node, time, bitmask of sources first reaching it), adding sources to `source_to_bit` as they appear."""
    reached, pending = defaultdict(int), []
    for now, departures in chain(groupby(connections, itemgetter(2)), [(inf, ())]):
        zero_duration = defaultdict(list)
        positive_duration = []
        for _, _, _, arrives, src, dst, is_source in departures:
            if is_source and src not in source_to_bit:
                source_to_bit[src] = len(source_to_bit)
                heappush(pending, (0, src, 1 << source_to_bit[src]))
            if arrives == now:
                zero_duration[src].append(dst)
                heappush(pending, (now, dst, reached[src]))
            else:
                positive_duration.append((arrives, src, dst))
        while pending and pending[0][0] <= now:
            arrival, node, source_mask = heappop(pending)
            if new_mask := source_mask & ~reached[node]:
                reached[node] |= new_mask
                yield node, arrival, new_mask
                for dst in zero_duration.get(node, ()):
                    heappush(pending, (now, dst, new_mask))
        for arrives, src, dst in positive_duration:
            if source_mask := reached[src] & ~reached[dst]:
                heappush(pending, (arrives, dst, source_mask))


def _find_set_bits(
    masks: Iterable[int], num_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask index and bit position of every set bit in `masks`, each `num_bytes` wide."""
    mask_bytes = np.frombuffer(
        b"".join(mask.to_bytes(num_bytes, "little") for mask in masks), np.uint8
    )
    nonzero_indices = np.flatnonzero(mask_bytes != 0)
    bits = np.flatnonzero(np.unpackbits(mask_bytes[nonzero_indices], bitorder="little"))
    return np.divmod(8 * nonzero_indices[bits >> 3] + (bits & 7), 8 * num_bytes)


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    period_type = first_batch["period"].type
    node_type = first_batch["src"].type
    rows = chain.from_iterable(
        zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ),
            strict=True,
        )
        for batch in chain([first_batch], batches)
    )
    for (period, _), connections in groupby(rows, itemgetter(0, 1)):
        source_to_bit, source_ids = {}, []
        for chunk in batched(
            _scan_connections(connections, source_to_bit), _ARRIVALS_PER_BATCH
        ):
            source_ids = (
                source_ids
                if len(source_ids) == len(source_to_bit)
                else pa.array(list(source_to_bit), node_type)
            )
            nodes, arrivals, source_masks = zip(*chunk, strict=True)
            row_indices, source_indices = _find_set_bits(
                source_masks, len(source_to_bit) // 8 + 1
            )
            yield pa.record_batch(
                {
                    "period": pa.repeat(
                        pa.scalar(period, period_type), len(row_indices)
                    ),
                    "source": source_ids.take(source_indices),
                    "node": pa.array(nodes, node_type).take(row_indices),
                    "arrival": np.array(arrivals, np.int64)[row_indices],
                }
            )


def earliest_arrivals(
    connections: DataFrame, sources_per_block: int = BLOCK_SOURCES
) -> DataFrame:
    """Return the earliest `arrival` at every reachable `node`, per `period` and `source` with an outgoing connection.

    The source itself is reached at time 0. Connections must not contain nulls and may have zero duration.
    A connection can be taken if its `src` is reached at or before its departure time.
    """
    timetable = materialize(
        connections.select("period", "departs", "arrives", "src", "dst")
    )
    block_counts = timetable.groupBy("period").agg(
        *aliased_columns(blocks=f"count(DISTINCT src) div {sources_per_block} + 1")
    )
    types = dict(timetable.dtypes)
    schema = f"period {types['period']}, source {types['src']}, node {types['src']}, arrival bigint"
    return (
        derive(
            lookup_join(timetable, block_counts, ["period"]),
            block="explode(sequence(0, blocks - 1))",
        )
        .selectExpr(
            "period",
            "block",
            "departs",
            "arrives",
            "src",
            "dst",
            "pmod(hash(src), blocks) = block AS starts",
        )
        .repartition(
            get_shuffle_partitions(connections.sparkSession), "period", "block"
        )
        .sortWithinPartitions("period", "block", "departs")
        .mapInArrow(_scan_blocks, schema)
    )
