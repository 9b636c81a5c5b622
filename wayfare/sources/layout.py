"""Physical table layout for data skipping on key lookups and short time ranges.

Every row has a position (`place`) derived from its timestamp or key hash. The high bits identify its
partition (`part`): a day or a hash bucket. Files are sorted by position and use small pages, so a
position filter lets the Parquet reader skip non-matching files, row groups and pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from wayfare.functions.columns import derive, aliased_columns
from wayfare.storage import overwrite_writer

_PART_BITS = 20
_POSITIONS_PER_SECOND = 2**_PART_BITS // 86_400
# Reading one row loads its whole page. Tables without a time column serve point lookups in every batch.
_PAGE_ROWS, _KEYED_PAGE_ROWS = 256, 64
# The driver collects one range per 2**_SLOT_BITS positions, so the partition count bounds the result size.
_SLOT_BITS = 12
# Maximum ranges per filter. Beyond this the closest ranges are merged, which only reads extra rows.
_MAX_RANGES = 128


def any_of(conditions: list[str]) -> str:
    """Combine conditions into a balanced OR tree, so any number of them can be pushed down to the file scan."""
    while len(conditions) > 1:
        conditions = [
            f"({' OR '.join(conditions[i : i + 2])})"
            for i in range(0, len(conditions), 2)
        ]
    return conditions[0] if conditions else "false"


@dataclass(frozen=True)
class PositionRanges:
    """Sorted, inclusive `ranges` covering the positions to read."""

    ranges: list[tuple[int, int]]

    @property
    def parts(self) -> set[int]:
        """The partitions that contain these ranges."""
        return {low >> _PART_BITS for low, _ in self.ranges}

    @property
    def condition(self) -> str:
        """A predicate covering at least these ranges, or `true` if it would skip less than half of their partitions' span."""
        indices_by_gap = sorted(
            range(1, len(self.ranges)),
            key=lambda i: self.ranges[i - 1][1] - self.ranges[i][0],
        )
        boundaries = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(self.ranges)})
        merged_ranges = [
            (self.ranges[start][0], self.ranges[end - 1][1])
            for start, end in pairwise(boundaries)
        ]
        if (
            2 * sum(high - low for low, high in merged_ranges)
            > len(self.parts) << _PART_BITS
        ):
            return "true"
        return any_of(
            [f"(place >= {low} AND place <= {high})" for low, high in merged_ranges]
        )


@dataclass(frozen=True)
class Layout:
    """The partitioning and sort order of a table.

    With a `time` column, rows are partitioned by days since the Unix epoch and sorted by the hash of
    `key`, or by time if there is no key. Otherwise they are hash-partitioned by `key` into `buckets`.
    """

    time: str | None = None
    key: Sequence[str] = ()
    buckets: int = 8

    @property
    def _place(self) -> str:
        key_hash = f"xxhash64({', '.join(self.key)})"
        if not self.time:
            return f"pmod({key_hash}, {self.buckets << _PART_BITS})"
        second_of_day = (
            f"hour({self.time}) * 3600 + minute({self.time}) * 60 + second({self.time})"
        )
        offset = (
            f"pmod({key_hash}, {2**_PART_BITS})"
            if self.key
            else f"({second_of_day}) * {_POSITIONS_PER_SECOND}"
        )
        return f"nvl(unix_date(date({self.time})) * {2**_PART_BITS}L + {offset}, 0)"

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the position (`place`) and partition (`part`) columns."""
        return derive(
            derive(df, place=self._place), part=f"shiftright(place, {_PART_BITS})"
        )

    def places_of(self, df: DataFrame) -> PositionRanges:
        """Return the position ranges covering the timestamps and keys in `df`."""
        by_slot = self.placed(df).groupBy(
            *aliased_columns(slot=f"shiftright(place, {_SLOT_BITS})")
        )
        return PositionRanges(
            sorted(
                row[1:]
                for row in by_slot.agg(
                    *aliased_columns(low="min(place)", high="max(place)")
                ).collect()
            )
        )

    def write(
        self, positioned_df: DataFrame, path: str, partition_by: str = "part"
    ) -> None:
        """Overwrite `path` with rows sorted by position and partitioned by `part` or a column derived from it."""
        sorted_df = positioned_df.hint("rebalance", partition_by).sortWithinPartitions(
            partition_by, "place"
        )
        page_rows = _PAGE_ROWS if self.time else _KEYED_PAGE_ROWS
        overwrite_writer(sorted_df, partition_by).option(
            "parquet.page.row.count.limit", page_rows
        ).parquet(path)
