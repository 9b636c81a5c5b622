"""Skew-tolerant window functions over each key's ordered rows.

Shared passes and unregistered terminals put a large part of a feed under one id, which a plain
window would sort in a single task. `prepare_ordered_scan` detects these hot keys in a small sample and
splits them into slices of consecutive rows; other keys are not split. Each window function is then
evaluated per slice and merged with a carry value from the key's other slices:

    track = prepare_ordered_scan(pings, ["taxi_id"]).scan(point_no=row_number(), last_ts=previous("ts"))
    track.rows

Sampling only determines slice boundaries, so results are exact. Boundaries use the full sort key,
including the tiebreaker, so a key can be split even if all its rows share a timestamp. All rows are
shuffled and sorted once. With a hot key the input is read three times: to sample it, to compute
carry values from the hot rows, and to produce the result.

The sample also determines the partition count. Spark would size partitions by compressed bytes,
which greatly underestimate the memory used by a task's sorts, windows and aggregates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.columns import aliased_exprs, derive, aliased_columns
from wayfare.operators.sizing import (
    HOT_KEY_MIN_SLICES,
    broadcast_if_few_rows,
    may_have_hot_key,
    get_min_slice_rows,
    task_count,
    tasks_for_rows,
)
from wayfare.session import get_shuffle_partitions
from wayfare.storage import materialize

TIME_ORDER = ("ts", "seq")

_SLICES_PER_PARTITION = 8
_MAX_SLICES = 200_000
_SAMPLES_PER_SLICE = 16

# Hot rows are filtered on a dedicated flag. A predicate on the slice number would be pushed down
# through every step of the binary search that computes it, tripling in size each time.
_HOT, _SLICE = "_hot", "_slice"
_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Scan:
    """SQL templates for a window function that can be evaluated per slice.

    `function` is applied over `frame` to the value in each slice, and over `carry_frame` to the
    per-slice `summary` aggregates. `merge` combines the local result with the carry value.
    """

    value: str
    function: str
    frame: str
    summary: str
    carry_frame: str
    merge: str


_LAST = "max_by({value}, {position})"
_FIRST = "min_by({value}, {position})"
_LAST_NON_NULL = "max_by({value}, {position}) FILTER (WHERE ({value}) IS NOT NULL)"


def previous(value: str) -> Scan:
    """Return the previous row's value (`lag`), or null for a key's first row."""
    return Scan(
        value, "lag({})", "", _LAST, "", "IF({position} = _head, {carry}, {local})"
    )


def following(value: str) -> Scan:
    """Return the next row's value (`lead`), or null for a key's last row."""
    return Scan(
        value, "lead({})", "", _FIRST, "", "IF({position} = _tail, {carry}, {local})"
    )


def first(value: str) -> Scan:
    """Return the value in the key's first row. The value must be non-null."""
    return Scan(
        value,
        "first({})",
        _RUNNING_FRAME,
        _FIRST,
        _PRECEDING_FRAME,
        "coalesce({carry}, {local})",
    )


def latest(value: str) -> Scan:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return Scan(
        value,
        "last({}, true)",
        _RUNNING_FRAME,
        _LAST_NON_NULL,
        _PRECEDING_FRAME,
        "coalesce({local}, {carry})",
    )


def last_non_null_before(value: str) -> Scan:
    """Return the last non-null value before the current row."""
    return replace(latest(value), frame=_PRECEDING_FRAME)


def max_before(value: str) -> Scan:
    """Return the maximum value before the current row."""
    return Scan(
        value,
        "max({})",
        _PRECEDING_FRAME,
        "max({value})",
        _PRECEDING_FRAME,
        "greatest({local}, {carry})",
    )


def running_sum(value: str) -> Scan:
    """Return the cumulative sum, including the current row. The value must be non-null."""
    return Scan(
        value,
        "sum({})",
        _RUNNING_FRAME,
        "sum({value})",
        _PRECEDING_FRAME,
        "{local} + coalesce({carry}, 0)",
    )


def row_number() -> Scan:
    """Return the 1-based row number within the key, as a bigint."""
    return running_sum("1")


def key_total(value: str) -> Scan:
    """Return the sum of a value over all rows of the key."""
    return Scan(
        value,
        "sum({})",
        _UNBOUNDED_FRAME,
        "sum({value})",
        _UNBOUNDED_FRAME,
        "coalesce({carry}, {local})",
    )


def _sort_key_sql(order: Sequence[str]) -> str:
    return f"struct({', '.join(order)})"


@dataclass(frozen=True)
class Ordered:
    """A DataFrame with partition keys and a sort order within each key. Create with `prepare_ordered_scan`."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot_slices: int = 0
    left_out: DataFrame | None = None
    by_range: bool = False
    tasks: int | None = None

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.frame.drop(_HOT, _SLICE) if self.hot_slices else self.frame

    @property
    def rows_by_slice(self) -> DataFrame:
        """The rows with `slice_no`, which increases in sort order within a hot key and is null for other keys."""
        slice_no = f"IF({_HOT}, {_SLICE}, NULL)" if self.hot_slices else "int(NULL)"
        return derive(self.frame, slice_no=slice_no).drop(_HOT, _SLICE)

    def derive(self, **expressions: str) -> "Ordered":
        """Add columns from row-level expressions; later expressions may reference earlier ones."""
        return replace(
            self, frame=self.frame.selectExpr("*", *aliased_exprs(**expressions))
        )

    def where(self, condition: str) -> "Ordered":
        """Filter rows by `condition`; subsequent scans see only the matching rows."""
        return replace(self, frame=self.frame.where(condition))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Ordered":
        """Apply a row-level transformation, which must preserve the key, sort and any unrecognized columns."""
        return replace(self, frame=func(self.frame))

    def for_storage(self) -> "Ordered":
        """Make the next scan keep each key contiguous and sorted across output files, in filename order.

        Slices are then range-partitioned, which costs a sampling pass but avoids a second shuffle.
        """
        return replace(self, by_range=self.hot_slices > 0)

    def scan(self, **scans: Scan) -> "Ordered":
        """Add one column per window function, each evaluated across all slices of the key."""
        partition_columns = [*self.keys, _SLICE, _HOT] if self.hot_slices else self.keys
        window = f"PARTITION BY {', '.join(partition_columns)} ORDER BY {', '.join(self.order)}"
        per_slice = replace(
            self, frame=self._dealt(partition_columns), by_range=False, tasks=None
        ).derive(
            **{
                name: f"{scan.function.format(scan.value)} OVER ({window} {scan.frame})"
                for name, scan in scans.items()
            }
        )
        if not self.hot_slices:
            return per_slice
        merge_exprs = {
            name: scan.merge.format(
                local=name, carry=f"_carry_{name}", position=_sort_key_sql(self.order)
            )
            for name, scan in scans.items()
        }
        carries = broadcast_if_few_rows(self._carries(scans), self.hot_slices)
        merged = derive(
            per_slice.frame.join(carries, [*self.keys, _SLICE], "left"), **merge_exprs
        )
        return replace(per_slice, frame=merged.selectExpr(*per_slice.frame.columns))

    def _dealt(self, partition_columns: Sequence[str]) -> DataFrame:
        """Repartition the rows for the first scan; Spark chooses the partition count if `tasks` is unset."""
        if self.by_range:
            return self.frame.repartitionByRange(
                *([self.tasks] if self.tasks else []), *partition_columns
            )
        return (
            self.frame.repartition(self.tasks, *partition_columns)
            if self.tasks
            else self.frame
        )

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Return one row per hot-key slice, with its first and last sort keys and the carry values from other slices."""
        sort_key = _sort_key_sql(self.order)
        summaries = (
            self.frame.where(_HOT)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *aliased_columns(_head=f"min({sort_key})", _tail=f"max({sort_key})"),
                *aliased_columns(
                    **{
                        name: scan.summary.format(value=scan.value, position=sort_key)
                        for name, scan in scans.items()
                    }
                ),
            )
        )
        window = f"PARTITION BY {', '.join(self.keys)} ORDER BY {_SLICE}"
        carry_exprs = {
            f"_carry_{name}": f"{scan.function.format(name)} OVER ({window} {scan.carry_frame})"
            for name, scan in scans.items()
        }
        return materialize(
            summaries.selectExpr(
                *self.keys, _SLICE, "_head", "_tail", *aliased_exprs(**carry_exprs)
            )
        )


def prepare_ordered_scan(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = TIME_ORDER,
    *,
    costly: bool = False,
    many_scans: bool = False,
    leave_out: str | None = None,
) -> Ordered:
    """Prepare a DataFrame for per-key window functions, splitting hot keys into slices.

    Null keys are never split, and `previous` and `following` require a sort order without ties.
    Hot-key detection reads the input, unless its files are too small to contain a hot key. Set `costly`
    if computing the input requires a shuffle; it is then materialized first to avoid recomputation.
    Set `many_scans` if multiple scans will follow. Hot rows are then materialized separately; otherwise
    every scan rereads the full input to find them. Rows matching the `leave_out` predicate, which must never
    be null, are excluded from scans and exposed as `left_out`, in the same pass that materializes the hot rows.
    """
    keys = tuple(keys)
    order = tuple(order)
    is_large = may_have_hot_key(frame)
    if costly and is_large:
        frame = materialize(frame)

    def get_included_rows(df: DataFrame) -> DataFrame:
        return df.where(f"NOT ({leave_out})") if leave_out else df

    def get_excluded_rows(df: DataFrame) -> DataFrame | None:
        return df.where(leave_out).select(*frame.columns) if leave_out else None

    unsliced = Ordered(
        get_included_rows(frame), keys, order, left_out=get_excluded_rows(frame)
    )
    boundaries, estimated_rows = (
        _find_cuts(unsliced.frame, keys, order) if is_large else (None, 0)
    )
    if (
        num_tasks := tasks_for_rows(estimated_rows)
    ) > frame.sparkSession.sparkContext.defaultParallelism:
        unsliced = replace(unsliced, tasks=num_tasks)
    if boundaries is None:
        return unsliced
    num_slices, max_boundaries = boundaries.selectExpr(
        "sum(size(_cuts) + 1)", "max(size(_cuts))"
    ).first()
    if not num_slices:
        return unsliced
    with_boundaries = frame.join(
        broadcast_if_few_rows(boundaries, num_slices), list(keys), "left"
    )
    sliced_columns = [*frame.columns, _SLICE, f"_cuts IS NOT NULL AS {_HOT}"]
    if not many_scans:
        sliced = _assign_slices(
            get_included_rows(with_boundaries), order, max_boundaries
        )
        return replace(
            unsliced, frame=sliced.selectExpr(*sliced_columns), hot_slices=num_slices
        )
    hot_or_excluded = with_boundaries.where(
        f"_cuts IS NOT NULL OR ({leave_out or 'false'})"
    )
    hot_or_excluded = materialize(
        _assign_slices(hot_or_excluded, order, max_boundaries).drop("_cuts")
    )
    hot_rows = get_included_rows(hot_or_excluded).selectExpr("*", f"true AS {_HOT}")
    unsliced_columns = [*frame.columns, f"0 AS {_SLICE}", f"false AS {_HOT}"]
    non_hot_rows = (
        get_included_rows(with_boundaries)
        .where("_cuts IS NULL")
        .selectExpr(*unsliced_columns)
    )
    return Ordered(
        non_hot_rows.unionByName(hot_rows),
        keys,
        order,
        num_slices,
        get_excluded_rows(hot_or_excluded),
        tasks=unsliced.tasks,
    )


def _find_cuts(
    frame: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]
) -> tuple[DataFrame | None, int]:
    """Return each hot key's sorted slice boundaries `_cuts` (None without hot keys) and the estimated row count.

    The sample is downsampled to a few rows per slice before ranking, so the ranking window and the
    result are bounded by the slice count rather than the row count.
    """
    min_slice_rows = get_min_slice_rows(frame.sparkSession)
    stride = max(min_slice_rows // _SAMPLES_PER_SLICE, 1)
    row_hash = f"xxhash64({', '.join(keys + order)})"
    sample = (
        frame.select(*keys, *order).where(f"pmod({row_hash}, {stride}) = 0").persist()
    )
    try:
        sample_size, max_key_samples = (
            sample.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        target_slices = min(
            _SLICES_PER_PARTITION * get_shuffle_partitions(frame.sparkSession),
            _MAX_SLICES,
        )
        samples_per_slice = min(min_slice_rows, _SAMPLES_PER_SLICE)
        downsample_factor = ceil(
            (sample_size or 1) / (samples_per_slice * target_slices)
        )
        estimated_rows = (sample_size or 0) * stride
        if (
            max_key_samples or 0
        ) < HOT_KEY_MIN_SLICES * samples_per_slice * downsample_factor:
            return None, estimated_rows
        key_window = Window.partitionBy(*keys)
        boundaries = materialize(
            sample.where(f"pmod({row_hash}, {stride * downsample_factor}) = 0")
            .withColumns(
                {
                    "_rank": F.row_number().over(key_window.orderBy(*order)),
                    "_size": F.count("*").over(key_window),
                }
            )
            .where(
                f"_size >= {HOT_KEY_MIN_SLICES * samples_per_slice} AND _rank % {samples_per_slice} = 0"
            )
            .groupBy(*keys)
            .agg(
                *aliased_columns(
                    _cuts=f"sort_array(collect_list({_sort_key_sql(order)}))"
                )
            )
        )
        return boundaries, estimated_rows
    finally:
        sample.unpersist()


def _assign_slices(
    with_boundaries: DataFrame, order: tuple[str, ...], max_boundaries: int
) -> DataFrame:
    """Assign slices by counting the boundaries at or before each row via binary search; unsplit keys get slice 0."""
    sliced = with_boundaries.withColumn(_SLICE, F.lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        boundary_reached = (
            f"get(_cuts, {_SLICE} + {2**power - 1}) <= {_sort_key_sql(order)}"
        )
        sliced = sliced.withColumn(
            _SLICE, F.expr(f"{_SLICE} + IF({boundary_reached}, {2**power}, 0)")
        )
    return sliced


def cluster_by_key(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by `columns`, key first, so output files are globally sorted in filename order.

    Partitioning uses all the columns, so a hot key is spread across consecutive files.
    """
    return frame.repartitionByRange(task_count(frame), *columns).sortWithinPartitions(
        *columns
    )
