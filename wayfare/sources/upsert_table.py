"""Plain Parquet tables with atomic, idempotent updates.

Every change has a version, such as a streaming batch ID. It is written to its own folder and
becomes visible only once its marker exists, so a job that fails midway leaves the table unchanged,
and a rerun detects that its version is already committed.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.columns import derive
from wayfare.operators.lookup import filter_by_keys
from wayfare.operators.totals import sum_partial_counts
from wayfare.sources.layout import Layout
from wayfare.storage import (
    column_names,
    empty_table,
    exists,
    list_names,
    materialize,
    read_marker,
    read_table,
    read_table_or_empty,
    get_folder_size,
    write_marker,
)

_EPOCH = date(1970, 1, 1)
# Compaction includes an older layer only if it is at most this many times the size of all newer layers combined.
_COMPACTION_SIZE_RATIO = 4


def filter_by_days(
    frame: DataFrame, days: Collection[date], column: str = "day"
) -> DataFrame:
    """Filter to rows whose date column is in `days`, pruning partitions if the table is partitioned by it."""
    return frame.where(
        f"{column} IN ({', '.join(f'DATE {str(day)!r}' for day in days)})"
        if days
        else "false"
    )


def collect_distinct_days(frame: DataFrame) -> list[date]:
    """Collect the sorted distinct values of `day`. The result is small, with at most one entry per date."""
    return sorted(row.day for row in frame.select("day").distinct().collect())


@dataclass(frozen=True)
class AppendLog:
    """An append-only table, partitioned by `version` and `day` (the date of `ts`) and clustered by `key`.

    Markers index the versions that contain each day, so reading specific days never lists other folders.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]

    @property
    def _layout(self) -> Layout:
        return Layout("day", self.key)

    def folder(self, version: int) -> str:
        """Return the data folder of a version."""
        return f"{self.path}/version={version}"

    def write(self, version: int, rows: DataFrame) -> DataFrame:
        """Write the rows of a version, overwriting any earlier attempt, and return the stored rows."""
        dated_df = rows.selectExpr(*column_names(self.schema), "date(ts) AS day")
        self._layout.write(
            self._layout.placed(dated_df).drop("part"), self.folder(version), "day"
        )
        for day_dir in list_names(self.spark, self.folder(version)):
            if not exists(self.spark, f"{self.path}/_versions/{day_dir}/{version}"):
                write_marker(
                    self.spark, f"{self.path}/_versions/{day_dir}", str(version)
                )
        return read_table(self.spark, self.folder(version), dated_df.schema)

    def read(self, before: int, near: DataFrame | None = None) -> DataFrame:
        """Read all versions earlier than `before`.

        If given, `near` prunes the scan by key and `day`; the result may still include other rows.
        """
        schema = f"{self.schema}, version bigint, day date"
        if near is None:
            return read_table_or_empty(self.spark, self.path, schema).where(
                f"version < {before}"
            )
        scan_filter = self._layout.places_of(near)
        folders = [
            folder
            for day in (_EPOCH + timedelta(days=part) for part in scan_filter.parts)
            for version in map(
                int, list_names(self.spark, f"{self.path}/_versions/day={day}")
            )
            if version < before
            and exists(self.spark, folder := f"{self.folder(version)}/day={day}")
        ]
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(f"place bigint, {schema}").option(
            "basePath", self.path
        )
        return reader.parquet(*folders).where(scan_filter.condition).drop("place")


class _Layer(NamedTuple):
    """One version's folder for one partition, holding a delta (`changes`) or compacted data (`copies`)."""

    kind: str
    version: int
    size: int


def _select_layers_to_compact(layers: list[_Layer]) -> list[_Layer]:
    """Return the newest layers, stopping before the first older one that exceeds the compaction size ratio."""
    start = len(layers) - 1
    while start and layers[start - 1].size <= _COMPACTION_SIZE_RATIO * sum(
        layer.size for layer in layers[start:]
    ):
        start -= 1
    return layers[start:]


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per `key`, where a commit writes only the changed rows.

    `layout` must map a key to the same location in every change; the default buckets by key.
    Reads merge a partition's newer layers into its base layer. Once a partition has more than
    `copy_every` layers of similar size, they are compacted into one without touching other partitions.
    Each commit marker lists the active layers; the rest are needed only to read older versions.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    layout: Layout | None = None
    copy_every: int = 32

    @property
    def _layout(self) -> Layout:
        return self.layout or Layout(key=self.key)

    @property
    def columns(self) -> tuple[str, ...]:
        """The names of the table's columns."""
        return column_names(self.schema)

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(
            int(name) for name in list_names(self.spark, f"{self.path}/commits")
        )

    def next_version(self) -> int:
        """Return the version after the last committed one."""
        return max(self.versions(), default=-1) + 1

    def note(self, version: int) -> dict[str, Any]:
        """Return the metadata recorded with a commit."""
        return read_marker(self.spark, f"{self.path}/commits", str(version))["note"]

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`.

        `matching` is a materialized table of distinct values of some key columns or of `part`. It prunes
        the scan and filters rows before the merge, so unmatched rows are never shuffled. If it lacks
        the layout columns, `near` must provide them.
        """
        parts, condition = self._parts(before), "true"
        if parts and matching is not None:
            scan_filter = self._layout.places_of(matching if near is None else near)
            parts, condition = {
                part: parts[part] for part in scan_filter.parts & parts.keys()
            }, scan_filter.condition
        if not parts:
            return empty_table(self.spark, self.schema)
        return (
            self._overlaid(parts, condition, matching)
            .where("NOT removed")
            .selectExpr(*self.columns)
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by a commit, with `removed` marking deletions."""
        schema = f"{self.schema}, removed boolean, part bigint"
        return read_table(
            self.spark, f"{self.path}/changes/version={version}", schema
        ).drop("part")

    def commit(
        self, version: int, changes_df: DataFrame, note: dict[str, Any] | None = None
    ) -> None:
        """Upsert one row per key, or delete it if the optional `removed` column is true.

        Versions must increase; committing an already committed version is a no-op.
        """
        committed_versions = self.versions()
        if version in committed_versions:
            return
        if committed_versions and version < committed_versions[-1]:
            raise ValueError(
                f"Version {version} comes before version {committed_versions[-1]} of {self.path}"
            )
        parts, new_layers = self._parts(version), self._write(
            "changes", version, changes_df
        )
        parts |= {
            part: [*parts.get(part, []), layer] for part, layer in new_layers.items()
        }
        to_compact = {
            part: selected
            for part in new_layers
            if len(selected := _select_layers_to_compact(parts[part])) > self.copy_every
        }
        if to_compact:
            # Retain tombstones as long as an older layer may still contain the deleted row.
            partially_compacted = [
                part for part, selected in to_compact.items() if selected != parts[part]
            ]
            merged_df = self._overlaid(to_compact).where(
                ~F.col("removed") | F.col("part").isin(partially_compacted)
            )
            compacted_layers = self._write("copies", version, merged_df)
            for part, selected in to_compact.items():
                parts[part][-len(selected) :] = (
                    [compacted_layers[part]] if part in compacted_layers else []
                )
        manifest = [(part, layers) for part, layers in parts.items() if layers]
        write_marker(
            self.spark,
            f"{self.path}/commits",
            str(version),
            {"note": note or {}, "parts": manifest},
        )

    def added(self, rows: DataFrame, count_columns: Sequence[str]) -> DataFrame:
        """Return the changes that increment the stored `count_columns` by the values in `rows`.

        Increments may be negative. A row whose counts all reach 0 is marked for deletion.
        """
        group_columns = [name for name in self.columns if name not in count_columns]
        rows = materialize(
            sum_partial_counts(rows.select(*self.columns), keys=group_columns)
        )
        totals_df = sum_partial_counts(
            self.read(matching=rows.selectExpr(*self.key)), rows, keys=group_columns
        )
        return derive(
            totals_df, removed=" AND ".join(f"{name} = 0" for name in count_columns)
        )

    def difference(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the upserts and deletes that turn `old_df` into `new_df`, omitting unchanged rows."""
        value_columns = [name for name in self.columns if name not in self.key]
        old_values_df, new_values_df = (
            df.select(*self.key, F.struct(*value_columns).alias(name))
            for name, df in (("was", old_df), ("becomes", new_df))
        )
        return (
            old_values_df.join(new_values_df, list(self.key), "full")
            .where("was IS DISTINCT FROM becomes")
            .selectExpr(*self.key, "becomes.*", "becomes IS NULL AS removed")
        )

    def _parts(self, before: int | None) -> dict[int, list[_Layer]]:
        """Return each partition's layers, oldest first, as of the last commit preceding `before`."""
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        manifest = (
            read_marker(self.spark, f"{self.path}/commits", str(versions[-1]))["parts"]
            if versions
            else []
        )
        return {part: [_Layer(*layer) for layer in layers] for part, layers in manifest}

    def _write(self, kind: str, version: int, rows: DataFrame) -> dict[int, _Layer]:
        folder = f"{self.path}/{kind}/version={version}"
        rows = rows.selectExpr(
            *self.columns,
            "removed" if "removed" in rows.columns else "false AS removed",
        )
        self._layout.write(self._layout.placed(rows), folder)
        return {
            int(name.removeprefix("part=")): _Layer(
                kind, version, get_folder_size(self.spark, f"{folder}/{name}")
            )
            for name in list_names(self.spark, folder)
        }

    def _stored(
        self,
        layers: list[tuple[int, _Layer]],
        condition: str,
        matching: DataFrame | None,
    ) -> DataFrame:
        schema = (
            f"{self.schema}, removed boolean, place bigint, version bigint, part bigint"
        )
        scans = []
        for kind in sorted({layer.kind for _, layer in layers}):
            base_path = f"{self.path}/{kind}"
            folders = (
                f"{base_path}/version={layer.version}/part={part}"
                for part, layer in layers
                if layer.kind == kind
            )
            scans.append(
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*folders)
            )
        df = reduce(DataFrame.unionByName, scans).where(condition).drop("place")
        return df if matching is None else filter_by_keys(df, matching, stored=True)

    def _overlaid(
        self,
        parts: dict[int, list[_Layer]],
        condition: str = "true",
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the given layers and return the latest row for each key, including tombstones."""
        base_df = self._stored(
            [(part, layers[0]) for part, layers in parts.items()], condition, matching
        )
        if delta_layers := [
            (part, layer) for part, layers in parts.items() for layer in layers[1:]
        ]:
            changes_df = latest_df = self._stored(delta_layers, condition, matching)
            if any(len(layers) > 2 for layers in parts.values()):
                row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY version DESC)"
                latest_df = (
                    derive(changes_df, age=row_number_expr).where("age = 1").drop("age")
                )
            base_df = base_df.join(changes_df, list(self.key), "left_anti").unionByName(
                latest_df
            )
        return base_df
