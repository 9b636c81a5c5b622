"""A persisted station load table, updated incrementally from partial counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.columns import derive
from wayfare.operators.metro.counts import LOAD_COUNTS, LOAD_KEY, LOAD_SCHEMA
from wayfare.sources.keyed_text import LOAD, parse_load_text, read_text
from wayfare.sources.layout import Layout
from wayfare.sources.sinks import quarantine
from wayfare.sources.upsert_table import UpsertTable
from wayfare.storage import list_names, overwrite_writer


def write_partial_loads(
    load_df: DataFrame, path: str, partition_column: str
) -> dict[str, str]:
    """Write one text table per partition value in a single job, and return their paths keyed by value."""
    lines = load_df.selectExpr(partition_column, LOAD.line()).hint(
        "rebalance", partition_column
    )
    overwrite_writer(lines, partition_column).text(path)
    return {
        folder.partition("=")[2]: f"{path}/{folder}"
        for folder in list_names(load_df.sparkSession, path)
    }


class LoadStore:
    """Maintains the sum of named partial load tables; `partials` counts the tables contributing to each row."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        schema = f"{LOAD_SCHEMA}, partials int"
        self.table = UpsertTable(
            spark, f"{folder}/merged_load", schema, LOAD_KEY, Layout("bucket_ts")
        )

    def merged_names(self) -> set[str]:
        """Return the names of the partial tables that have already been merged."""
        return {
            name
            for version in self.table.versions()
            for name in self.table.note(version)["partials"]
        }

    def merge(self, partial_paths: Mapping[str, str]) -> None:
        """Merge the text tables in a name-to-path mapping, skipping those already merged.

        Their names are committed together with their counts, so retries are idempotent.
        """
        pending_names = sorted(partial_paths.keys() - self.merged_names())
        if not pending_names:
            return
        version = self.table.next_version()
        counts, rejects = parse_load_text(
            read_text(self._spark, *(partial_paths[name] for name in pending_names))
        )
        changes = self.table.added(
            derive(counts, partials="1"), [*LOAD_COUNTS, "partials"]
        )
        quarantine(rejects, self._folder, f"partial_loads/version={version}")
        self.table.commit(
            version,
            derive(changes, partials="int(partials)"),
            {"partials": pending_names},
        )
