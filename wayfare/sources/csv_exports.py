"""CSV exports partitioned by station, bus line or grid cell.

Files are UTF-8 without a header. Columns match the key-tab-value layouts in the same order, so
consumers of either format can read them; any additional columns come last.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.clock import parse_ts
from wayfare.operators.metro.counts import LOAD_COUNTS, LOAD_SCHEMA, THROUGHPUT_SCHEMA
from wayfare.operators.ordered import cluster_by_key
from wayfare.operators.sizing import task_count
from wayfare.operators.taxi.segments import CELL_STATS_SCHEMA, DIRECTION_COUNTS
from wayfare.storage import column_names, overwrite_writer

# Round-trip values exactly, including surrounding whitespace, quotes and carriage returns.
_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


@dataclass(frozen=True)
class CsvExport:
    """A CSV export partitioned into `<folder>=<name>` directories and sorted by `order`.

    `fields` is the file schema and `schema` is the schema returned by `read`. `computed` maps
    columns that appear in only one of them to SQL expressions.
    """

    folder: str
    name: str
    order: str
    fields: str
    schema: str
    computed: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str) -> None:
        """Overwrite `path` with the export. Each partition is sorted when its files are read in name order."""
        keyed_df = df.selectExpr("*", f"{self.name} AS {self.folder}")
        if self.order == "bucket_ts":
            # A location has one row per five minutes regardless of traffic, so one task can write its file.
            repartitioned_df = keyed_df.repartition(task_count(df), self.folder)
            sorted_df = repartitioned_df.sortWithinPartitions(self.folder, self.order)
        else:
            sorted_df = cluster_by_key(keyed_df, [self.folder, self.order])
        output_df = sorted_df.selectExpr(*self._select(self.fields, df), self.folder)
        overwrite_writer(output_df, self.folder).options(**_OPTIONS).csv(path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read an export. Keys come from the rows rather than partition paths, so IDs keep their leading zeros."""
        # No line can contain this null marker, so an unquoted empty field is null and a quoted one is an empty string.
        csv_df = (
            spark.read.schema(self.fields)
            .options(**_OPTIONS)
            .csv(path, nullValue="\n", recursiveFileLookup=True)
        )
        return csv_df.selectExpr(*self._select(self.schema, csv_df))

    def _select(self, schema: str, df: DataFrame) -> list[str]:
        existing_columns = df.columns
        return [
            name if name in existing_columns else f"{self.computed[name]} AS {name}"
            for name in column_names(schema)
        ]


def _count_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


THROUGHPUT_BY_STATION = CsvExport(
    "station", "station_id", "bucket_ts", THROUGHPUT_SCHEMA, THROUGHPUT_SCHEMA
)
LOAD_BY_STATION = CsvExport(
    folder="station",
    name="station_id",
    order="bucket_ts",
    fields=f"station_id string, station_key string, day string, clock string, {_count_columns_ddl(LOAD_COUNTS)}",
    schema=LOAD_SCHEMA,
    computed={
        "day": "string(date(bucket_ts))",
        "clock": "right(string(bucket_ts), 8)",
        "bucket_ts": parse_ts("day || ' ' || clock"),
    },
)
LINKS_BY_LINE = CsvExport(
    folder="line",
    name="line_id",
    order="line_pos",
    fields=(
        "line_id string, direction int, from_no int, link_label string, "
        "depart_ts timestamp_ntz, link_seconds bigint, line_pos bigint"
    ),
    schema=(
        "line_id string, line_pos bigint, direction int, from_no int, "
        "link_label string, depart_ts timestamp_ntz, link_seconds bigint"
    ),
    computed={"link_label": "from_stop || '-' || to_stop"},
)
STATS_BY_CELL = CsvExport(
    folder="cell",
    name="concat(CAST(cell_lon AS DECIMAL(6, 3)), '_', CAST(cell_lat AS DECIMAL(6, 3)))",
    order="bucket_ts",
    fields=(
        "cell_lon double, cell_lat double, bucket_ts timestamp_ntz, taxis bigint, free_segments bigint, "
        f"pickups bigint, dropoffs bigint, speed double, {_count_columns_ddl(DIRECTION_COUNTS)}, cell_x int, cell_y int"
    ),
    schema=CELL_STATS_SCHEMA,
)
