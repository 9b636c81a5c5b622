"""Key-tab-value text layouts for exchanging results with legacy systems.

Each line has comma-separated key fields, a tab and comma-separated value fields. Files are UTF-8
with no quoting and no header.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.clock import format_ts, parse_ts
from wayfare.functions.columns import aliased_exprs, derive
from wayfare.functions.geo import ORIGIN_LAT, ORIGIN_LON, cell_centre, cell_from_centre
from wayfare.operators.checked import ValidationResult, check
from wayfare.operators.metro.counts import LOAD_COUNTS
from wayfare.operators.ordered import cluster_by_key
from wayfare.operators.taxi.segments import DIRECTION_COUNTS, CELL_BUCKET_KEY
from wayfare.sources.lines import UTF8, read_lines, with_text
from wayfare.storage import list_names, require_path


@dataclass(frozen=True)
class TextLayout:
    """SQL expressions for a layout's key and value fields, plus its sort columns."""

    key: Sequence[str]
    value: Sequence[str]
    order: Sequence[str]

    def line(self) -> str:
        """Return a SQL expression that serializes a row as a line, with nulls as empty fields."""
        key, value = (
            ", ".join(f"nvl(string({field}), '')" for field in fields)
            for fields in (self.key, self.value)
        )
        return rf"concat(concat_ws(',', {key}), '\t', concat_ws(',', {value}))"


TRIPS = TextLayout(
    ["card_id"],
    ["in_ts", "' ' || string(out_ts)", "' ' || origin", "'  ' || dest"],
    ["card_id", "in_ts"],
)
TRIPS_WITHOUT_EXIT = TextLayout(
    ["card_id"], ["in_ts", "origin", "dest"], ["card_id", "in_ts"]
)
TIMELINES = TextLayout(["card_id"], ["timeline"], ["card_id", "trip_id"])
THROUGHPUT = TextLayout(
    ["station_id", "bucket_ts"],
    ["display_name", "entries", "exits", "total"],
    ["station_id", "bucket_ts"],
)
LOAD = TextLayout(
    ["station_id", "station_key", format_ts("bucket_ts", ",")],
    LOAD_COUNTS,
    ["station_id", "bucket_ts"],
)
BUS_LINKS = TextLayout(
    ["line_id"],
    [
        "direction",
        "from_no",
        "from_stop || '-' || to_stop",
        "depart_ts",
        "link_seconds",
    ],
    ["line_id", "line_pos"],
)
TRAJECTORIES = TextLayout(
    ["taxi_id"],
    ["ts", "free_flag", "lon", "lat", "speed", "heading"],
    ["taxi_id", "point_no"],
)

_CENTRE = (
    f"round({cell_centre('cell_x', ORIGIN_LON)}, 3)",
    f"round({cell_centre('cell_y', ORIGIN_LAT)}, 3)",
)
_SPEED = "nvl(speed, double('NaN'))"
SEGMENTS = TextLayout(
    ["taxi_id"],
    ["bucket_ts", "free_flag", "pickup", "dropoff", *_CENTRE, "move_dir", _SPEED],
    ["taxi_id", "bucket_ts", "segment_id"],
)
CELL_STATS = TextLayout(
    [*_CENTRE, "bucket_ts"],
    [
        "taxis",
        "free_segments",
        "pickups",
        "dropoffs",
        f"float({_SPEED})",
        *DIRECTION_COUNTS,
    ],
    CELL_BUCKET_KEY,
)


def write_keyed_text(
    frame: DataFrame,
    path: str,
    layout: TextLayout,
    *,
    ordered: bool = True,
    compression: str | None = None,
) -> None:
    """Overwrite `path` with one line per row. Output read only by another job can use `ordered=False`."""
    output_df = cluster_by_key(frame, layout.order) if ordered else frame
    output_df.selectExpr(layout.line()).write.mode("overwrite").text(
        path, compression=compression
    )


def is_parquet_table(spark: SparkSession, path: str) -> bool:
    """Return whether a saved result directory contains Parquet files rather than text."""
    return any(
        name.endswith(".parquet")
        for name in list_names(spark, require_path(spark, path, "saved input"))
    )


def read_text(spark: SparkSession, *paths: str) -> DataFrame:
    """Read UTF-8 files as one row per line, with columns `file_path` and `text`."""
    lines = spark.read.text(
        [require_path(spark, path, "text folder") for path in paths], lineSep="\n"
    )
    return lines.selectExpr("_metadata.file_path", "value AS text")


def _cast_field(field: str, data_type: str) -> str:
    return (
        parse_ts(field)
        if data_type == "timestamp_ntz"
        else f"try_cast({field} AS {data_type})"
    )


def parse_keyed_text(
    lines: DataFrame, key_schema: Mapping[str, str], value_schema: Mapping[str, str]
) -> ValidationResult:
    """Parse the `text` column into key and value fields with the given names and types.

    Lines are split on the last tab, so only the key may contain free text.
    """
    split_df = lines.selectExpr(
        "*",
        *aliased_exprs(
            tail=r"substring_index(text, '\t', -1)",
            key="split(left(text, length(text) - length(tail) - 1), ',')",
            value="split(tail, ',')",
        ),
    )
    field_exprs = {
        name: _cast_field(f"get({array_column}, {index})", data_type)
        for array_column, schema in (("key", key_schema), ("value", value_schema))
        for index, (name, data_type) in enumerate(schema.items())
    }
    # The generator blocks predicate pushdown, which would otherwise re-parse the fields in each filter.
    struct_fields = aliased_exprs(
        fits=f"tail != text AND size(key) = {len(key_schema)} AND size(value) = {len(value_schema)}",
        **field_exprs,
    )
    valid_df, rejected_df = check(
        split_df.selectExpr(
            *lines.columns, f"inline(array(struct({', '.join(struct_fields)})))"
        ),
        bad_fields="NOT fits",
        bad_value=" OR ".join(f"{name} IS NULL" for name in field_exprs),
    )
    return ValidationResult(
        valid_df.drop("fits"), rejected_df.select(*lines.columns, "reason")
    )


def parse_load_text(lines: DataFrame) -> ValidationResult:
    """Parse station load from lines in the `LOAD` layout."""
    key_schema = {
        "station_id": "string",
        "station_key": "string",
        "day": "string",
        "clock": "string",
    }
    parsed_df, malformed_df = parse_keyed_text(
        lines, key_schema, dict.fromkeys(LOAD_COUNTS, "bigint")
    )
    valid_df, invalid_ts_df = check(
        derive(parsed_df, bucket_ts=parse_ts("day || ' ' || clock")),
        bad_value="bucket_ts IS NULL",
    )
    return ValidationResult(
        valid_df.drop("text", "day", "clock"),
        malformed_df.unionByName(invalid_ts_df.select(*malformed_df.columns)),
    )


def parse_segment_text(lines: DataFrame) -> ValidationResult:
    """Parse taxi segments from lines in the `SEGMENTS` layout, converting NaN (missing) speeds to null."""
    value_schema = {
        "bucket_ts": "timestamp_ntz",
        "free_flag": "int",
        "pickup": "int",
        "dropoff": "int",
        "cell_lon": "decimal(7, 4)",
        "cell_lat": "decimal(7, 4)",
        "move_dir": "int",
        "speed": "double",
    }
    parsed_df, rejected_df = parse_keyed_text(
        lines, {"taxi_id": "string"}, value_schema
    )
    segments = derive(
        parsed_df,
        cell_x=cell_from_centre("cell_lon", ORIGIN_LON),
        cell_y=cell_from_centre("cell_lat", ORIGIN_LAT),
        speed="nanvl(speed, NULL)",
    )
    return ValidationResult(
        segments.drop(*lines.columns, "cell_lon", "cell_lat"), rejected_df
    )


def _read_card_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and split them on the first tab into `card_id` and `rest`; both are empty if there is no tab."""
    return with_text(read_lines(spark, path), UTF8).selectExpr(
        "seq",
        "file_name",
        "text",
        *aliased_exprs(
            tab=r"instr(text, '\t')",
            card_id="left(text, tab - 1)",
            rest="IF(tab > 0, substring(text, tab + 1), '')",
        ),
    )


def read_timeline_text(spark: SparkSession, path: str) -> DataFrame:
    """Read timelines in the `TIMELINES` layout, using each line's `seq` as its `trip_id`."""
    return _read_card_lines(spark, path).selectExpr(
        "seq AS trip_id", "card_id", "IF(tab > 0, rest, NULL) AS timeline"
    )


def read_trip_text(spark: SparkSession, path: str) -> ValidationResult:
    """Read trips in a mix of the `TRIPS` and `TRIPS_WITHOUT_EXIT` layouts, using each line's `seq` as its `trip_id`."""
    trips = _read_card_lines(spark, path).transform(
        derive, fields="explode(array(split(rest, ', *')))"
    )
    valid_df, rejected_df = check(
        derive(
            trips,
            in_ts=parse_ts("get(fields, 0)"),
            out_ts=parse_ts("IF(size(fields) = 4, fields[1], NULL)"),
            origin="try_element_at(fields, -2)",
            dest="try_element_at(fields, -1)",
        ),
        bad_fields="size(fields) NOT IN (3, 4)",
        bad_time="in_ts IS NULL OR (size(fields) = 4 AND out_ts IS NULL)",
    )
    return ValidationResult(
        valid_df.selectExpr(
            "seq AS trip_id", "card_id", "in_ts", "out_ts", "origin", "dest"
        ),
        rejected_df.select("file_name", "text", "reason"),
    )
