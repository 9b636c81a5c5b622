"""Read raw files as DataFrames of lines, with sequence numbers that preserve input order."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wayfare.functions.columns import aliased_exprs, derive
from wayfare.functions.text import strip_carriage_return
from wayfare.operators.ordered import prepare_ordered_scan, row_number
from wayfare.operators.sizing import broadcast_if_few_rows, coalesce_if_tiny
from wayfare.session import using_settings
from wayfare.storage import require_path

GBK, UTF8 = "GBK", "UTF-8"

# `seq` packs a line's position within its file into these low bits and the file number above them,
# which leaves room for 33 million files of 120 GB each.
_POSITION_BITS = 38
# `monotonically_increasing_id` stores the row index within a task in its lowest 33 bits.
_ROW_IN_TASK = f"(monotonically_increasing_id() & {2**33 - 1})"

# Spark reads both settings when it resolves `decode`: allow GBK, and replace invalid bytes with U+FFFD.
LENIENT_DECODING_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line's bytes, split offset and URL-encoded file name from a batch or streaming text source."""
    return text_df.selectExpr(
        "_metadata.file_name AS encoded_name",
        "_metadata.file_block_start AS split_start",
        "binary(value) AS raw_line",
    )


def number_lines(
    lines: DataFrame, encoded_names: list[str], first_file_no: int = 0
) -> DataFrame:
    """Assign `file_name` and a unique `seq`, ordered by file name and position, to lines from `with_file_metadata`.

    No shuffle is needed: a task reads at most one split's worth of bytes, hence fewer lines than
    twice that, so adding its row index to twice the split's offset never overlaps the next split.
    """
    sorted_names = sorted(encoded_names, key=unquote)
    file_listing = {
        "file_no": pa.array(
            range(first_file_no, first_file_no + len(sorted_names)), pa.int64()
        ),
        "encoded_name": pa.array(sorted_names, pa.string()),
        "file_name": pa.array(map(unquote, sorted_names), pa.string()),
    }
    files_df = lines.sparkSession.createDataFrame(pa.table(file_listing))
    return (
        derive(lines, place=f"2 * split_start + {_ROW_IN_TASK}")
        .join(broadcast_if_few_rows(files_df, len(sorted_names)), "encoded_name")
        .selectExpr(
            f"shiftleft(file_no, {_POSITION_BITS}) + place AS seq",
            "file_name",
            "raw_line",
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read undecoded lines from a file or directory as `seq`, `file_name`, `raw_line`.

    Large files are read in parallel splits. This is safe for GBK because no multibyte character
    contains the line feed byte.
    """
    text_df = spark.read.text(require_path(spark, path, "input"), lineSep="\n")
    encoded_names = [uri.rpartition("/")[2] for uri in text_df.inputFiles()]
    if len(set(encoded_names)) < len(encoded_names):
        raise ValueError(f"Files are ordered by name, so no two may share one: {path}")
    return number_lines(with_file_metadata(text_df), encoded_names)


def with_text(lines: DataFrame, encoding: str) -> DataFrame:
    """Add a `text` column from `raw_line`, decoding it if binary and stripping a trailing carriage return."""
    if isinstance(lines.schema["raw_line"].dataType, BinaryType):
        with using_settings(lines.sparkSession, LENIENT_DECODING_SETTINGS):
            decoded_df = lines.withColumn("text", F.decode("raw_line", encoding))
        return derive(decoded_df, text=strip_carriage_return("text"))
    return derive(lines, text=strip_carriage_return("raw_line"))


def read_side_file(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read and decode a side file as `row_no` (1-based) and `raw_line`."""
    lines = with_text(
        read_lines(spark, require_path(spark, path, "side file")), encoding
    )
    ordered_scan = prepare_ordered_scan(
        derive(coalesce_if_tiny(lines), file_no="0"), ["file_no"], ["seq"]
    )
    return ordered_scan.scan(row_no=row_number()).rows.selectExpr(
        "row_no", *aliased_exprs(raw_line="text")
    )
