"""Read landing folders as streams, and replay a stored feed through one to bootstrap a live table."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from wayfare.sources.lines import with_file_metadata
from wayfare.sources.tables import SCHEMAS, load_table
from wayfare.storage import is_complete, mark_complete
from wayfare.streaming.live_table import LiveTable

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, landing_dir: str, feed: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder and its subfolders, using the feed's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[feed]).option(
        "recursiveFileLookup", "true"
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(landing_dir)


def read_line_stream(
    spark: SparkSession, landing_dir: str, max_files: int = 10_000
) -> DataFrame:
    """Stream raw files from a landing folder as undecoded lines with file and split metadata."""
    return with_file_metadata(
        spark.readStream.option("maxFilesPerTrigger", max_files).text(
            landing_dir, lineSep="\n"
        )
    )


def replay(
    live_table: LiveTable, data_dir: str, feed: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream a stored feed into a live table in arrival order, and return the table.

    The feed is written to `<out_dir>/landing` in equal ranges of `seq`. The query processes each range
    and stops, so every batch after the first resumes from the checkpoint, as does a repeated replay.
    """
    spark = live_table.spark
    landing_dir = f"{live_table.out_dir}/landing"
    feed_df = load_table(spark, data_dir, feed)
    min_seq, max_seq = feed_df.selectExpr(
        "nvl(min(seq), 0)", "nvl(max(seq), 0)"
    ).first()
    boundaries = sorted(
        {
            min_seq + (max_seq + 1 - min_seq) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    for start, end in pairwise(boundaries):
        batch_dir = f"{landing_dir}/seq-{start}-to-{end - 1}"
        if not is_complete(spark, batch_dir):
            feed_df.where(f"seq BETWEEN {start} AND {end - 1}").write.parquet(
                batch_dir, mode="overwrite"
            )
            mark_complete(spark, batch_dir)
        live_table.start(
            read_parquet_stream(spark, landing_dir, feed)
        ).awaitTermination()
    return live_table.table.read()
