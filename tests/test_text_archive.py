"""Tests for the cost of archiving stored products as text, using synthetic tracks."""

import gzip

import pytest

from tests.event_log import logged_work
from wayfare.plans.city.exports import product_text_archive
from wayfare.storage import mark_complete

PING_COUNT = 20_000


@pytest.mark.parametrize("dealing", ["repartitionByRange", "repartition"])
def test_archive_is_compressed_and_sorted_and_shuffles_only_unsorted_input(
    spark, town, tmp_path, dealing
):
    df = spark.range(PING_COUNT).selectExpr(
        "string(100 + least(id % 97, 30)) AS taxi_id",
        "id AS point_no",
        "TIMESTAMP_NTZ '2015-04-01' + id * INTERVAL 1 SECOND AS ts",
        *(f"1 AS {name}" for name in ("free_flag", "lon", "lat", "speed", "heading")),
    )
    sort_cols = ("taxi_id", "point_no")
    out_dir = tmp_path / "the products"
    getattr(df, dealing)(6, *sort_cols).sortWithinPartitions(*sort_cols).write.parquet(
        f"{out_dir}/taxi_trajectories"
    )
    mark_complete(spark, f"{out_dir}/taxi_trajectories")
    with logged_work(spark, tmp_path / "log") as metrics:
        archived_df = product_text_archive(
            spark, town, str(out_dir), ["taxi_trajectories"]
        )
    files = sorted((out_dir / "taxi_trajectories_text").glob("part-*"))
    lines = [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).decode().splitlines()
    ]
    assert len(set(lines)) == PING_COUNT and lines == sorted(
        row.text_line for row in archived_df.collect()
    )
    assert (metrics.shuffled < PING_COUNT / 10) == (dealing == "repartitionByRange")
