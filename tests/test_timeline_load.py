"""Tests for computing station load from saved timelines, using synthetic data."""

import pytest

from tests.event_log import logged_work
from tests.support import at, frame, collect_sorted_rows
from wayfare.plans.metro.products import publish_load_from_timelines
from wayfare.session import using_settings
from wayfare.storage import write_table

POINT = "2015-04-01,08:00:00,0111,1A,2"


@pytest.mark.parametrize("damaged", [[], [(50, 1, "x", "junk"), (51, None, "y", None)]])
def test_timelines_are_rescanned_only_to_quarantine_malformed_points(
    spark, tmp_path, damaged
):
    rows = [(trip_id, "007", f"{POINT}->{POINT[:-1]}0") for trip_id in range(50)]
    rows += [(trip_id, card_id, point) for trip_id, _, card_id, point in damaged]
    saved_df = write_table(
        frame(spark, "trip_id bigint, card_id string, timeline string", rows),
        f"{tmp_path}/saved",
    )
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with logged_work(spark, tmp_path / "log") as metrics:
            load_df = publish_load_from_timelines(saved_df, str(tmp_path))
    assert collect_sorted_rows(load_df) == [("0111", at("08:00"), "1A", 50, 0, 50, 0)]
    rejects_df = spark.read.parquet(f"{tmp_path}/quarantine/station_load")
    assert collect_sorted_rows(rejects_df) == [
        (*point, "bad_fields") for point in damaged
    ]
    assert metrics.rows_read("/saved") == len(rows) * (2 if damaged else 1)
