"""Tests that large feeds are partitioned into tasks of bounded size and that unmatched rows are not shuffled."""

import pytest

from tests.event_log import logged_work
from tests.support import collect_sorted_rows
from wayfare.operators import sizing
from wayfare.operators.lookup import filter_by_keys
from wayfare.operators.ordered import TIME_ORDER
from wayfare.operators.taxi.pings import validate_pings
from wayfare.operators.taxi.segments import build_segments_and_states
from wayfare.operators.taxi.simplify import simplify_tracks
from wayfare.storage import materialize

PING_COUNT = 30_000


@pytest.fixture(scope="module")
def pings(spark):
    """Generate synthetic tracks for 1,000 taxis in a session configured to treat them as a large feed."""
    session = spark.newSession()
    session.conf.set(sizing.SLICE_ROWS_SETTING, "500")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    raw_df = session.range(PING_COUNT).selectExpr(
        "id AS seq",
        "string(id % 1000) AS taxi_id",
        "TIMESTAMP_NTZ '2015-04-01 23:59:50' + id div 1000 * INTERVAL 1 SECOND AS ts",
        "date(ts) AS day",
        "121 + id / 1E7 AS lon",
        "31D AS lat",
        "30D AS speed",
        "1 AS free_flag",
    )
    return materialize(validate_pings(raw_df).rows)


def test_segmentation_task_size_is_bounded(pings, tmp_path, monkeypatch):
    expected = build_segments_and_states(pings, TIME_ORDER)
    monkeypatch.setattr(sizing, "TASK_ROWS", PING_COUNT // 12)
    with logged_work(pings.sparkSession, tmp_path / "log") as metrics:
        actual = build_segments_and_states(pings, TIME_ORDER)
    assert 0 < metrics.most_dealt_to_a_task < 1.5 * sizing.TASK_ROWS
    for actual_df, expected_df in zip(actual, expected, strict=True):
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_filter_by_large_key_set_does_not_shuffle_unmatched_rows(
    pings, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 100)
    keys_df = materialize(pings.where("seq % 29 = 0").select("taxi_id", "ts"))
    with logged_work(pings.sparkSession, tmp_path / "log") as metrics:
        actual = collect_sorted_rows(filter_by_keys(pings, keys_df, stored=True), "seq")
    assert (
        actual == [(seq,) for seq in range(0, PING_COUNT, 29)]
        and metrics.shuffled < PING_COUNT / 5
    )


def test_track_simplification_task_size_is_bounded(pings, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", PING_COUNT // 12)
    with logged_work(pings.sparkSession, tmp_path / "log") as metrics:
        actual = collect_sorted_rows(simplify_tracks(pings), "seq")
    assert actual == [
        (seq,) for seq in (*range(1000), *range(PING_COUNT - 1000, PING_COUNT))
    ]
    assert 0 < metrics.most_dealt_to_a_task < 1.5 * sizing.TASK_ROWS
