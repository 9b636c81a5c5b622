"""Tests for failure recovery, idempotency and late data. Failures are injected by patching a single step."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    at,
    frame,
    parse_late_taps,
    collect_sorted_rows,
    run_sql,
    run_concurrently,
)
from tests.town import to_arrow_table, write_tables
from wayfare.plans.bus.products import bus_links_daily_increment
from wayfare.plans.city import products
from wayfare.plans.metro.products import merge_partial_loads
from wayfare.plans.metro.trips import trips_late_tap_upsert
from wayfare.plans.taxi.products import cell_stats_late_backfill
from wayfare.sources import upsert_table
from wayfare.sources.layout import Layout
from wayfare.sources.side_files import SideFiles
from wayfare.sources.tables import SCHEMAS, load_table
from wayfare.sources.upsert_table import UpsertTable
from wayfare.storage import list_names, materialize, get_shared_folder
from wayfare.streaming.follow import LIVE_TABLES, run_live_table
from wayfare.streaming.metro import (
    stream_gate_counts,
    stream_station_load,
    stream_tap_file_ingest,
)
from wayfare.streaming.taxi import (
    stream_cell_stats,
    stream_taxi_latest,
    stream_taxi_sessions,
)

NET_TRIP_CHANGE_SQL = """
WITH offered AS (
    SELECT 0 AS delivery, * FROM card_taps UNION ALL BY NAME SELECT 1 AS delivery, * FROM late WHERE status = 'ok'
), together AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY delivery, offered.seq) AS seq)
    FROM offered
    QUALIFY delivery = 0
         OR row_number() OVER (PARTITION BY card_id, ts, station, travel_mode, fare ORDER BY delivery, offered.seq) = 1
), compared AS (
    SELECT *, false AS merged FROM metro_trips
    UNION ALL
    (WITH card_taps AS (FROM together) SELECT *, true FROM ({{metro_trips}}))
)
SELECT card_id, in_ts, out_ts, origin, dest,
       count(*) FILTER (NOT merged) AS trips_before, count(*) FILTER (merged) AS trips_after
FROM compared
GROUP BY ALL
HAVING trips_before <> trips_after
"""


def fail_commits_to(monkeypatch, table_name, from_version=0, after_marker=False):
    """Make commits to a table fail after writing their data, just before or just after writing the commit marker."""
    write_marker = upsert_table.write_marker

    def failing_write_marker(spark, folder, version, note=None):
        should_fail = (
            folder.endswith(f"/{table_name}/commits") and int(version) >= from_version
        )
        if after_marker or not should_fail:
            write_marker(spark, folder, version, note)
        if should_fail:
            raise OSError("staged failure")

    monkeypatch.setattr(upsert_table, "write_marker", failing_write_marker)


def test_upserts_deletes_replays_and_snapshots_match_dict_model(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "name string, n int",
        ["name"],
        Layout(key=["name"], buckets=1),
        3,
    )
    commits, model, history = (
        [{"a": 1, "b": 2}, {"a": None, "c": 3}, {"a": 4, "c": None}, {"b": 5}, {}],
        {},
        [],
    )
    assert collect_sorted_rows(table.read()) == []
    for version, changes in zip(range(0, 99, 10), commits):
        changes_df = frame(spark, "name string, n int", list(changes.items()))
        table.commit(version, changes_df.selectExpr("*", "n IS NULL AS removed"))
        table.commit(version, frame(spark, "name string, n int", [("repeat", 0)]))
        model = {name: n for name, n in (model | changes).items() if n}
        history.append(sorted(model.items()))
        assert collect_sorted_rows(table.read()) == history[-1]
    assert collect_sorted_rows(table.read(before=20)) == history[1]
    with pytest.raises(ValueError, match="comes before"):
        table.commit(5, changes_df)


def test_snapshot_rewrites_only_hot_partition_and_delete_survives_partial_snapshot(
    spark, tmp_path
):
    schema = "ts timestamp_ntz, n bigint"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["ts"], Layout("ts"), copy_every=2
    )
    ts_expr = f"TIMESTAMP_NTZ '{at('00:00')}' + id * INTERVAL 4 SECONDS AS ts"
    table.commit(0, spark.range(3 * 21_600).selectExpr(ts_expr, "id AS n"))
    for version, (time, n) in enumerate(
        [("00:00", None), ("00:04", -1), ("00:04", -2)], 1
    ):
        table.commit(
            version,
            frame(spark, schema, [(at(time), n)]).selectExpr(
                "*", "n IS NULL AS removed"
            ),
        )
    assert pq.read_table(tmp_path / "copies" / "version=3")["n"].to_pylist() == [
        None,
        -2,
    ]
    keys_df = frame(
        spark,
        "ts timestamp_ntz",
        [(at("00:00"),), (at("00:04"),), (at("2015-04-03 00:00"),)],
    )
    assert collect_sorted_rows(table.read(matching=keys_df), "n") == [(-2,), (43_200,)]
    table.commit(4, spark.range(1, 21_600).selectExpr(ts_expr, "0L AS n"))
    assert (
        pq.read_table(tmp_path / "copies" / "version=4")["n"].to_pylist()
        == [0] * 21_599
    )
    assert table.read().count() == table.read(before=4).count() == 3 * 21_600 - 1


def test_late_tap_upsert_is_idempotent(spark, town, tmp_path):
    expected = run_sql(NET_TRIP_CHANGE_SQL, town, late=parse_late_taps(town))
    assert (
        0 in expected["trips_before"].to_pylist()
        and 0 in expected["trips_after"].to_pylist()
    )
    for _ in range(2):
        assert_same_rows(trips_late_tap_upsert(spark, town, str(tmp_path)), expected)
    assert len(pq.read_table(tmp_path / "trips" / "changes" / "version=2")) == 0


def test_backfill_recovers_from_failure_before_final_commit(
    spark, town, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="staged failure"):
        fail_commits_to(patch, "cell_stats", from_version=1)
        cell_stats_late_backfill(spark, town, str(tmp_path))
    expected = run_sql("FROM cell_stats_late_backfill", town)
    empty_dir = tmp_path / "nothing"
    empty_dir.mkdir()
    for raw_dir in (str(empty_dir), None):
        assert_same_rows(
            cell_stats_late_backfill(spark, town, str(tmp_path), raw_dir), expected
        )


def test_resumed_track_preserves_first_speed_idle_count_and_open_samples(
    spark, tmp_path
):
    """Both taxis are stationary across midnight; only the one with a low first speed then reaches the idle limit."""
    times = [
        at("2015-04-02 00:00") + timedelta(seconds=10 * n) for n in range(-700, 100)
    ]
    first_speeds = {"slow": 1, "moving": 50}
    pings = [
        (taxi, ts, n % 7 if n else speed)
        for taxi, speed in first_speeds.items()
        for n, ts in enumerate(times)
    ]
    on_time = [
        (seq, taxi, ts, 1, 121, 31, speed, "0")
        for seq, (taxi, ts, speed) in enumerate(pings)
        if ts.day == 1
    ]
    late = [
        f"{taxi},0,1,0,0,0,0,{ts},121,31,{speed},0"
        for taxi, ts, speed in pings
        if ts.day == 2
    ]
    tables = {
        "taxi_pings": on_time,
        "ping_log": [(seq, "late.csv", line) for seq, line in enumerate(late)],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    stats = cell_stats_late_backfill(spark, data_dir).toArrow()
    assert_same_rows(stats, run_sql("FROM cell_stats_late_backfill", data_dir))
    assert stats.sort_by("bucket_ts")["taxis"].to_pylist()[-4:] == [2, 1, 1, 1]


def test_partial_load_is_merged_once_and_malformed_lines_are_quarantined(
    spark, tmp_path
):
    partials = {name: tmp_path / f"{name}.txt" for name in "ab"}
    for path in partials.values():
        path.write_text(
            "0111,1A,2015-04-01,08:00:00\t1,0,2,0\n0111,1A,2015-04-01,25:00:00\t1,0,0,0\n0111\t1\n"
        )
    for names in ("a", "ab", "ba"):
        merged_df = merge_partial_loads(
            spark, [str(partials[name]) for name in names], str(tmp_path)
        )
    assert collect_sorted_rows(merged_df) == [
        ("0111", at("08:00"), "1A", 2, 0, 4, 0, 2)
    ]
    assert len(pq.read_table(tmp_path / "quarantine" / "partial_loads")) == 4


def test_daily_rerun_overwrites_its_links_and_incomplete_run_blocks_next_date(
    spark, tmp_path
):
    events = [
        (1, "v", "7", "P", "出站", "上行", at("23:59")),
        (2, "v", "7", "Q", "进站", "上行", at("2015-04-03 00:01")),
    ]
    data = write_tables(
        tmp_path / "in", {"bus_events": events, "bus_routes": [(1, "7,1:P,Q")]}
    )
    out = tmp_path / "out"
    for day in (1, 2, 3, 3):
        totals_df = bus_links_daily_increment(spark, data, str(out), date(2015, 4, day))
    assert collect_sorted_rows(totals_df) == [(date(2015, 4, 3), "7", 1, 1, 86_520, 1)]
    (out / "last_departures" / "run_date=2015-04-04").mkdir()
    with pytest.raises(RuntimeError, match="did not finish"):
        bus_links_daily_increment(spark, data, str(out), date(2015, 4, 5))


def test_restart_skips_complete_products_and_rebuilds_partial_output(
    spark, town, tmp_path, monkeypatch
):
    def failing_publish(segments, out_dir):
        segments.write.parquet(f"{out_dir}/taxi_cell_stats")
        raise OSError("staged failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="staged failure"):
        patch.setattr(products, "publish_cell_stats", failing_publish)
        products.build_products(spark, town, str(tmp_path), ["taxi_cell_stats"])
    with pytest.raises(RuntimeError, match="not complete"):
        products.read_product(spark, str(tmp_path), "taxi_cell_stats")
    segment_files = set((tmp_path / "taxi_segments").iterdir())
    products.build_products(spark, town, str(tmp_path), ["taxi_cell_stats"])
    assert set((tmp_path / "taxi_segments").iterdir()) == segment_files
    assert_same_rows(
        products.read_product(spark, str(tmp_path), "taxi_cell_stats"),
        run_sql("FROM taxi_cell_stats", town),
    )


def test_stream_resumes_after_failed_batch_and_retracts_trip_ending_on_later_day(
    spark, tmp_path, monkeypatch
):
    landing = tmp_path / "landing"
    landing.mkdir()

    def write_taps(*taps):
        rows = [
            (seq, "007", at(time), station, "地铁", Decimal(fare))
            for seq, time, station, fare in taps
        ]
        pq.write_table(
            to_arrow_table(rows, SCHEMAS["card_taps"]),
            landing / f"{taps[0][0]}.parquet",
        )

    def run_stream():
        return collect_sorted_rows(
            run_live_table(spark, "trips", str(landing), str(tmp_path / "out")),
            "trip_id",
            "origin",
            "dest",
        )

    write_taps((1, "23:00", "A", 0), (2, "2015-04-03 01:00", "C", 3))
    assert run_stream() == [(2, "A", "C")]
    write_taps((3, "23:30", "B", 3))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged failure"
    ):
        fail_commits_to(patch, "trips")
        run_stream()
    scratch_dir = f"{get_shared_folder(spark)}/wayfare-scratch"
    folders_before = list_names(spark, scratch_dir)
    assert run_stream() == [(3, "A", "B")]
    assert list_names(spark, scratch_dir) == folders_before


@pytest.mark.parametrize(
    "job, table",
    [(stream_gate_counts, "gate_counts"), (stream_taxi_latest, "taxi_positions")],
)
def test_replayed_batch_is_counted_exactly_once(
    spark, town, tmp_path, monkeypatch, job, table
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged failure"
    ):
        fail_commits_to(patch, table, from_version=1)
        job(spark, town, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged failure"
    ):
        fail_commits_to(patch, table, from_version=1, after_marker=True)
        job(spark, town, str(tmp_path))
    assert_same_rows(
        job(spark, town, str(tmp_path)), run_sql(f"FROM {job.__name__}", town)
    )


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (stream_station_load, "station_load", "station_load"),
        (stream_cell_stats, "cell_stats", "taxi_cell_stats"),
        (stream_taxi_sessions, "taxi_sessions", "stream_taxi_sessions"),
    ],
)
def test_stream_recovers_from_failure_between_history_and_output_commits(
    spark, town, tmp_path, monkeypatch, job, table, statement
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged failure"
    ):
        fail_commits_to(patch, table, from_version=1)
        job(spark, town, str(tmp_path))
    assert_same_rows(
        job(spark, town, str(tmp_path)), run_sql(f"FROM {statement}", town)
    )


RESUMABLE_JOBS = {
    "trips": "metro_trips",
    "transfers": "stream_bus_metro_transfers",
    "bus_links": "stream_bus_links",
    "cell_stats": "taxi_cell_stats",
}


@pytest.fixture(scope="module")
def resumed(spark, town, tmp_path_factory):
    """Build each live table from three batches in event-time order, followed by a small batch of late rows."""
    base_dir = tmp_path_factory.mktemp("resumed")

    def apply_batches(table):
        job, feed, needs_side_files = LIVE_TABLES[table]
        live = job(
            spark, f"{base_dir}/{table}", *[SideFiles(spark, town)] * needs_side_files
        )
        batch_expr = "IF(pmod(hash(seq), 200) = 0, 3, ntile(3) OVER (ORDER BY ts, seq) - 1) AS batch"
        feed_df = materialize(load_table(spark, town, feed).selectExpr("*", batch_expr))
        for version in range(4):
            live.apply(feed_df.where(f"batch = {version}").drop("batch"), version)
        return live.table.read().toArrow()

    return run_concurrently(apply_batches, RESUMABLE_JOBS)


@pytest.mark.parametrize("table", RESUMABLE_JOBS)
def test_in_order_batches_resume_from_state_and_accept_late_corrections(
    resumed, town, table
):
    assert_same_rows(
        resumed[table].result(), run_sql(f"FROM {RESUMABLE_JOBS[table]}", town)
    )


def test_streaming_ingest_deduplicates_taps(spark, town):
    dedup_sql = "SELECT min(seq) AS first_seq, * EXCLUDE (seq, status) FROM late WHERE status = 'ok' GROUP BY ALL"
    assert_same_rows(
        stream_tap_file_ingest(spark, town),
        run_sql(dedup_sql, town, late=parse_late_taps(town)),
    )


def test_raw_tap_files_are_ingested_incrementally(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, fares in (("z first.csv", ["0", "x"]), ("a second.csv", ["0.00", "3"])):
        (landing / name).write_bytes(
            "".join(
                f"007,2015-04-01,08:00:00,1号线A,地铁,{f}\r\n" for f in fares
            ).encode("gbk")
        )
        taps_df = run_live_table(spark, "taps", str(landing), str(tmp_path / "out"))
    assert [tap[1:] for tap in collect_sorted_rows(taps_df)] == [
        ("007", at("08:00"), "1号线A", "地铁", fare) for fare in (0, 3)
    ]
    assert pq.read_table(tmp_path / "out" / "quarantine" / "tap_lines")[
        "file_name"
    ].to_pylist() == ["z first.csv"]
