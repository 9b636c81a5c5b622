"""Scalability tests on small data: output ordering of hot keys, scans per feed, and per-batch cost."""

from datetime import timedelta
from decimal import Decimal
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from tests.event_log import logged_work
from tests.support import at, frame, run_concurrently
from wayfare.cli import get_all_jobs
from wayfare.session import using_settings
from wayfare.sources.side_files import SideFiles
from wayfare.sources.tables import SCHEMAS
from wayfare.streaming.follow import LIVE_TABLES
from wayfare.streaming.metro import LiveTrips

STORED_ORDERS = {
    "metro_trips": ("card_id", "in_ts"),
    "trip_timelines": ("card_id", "timeline"),
    "taxi_trajectories": ("taxi_id", "point_no"),
    "taxi_segments": ("taxi_id", "bucket_ts"),
}


@pytest.fixture(scope="module")
def stored(slicing_spark, town, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("products")
    for future in run_concurrently(
        lambda name: get_all_jobs()[name](slicing_spark, town, str(out_dir)),
        STORED_ORDERS,
    ).values():
        future.result()
    return out_dir


@pytest.mark.parametrize("product", STORED_ORDERS)
def test_hot_key_rows_are_contiguous_and_sorted_across_files(stored, product):
    key_col, sort_col = STORED_ORDERS[product]
    rows = [
        # A timeline string starts with its first timestamp.
        (
            row[key_col],
            row[sort_col][:19] if sort_col == "timeline" else row[sort_col],
            file.name,
        )
        for file in sorted((stored / product).glob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    key_groups = [
        list(zip(*group))[1:] for _, group in groupby(rows, lambda row: row[0])
    ]
    assert len(key_groups) == len({row[0] for row in rows})
    assert all(
        list(sort_values) == sorted(sort_values) for sort_values, _ in key_groups
    )
    assert max(len(set(files)) for _, files in key_groups) > 1


@pytest.mark.parametrize(
    "job, passes",
    [
        ("taxi_rides", 3),
        ("taxi_segments", 3),
        ("taxi_cell_stats", 3),
        ("nearest_vacant_taxi", 4),
    ],
)
def test_ping_scan_count_is_bounded_with_hot_key(
    slicing_spark, town, tmp_path, job, passes
):
    with using_settings(slicing_spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with logged_work(slicing_spark, tmp_path / "log") as metrics:
            get_all_jobs()[job](slicing_spark, town).collect()
    ping_count = pq.read_metadata(f"{town}/taxi_pings.parquet").num_rows
    assert ping_count < metrics.rows_read("taxi_pings") <= passes * ping_count


def make_daily_traffic(feed, day):
    """Generate one day of rows for 20 cards, buses or taxis. Every day follows the same pattern."""
    rows = []
    for entity_id in range(20):
        start = at("08:00") + timedelta(days=day, minutes=10 * entity_id)
        for step in range(2):
            ts = start + timedelta(minutes=6 * step)
            row_by_feed = {
                "card_taps": (
                    str(entity_id),
                    ts,
                    ("1号线A", "1号线X")[step],
                    "地铁",
                    Decimal(3 * step),
                ),
                "bus_events": (
                    str(entity_id),
                    "10450",
                    "PQ"[step],
                    ("出站", "进站")[step],
                    "上行",
                    ts,
                ),
                "taxi_pings": (str(entity_id), ts, step, 121.0, 31.0, 30.0, "0"),
            }
            rows.append(row_by_feed[feed])
        if feed == "card_taps":
            rows.append(
                (
                    str(entity_id),
                    start - timedelta(minutes=9),
                    "45路",
                    "公交",
                    Decimal(2),
                )
            )
    return [(1000 * day + index, *row) for index, row in enumerate(rows)]


ORDER_DEPENDENT_JOBS = (
    "trips",
    "station_load",
    "transfers",
    "bus_links",
    "cell_stats",
    "taxi_sessions",
)


@pytest.fixture(scope="module")
def histories(spark, town, tmp_path_factory):
    """Build each live table with 3 and with 30 days of history, both ending on the same date."""
    base_dir = tmp_path_factory.mktemp("live")

    def build_live_table(case):
        (job, feed, needs_side_files), out_dir = (
            LIVE_TABLES[case[0]],
            f"{base_dir}/{case[0]}-{case[1]}",
        )
        live = (
            job(spark, out_dir, SideFiles(spark, town))
            if needs_side_files
            else job(spark, out_dir)
        )
        live.apply(
            frame(
                spark,
                SCHEMAS[feed],
                [
                    row
                    for day in range(-case[1], 0)
                    for row in make_daily_traffic(feed, day)
                ],
            ),
            0,
        )
        return live

    return run_concurrently(
        build_live_table,
        [(table, days) for table in ORDER_DEPENDENT_JOBS for days in (3, 30)],
    )


@pytest.mark.parametrize("table", ORDER_DEPENDENT_JOBS)
def test_batch_cost_does_not_grow_with_days_of_history(
    spark, histories, tmp_path, table
):
    feed, metrics = LIVE_TABLES[table][1], {}
    for days in (3, 30):
        live = histories[table, days].result()
        with logged_work(spark, tmp_path / str(days)) as metrics[days]:
            live.apply(frame(spark, SCHEMAS[feed], make_daily_traffic(feed, 0)), 1)
        assert not live.table.changes(1).isEmpty()
    assert 0 < metrics[30].rows_read() <= 1.1 * metrics[3].rows_read()
    assert 0 < metrics[30].shuffled <= 1.1 * metrics[3].shuffled


def make_high_volume_day(spark, feed, slots, num_entities):
    """Generate three events per entity in each five-minute slot, e.g. an entry, an exit and a bus ride."""
    steps_df = spark.range(3 * num_entities).selectExpr(
        f"explode(sequence({slots[0]}, {slots[-1]})) AS slot",
        "id",
        "string(id div 3) AS unit",
        "int(id % 3) AS step",
    )
    ts_expr = f"TIMESTAMP_NTZ '{at('06:00')}' + (300 * slot + 90 * step + id div 3 % 90) * INTERVAL 1 SECOND"
    tap_exprs = [
        "elt(step + 1, '1号线A', '1号线X', '45路')",
        "IF(step = 2, '公交', '地铁')",
        "step",
    ]
    line_expr = f"concat_ws(',', unit, replace(string({ts_expr}), ' ', ','), {', '.join(tap_exprs)})"
    columns = {
        "card_taps": ["unit", ts_expr, *tap_exprs],
        "tap_log": [
            "'late.csv'",
            f"binary(regexp_replace({line_expr}, '[^ -~]', '?'))",
        ],
        "bus_events": [
            "unit",
            "'10450'",
            "IF(step = 0, 'P', 'Q')",
            "IF(step = 1, '进站', '出站')",
            "'上行'",
            ts_expr,
        ],
        "taxi_pings": ["unit", ts_expr, "step % 2", "121", "31", "30", "'0'"],
    }
    row_expr = f"CAST(struct(1000000 * slot + id, {', '.join(columns[feed])}) AS STRUCT<{SCHEMAS[feed]}>) AS row"
    return steps_df.selectExpr(row_expr).select("row.*")


HISTORY_READERS = (
    "trips",
    "station_load",
    "transfers",
    "bus_links",
    "cell_stats",
    "gate_counts",
    "taps",
)


@pytest.fixture(scope="module")
def busy_days(spark, town, tmp_path_factory):
    """Build each live table with 4 and with 49 time slots of one day's data for 1,000 cards, buses or taxis."""
    base_dir = tmp_path_factory.mktemp("busy")

    def build_live_table(case):
        (job, feed, needs_side_files), out_dir = (
            LIVE_TABLES[case[0]],
            f"{base_dir}/{case[0]}-{case[1]}",
        )
        live = (
            job(spark, out_dir, SideFiles(spark, town))
            if needs_side_files
            else job(spark, out_dir)
        )
        live.apply(
            make_high_volume_day(spark, feed or "tap_log", range(case[1]), 1000), 0
        )
        return live

    return run_concurrently(
        build_live_table,
        [(table, slots) for table in HISTORY_READERS for slots in (4, 49)],
    )


@pytest.mark.parametrize("table", HISTORY_READERS)
def test_in_order_batch_io_stays_bounded_as_intraday_history_grows(
    spark, busy_days, tmp_path, table
):
    metrics = {}
    for slots in (4, 49):
        live = busy_days[table, slots].result()
        with logged_work(spark, tmp_path / str(slots)) as metrics[slots]:
            live.apply(
                make_high_volume_day(
                    spark, LIVE_TABLES[table][1] or "tap_log", [slots], 40
                ),
                1,
            )
        assert not live.table.changes(1).isEmpty()
    assert 0 < metrics[49].rows_read() <= 1.5 * metrics[4].rows_read()
    assert 0 < metrics[49].written <= 1.1 * metrics[4].written


def test_small_batch_reads_only_matching_pages_even_for_late_taps(spark, tmp_path):
    live = LiveTrips(spark, str(tmp_path / "live"))
    live.apply(make_high_volume_day(spark, "card_taps", [1], 50_000), 0)
    for version, slot in ((1, 2), (2, 0)):
        with logged_work(spark, tmp_path / str(slot)) as metrics:
            live.apply(make_high_volume_day(spark, "card_taps", [slot], 5), version)
        assert live.table.changes(version).count() == 5 and metrics.rows_read() < 10_000


def test_stream_checkpoint_records_session_shuffle_partitions(spark, town, tmp_path):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        get_all_jobs()["stream_taxi_latest"](spark, town, str(tmp_path))
    assert (
        '"spark.sql.shuffle.partitions":"5"'
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
