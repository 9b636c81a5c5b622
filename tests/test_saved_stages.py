"""Tests that downstream stages give the same result from saved upstream output (table or text) as from the feed."""

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_sql, run_concurrently
from wayfare.plans.bus import products as bus
from wayfare.plans.metro import products as metro
from wayfare.plans.taxi import products as taxi
from wayfare.sources.keyed_text import TRIPS, TRIPS_WITHOUT_EXIT, write_keyed_text

STATION_COUNTS_SQL = """
SELECT station_id, bucket_ts, coalesce(COLUMNS('entries|exits|riding|waiting'), 0)
FROM station_throughput FULL JOIN station_load USING (station_id, bucket_ts)
"""


@pytest.fixture(scope="module")
def saved(spark, town, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("saved")
    trips_df = metro.metro_trips(spark, town, str(base_dir))
    write_keyed_text(trips_df, f"{base_dir}/with_exit", TRIPS)
    write_keyed_text(trips_df, f"{base_dir}/without_exit", TRIPS_WITHOUT_EXIT)
    taxi.taxi_segments(spark, town, str(base_dir), as_text=True)
    return base_dir


@pytest.fixture(scope="module")
def outcomes(spark, town, saved):
    def bind_saved_trips(job, subdir):
        return lambda out: job(spark, town, out, trips_dir=f"{saved}/{subdir}")

    def repair_incrementally(out):
        for line_ids in (["10450"], ["10221"], ["10450"]):
            links_df = bus.bus_links_late_repair(spark, town, out, line_ids)
        return links_df

    jobs = {
        "throughput of table": bind_saved_trips(
            metro.station_throughput, "metro_trips"
        ),
        "throughput without exits": bind_saved_trips(
            metro.station_throughput, "without_exit"
        ),
        "load without exits": bind_saved_trips(metro.station_load, "without_exit"),
        "timelines without exits": bind_saved_trips(
            metro.trip_timelines, "without_exit"
        ),
        "counts of text": lambda out: metro.station_counts_from_trips(
            spark, f"{saved}/with_exit", town, out
        ),
        "cells of table": lambda out: taxi.taxi_cell_stats(
            spark, town, out, f"{saved}/taxi_segments"
        ),
        "cells of text": lambda out: taxi.taxi_cell_stats(
            spark, town, out, f"{saved}/taxi_segments_text"
        ),
        "one line": lambda out: bus.bus_link_times(spark, town, out, lines=["10221"]),
        "repair": repair_incrementally,
    }
    return run_concurrently(lambda name: jobs[name](f"{saved}/{name}").toArrow(), jobs)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("throughput of table", "FROM station_throughput"),
        ("load without exits", "FROM station_load"),
        ("counts of text", STATION_COUNTS_SQL),
        ("cells of table", "FROM taxi_cell_stats"),
        ("cells of text", "FROM taxi_cell_stats"),
        ("one line", "FROM bus_link_times WHERE line_id = '10221'"),
        ("repair", "FROM bus_links_late_repair"),
    ],
)
def test_stage_output_matches_result_from_source_feed(outcomes, town, name, expected):
    assert_same_rows(outcomes[name].result(), run_sql(expected, town))


def test_timelines_from_text_match_except_for_ids_and_include_both_reports(
    outcomes, town, saved
):
    timelines = outcomes["timelines without exits"].result().drop_columns("trip_id")
    assert_same_rows(
        timelines, run_sql("SELECT * EXCLUDE trip_id FROM trip_timelines", town)
    )
    reports_dir = saved / "timelines without exits" / "reports" / "trip_timelines"
    assert_same_rows(
        pq.read_table(reports_dir / "lookup_misses"),
        run_sql("FROM metro_lookup_misses", town),
    )
    metro_faults = run_sql(
        "FROM side_file_faults WHERE side_file <> 'bus_routes'", town
    )
    assert_same_rows(pq.read_table(reports_dir / "side_file_faults"), metro_faults)


def test_throughput_quarantines_trips_without_an_exit_time(outcomes, saved):
    assert len(outcomes["throughput without exits"].result()) == 0
    rejects = pq.read_table(
        saved / "throughput without exits" / "quarantine" / "station_throughput"
    )
    assert rejects["reason"].to_pylist() == ["no_exit_time"] * len(
        pq.read_table(saved / "metro_trips")
    )


def test_bus_line_repair_is_idempotent(outcomes, saved):
    outcomes["repair"].result()
    change_counts = [
        len(pq.read_table(saved / "repair" / "bus_links" / "changes" / f"version={n}"))
        for n in (1, 3)
    ]
    assert change_counts[0] > change_counts[1] == 0
