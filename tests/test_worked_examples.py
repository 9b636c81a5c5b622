"""Small hand-verified test cases that also serve as usage examples for the operators."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support import at, frame, collect_sorted_rows
from wayfare.functions import clock, geo
from wayfare.operators import sizing
from wayfare.operators.bus.events import filter_lines, validate_bus_events, with_stop_no
from wayfare.operators.bus.links import make_links
from wayfare.operators.metro.counts import count_load, count_throughput
from wayfare.operators.metro.routes import (
    WAIT_COLUMNS,
    RouteMap,
    Timetable,
    board_trips,
    route_trips,
)
from wayfare.operators.metro.timelines import (
    collect_timelines,
    expand_trips,
    explode_timelines,
    build_timed_paths,
)
from wayfare.operators.metro.trips import TRIP_SCHEMA, pair_trips, validate_taps
from wayfare.operators.taxi.pings import validate_pings
from wayfare.operators.taxi.segments import cell_stats, build_segments
from wayfare.operators.totals import sum_partial_counts
from wayfare.sources import side_files
from wayfare.sources.tables import SCHEMAS
from wayfare.storage import materialize


def lines(spark, *raw_lines):
    return frame(spark, "row_no bigint, raw_line string", list(enumerate(raw_lines, 1)))


def make_feed_df(spark, name, rows):
    return frame(spark, SCHEMAS[name], [(seq, *row) for seq, row in enumerate(rows)])


def test_pair_trips_requires_consecutive_entry_and_exit(spark):
    taps = [
        ("07:00", "1号线A", "地铁", 3),  # exit without entry
        ("08:00", "1号线A", "地铁", 0),  # superseded entry
        ("08:03", "1号线B", "地铁", 0),
        ("08:10", "45路", "公交", 2),  # non-metro tap
        ("08:12", "1号线X", "地铁", -1),  # refund
        ("08:15", None, "地铁", 0),  # missing station
        ("08:21", "2号线C", "地铁", 4),
        ("08:22", "2号线C", "地铁", 4),  # second exit
        ("18:00", "2号线C", "地铁", 0),  # entry without exit
    ]
    gate_taps, rejects = validate_taps(
        make_feed_df(
            spark,
            "card_taps",
            [
                ("p", at(time), station, mode, Decimal(fare))
                for time, station, mode, fare in taps
            ],
        )
    )
    assert collect_sorted_rows(pair_trips(gate_taps)) == [
        (6, "p", at("08:03"), at("08:21"), "1号线B", "2号线C")
    ]
    assert collect_sorted_rows(rejects, "seq", "reason") == [(5, "no_station")]


@pytest.fixture(scope="module")
def route_map(spark):
    stations = lines(
        spark,
        "id,name",
        "111,A",
        "112,B",
        "113,X",
        "234,X",
        "235,C",
        "330,X",
        "401,Y",
        "426,D",
    )
    paths = lines(
        spark,
        "1A-2C:111,112,113,234,235",
        "1A-2X:111,112,113,234",
        "1B-2C:112,113,330,234,235",
        "1X-2C:113,234,235",
        "1X-2X:113,234",
        "2C-1A:235,234,113,112,111",
        "4Y-4D:401,426",
    )
    return RouteMap(
        side_files.parse_stations(stations).rows, side_files.parse_paths(paths).rows
    )


@pytest.fixture(scope="module")
def trips(spark):
    journeys = [
        ("one transfer", "08:03:40", "08:21:10", "1号线A", "2号线C"),
        (
            "saturday midnight",
            "2015-04-04 23:52",
            "2015-04-05 00:20",
            "2号线C",
            "1号线A",
        ),
        ("transfer at end", "08:00", "08:14", "1号线A", "2号线X"),
        ("transfer at start", "08:04", "08:12", "1号线X", "2号线C"),
        ("one interchange", "08:10", "08:13", "1号线X", "2号线X"),
        ("ring seam", "2015-04-03 09:00", "2015-04-03 09:09", "4号线Y", "4号线D"),
        ("double transfer", "08:00", "08:20", "1号线B", "2号线C"),
        ("in and out", "08:00", "08:02", "1号线A", "1号线A"),
        ("only the way back", "08:00", "08:02", "4号线D", "4号线Y"),
        ("nowhere", "08:00", "08:02", "1号线A", "9号线Z"),
    ]
    return frame(
        spark,
        TRIP_SCHEMA,
        [
            (i, card, at(start), at(end), *stations)
            for i, (card, start, end, *stations) in enumerate(journeys)
        ],
    )


def test_throughput_drops_trailing_transfer_and_keeps_leading_transfer(
    trips, route_map
):
    assert collect_sorted_rows(
        count_throughput(route_trips(trips, route_map).rows)
    ) == [
        ("0111", at("08:00"), "1号线A", 2, 0, 2),
        ("0111", at("2015-04-05 00:20"), "1号线A", 0, 1, 1),
        ("0112", at("08:00"), "1号线B", 1, 0, 1),
        ("0113", at("08:00"), "1号线X", 1, 0, 1),
        ("0113", at("08:10"), "1号线X", 1, 2, 3),
        ("0235", at("08:10"), "2号线C", 0, 1, 1),
        ("0235", at("08:20"), "2号线C", 0, 2, 2),
        ("0235", at("2015-04-04 23:50"), "2号线C", 1, 0, 1),
        ("0401", at("2015-04-03 09:00"), "4号线Y", 1, 0, 1),
        ("0426", at("2015-04-03 09:05"), "4号线D", 0, 1, 1),
    ]


@pytest.fixture(scope="module")
def boarded(spark, trips, route_map):
    """Board trips with headways of 7, 4 and 21 minutes by day type, giving expected waits of 4, 2 and 11."""
    sections = make_feed_df(
        spark,
        "metro_sections",
        [(line, direction, 0, 999, 1) for line in (1, 2, 4) for direction in (0, 1)],
    )
    slots = [
        f"{hour:02d}{minute},{headway}"
        for headway in (7, 4, 21)
        for hour in range(5, 24)
        for minute in ("00", "30")
    ]
    timetable = Timetable(
        sections, side_files.parse_headways(lines(spark, *slots), sections).rows
    )
    run_times = side_files.parse_run_times(
        lines(spark, "header", "all,A#B#2,B#X#4,X#C#2,Y#D#5")
    ).rows
    boardings, rejects = board_trips(
        trips, route_map, timetable, store=[*trips.columns, "path_id", *WAIT_COLUMNS]
    )
    return boardings, build_timed_paths(route_map, run_times), rejects


@pytest.mark.parametrize("broadcast", [True, False])
def test_timelines_include_waits_rides_and_all_transfer_types(
    boarded, broadcast, monkeypatch
):
    boardings, timed_paths, rejects = boarded
    monkeypatch.setattr(
        sizing, "BROADCAST_ROWS", timed_paths.nodes.count() - (not broadcast)
    )
    timed_paths = replace(timed_paths)
    assert timed_paths.is_small == broadcast
    points_by_card = {}
    for point in sorted(
        explode_timelines(collect_timelines(boardings, timed_paths)).rows.collect()
    ):
        points_by_card.setdefault(point.card_id, []).append(
            f"{point.bucket_ts:%H:%M} {point.station_key}:{point.rider_state}"
        )
    assert {card: ", ".join(points) for card, points in points_by_card.items()} == {
        "one transfer": "08:00 1A:2, 08:05 1A:0, 08:05 1B:0, 08:10 1X:0, 08:15 2X:0, 08:15 2C:0",
        "saturday midnight": "23:50 2C:3, 23:55 2C:3, 00:00 2C:1, 00:05 2X:1, 00:05 1X:1, 00:10 1B:1, 00:10 1A:1",
        "transfer at end": "08:00 1A:0, 08:05 1B:0, 08:10 1X:0, 08:10 2X:0",
        "transfer at start": "08:00 1X:0, 08:05 2X:0, 08:05 2C:0",
        "ring seam": "09:00 4Y:1, 09:05 4D:1",
        "double transfer": "08:00 1B:0, 08:05 1X:0, 08:10 3X:0, 08:15 2X:0, 08:15 2C:0",
    }
    assert dict(collect_sorted_rows(rejects, "card_id", "reason")) == {
        "in and out": "same_key",
        "nowhere": "unknown_station",
        "one interchange": "same_name",
        "only the way back": "no_path",
    }


def test_partial_load_counts_sum_to_full_aggregate(boarded):
    presence = materialize(expand_trips(*boarded[:2]))
    full_counts = collect_sorted_rows(count_load(presence))
    assert (len(full_counts), sum(sum(row[3:]) for row in full_counts)) == (22, 27)
    partials = (
        count_load(presence.where(predicate))
        for predicate in ("trip_id < 3", "trip_id >= 3")
    )
    assert (
        collect_sorted_rows(
            sum_partial_counts(
                *partials, keys=["station_id", "bucket_ts", "station_key"]
            )
        )
        == full_counts
    )


def test_duplicate_stop_decrements_stop_counter(spark):
    stops = side_files.parse_route_stops(lines(spark, "10221,1:P,Q,P,R")).rows
    assert collect_sorted_rows(stops, "stop_name", "stop_no") == [
        ("P", 1),
        ("Q", 2),
        ("R", 2),
    ]


def test_arrival_links_to_latest_departure_from_previous_stop(spark):
    events = [
        ("P", "进站", "上行", "07:59:00"),  # before any departure
        ("P", "出站", "上行", "08:00:00"),  # superseded departure
        ("P", "出站", "上行", "08:00:30"),
        ("Z", "出站", "上行", "08:01:00"),  # unknown stop
        ("Q", "进站", "上行", "08:03:00"),
        ("Q", "进站", "上行", "08:03:20"),  # repeated arrival
        ("Q", "出站", "上行", "08:04:00"),
        ("S", "进站", "上行", "08:09:00"),  # skipped stop
        ("Q", "进站", "下行", "08:10:00"),  # expected stop number, wrong direction
        ("S", "出站", "下行", "08:15:00"),
        ("R", "进站", "下行", "08:19:00"),
    ]
    raw_events = make_feed_df(
        spark,
        "bus_events",
        [
            ("v1", line, *fields, at(time))
            for line in ("10450", "7")
            for *fields, time in events
        ],
    )
    stops = side_files.parse_route_stops(
        lines(spark, "10450,1:P,Q,R,S", "10450,2:S,R,Q,P", "7,1:P,Q")
    ).rows
    links = make_links(
        with_stop_no(
            filter_lines(validate_bus_events(raw_events).rows, ["10450"]), stops
        )
    )
    assert collect_sorted_rows(
        links,
        "direction",
        "from_no",
        "from_stop",
        "to_stop",
        "depart_ts",
        "link_seconds",
    ) == [
        (1, 1, "P", "Q", at("08:00:30"), 150),
        (1, 1, "P", "Q", at("08:00:30"), 170),
        (2, 1, "S", "R", at("08:15"), 240),
    ]


def segment_pings(spark, pings):
    return build_segments(
        validate_pings(
            make_feed_df(spark, "taxi_pings", [(*ping, "0") for ping in pings])
        ).rows
    )


def test_segments_close_on_state_change_and_retain_samples_across_gaps(spark):
    pings = [
        ("t1", at("08:00:10"), 1, 121.455, 31.215, 20),
        ("t1", at("08:01"), 1, 121.455, 31.215, 40),
        ("t1", at("08:02"), 0, 121.455, 31.215, 10),  # pickup
        (
            "t1",
            at("08:03"),
            0,
            121.485,
            31.245,
            300,
        ),  # moves north-east; speed too high to be sampled
        ("t1", at("08:06"), 0, 121.485, 31.215, 50),  # next five-minute bucket
        ("t1", at("10:04"), 0, 121.455, 31.215, 99),  # after a reporting gap
        (
            "t1",
            at("11:01"),
            1,
            121.455,
            31.215,
            30,
        ),  # same five-minute slot in a different hour
        ("t1", at("11:02"), 1, 121.455, 31.215, 30),  # segment stays open
        ("t2", at("08:01"), 1, 121.455, 31.215, 80),
        ("t2", at("08:04"), 1, 121.485, 31.215, 60),
    ]
    segments = materialize(segment_pings(spark, pings).drop("segment_no"))
    assert collect_sorted_rows(segments) == [
        (2, "t1", at("08:00"), 1, 1, 0, 48, 40, 0, 30.0),
        (3, "t1", at("08:00"), 0, 0, 0, 48, 40, 3, 10.0),
        (4, "t1", at("08:00"), 0, 0, 0, 49, 41, 8, None),
        (6, "t1", at("10:00"), 0, 0, 1, 48, 40, 0, 50.0),
        (9, "t2", at("08:00"), 1, 0, 0, 48, 40, 4, 80.0),
    ]
    busiest_cell = collect_sorted_rows(cell_stats(segments))[0]
    assert busiest_cell == (
        48,
        40,
        at("08:00"),
        121.455,
        31.215,
        2,
        2,
        1,
        0,
        40.0,
        1,
        0,
        0,
        1,
        1,
        0,
        0,
        0,
        0,
    )


def test_parked_detection_requires_low_initial_speed(spark):
    times = [at("00:00") + timedelta(seconds=10 * n) for n in range(800)]
    initial_speeds = {"slow": 0, "moving": 10}
    pings = [
        (taxi, ts, 1, 121, 31, speed * (ts == times[0]))
        for taxi, speed in initial_speeds.items()
        for ts in times
    ]
    assert collect_sorted_rows(
        segment_pings(spark, pings).groupBy("taxi_id").count()
    ) == [("moving", 26), ("slow", 23)]


def test_cell_boundaries_use_float32_precision(spark):
    degrees = np.unique(
        120 + 0.03 * np.arange(-40, 40)[:, None] + 1e-6 * np.arange(-5, 6)
    )
    expected = np.trunc(
        np.trunc((degrees.astype("f4") - np.float32(120)) * np.float32(10000)).astype(
            float
        )
        / 300
    )
    positions = frame(spark, "lon double", [(lon,) for lon in degrees])
    cell = geo.grid_cell("lon", 120)
    actual = collect_sorted_rows(
        positions.selectExpr(
            "lon", cell, geo.cell_from_centre(geo.cell_centre(cell, 120), 120)
        )
    )
    assert [row[1:] for row in actual] == list(zip(expected, expected))
    assert (expected != np.trunc(np.trunc((degrees - 120) * 10000) / 300)).any()


def test_early_hours_clamp_to_first_service_hour_and_pre_epoch_buckets_round_down(
    spark,
):
    times = frame(
        spark,
        "ts timestamp_ntz",
        [(at("00:45"),), (at("04:10"),), (at("1969-12-27 23:59:59"),)],
    )
    assert collect_sorted_rows(
        times.selectExpr(
            clock.service_slot("ts"), clock.day_class("ts"), clock.time_bucket("ts")
        )
    ) == [
        ("0500", 1, at("04:10")),
        ("0530", 1, at("00:45")),
        ("2330", 6, at("1969-12-27 23:55")),
    ]
