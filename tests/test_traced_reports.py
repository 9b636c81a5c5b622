"""Tests for reports on small synthetic inputs, with hand-computed expected rows."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import at, frame, collect_sorted_rows
from tests.town import write_tables
from wayfare.cli import get_all_jobs
from wayfare.functions.columns import derive
from wayfare.incremental.station_load import LoadStore, write_partial_loads
from wayfare.operators.bus.service import peak_fleet
from wayfare.operators.metro.counts import count_load
from wayfare.operators.metro.riders import TRAVEL_SHARES, travel_time_shares
from wayfare.operators.metro.timelines import expand_trips
from wayfare.plans.metro.data import MetroData

# Stations A, B and C on one line, 2 and 30 minutes apart, with a train every 6 minutes from 08:00 to 08:30.
METRO_LINE_TABLES = {
    "metro_stations": list(enumerate(["id,name", "111,A", "112,B", "113,C"], 1)),
    "metro_paths": [(1, "1A-1C:111,112,113"), (2, "1A-1B:111,112")],
    "metro_run_times": [(1, "header"), (2, "1,A#B#2,B#C#30")],
    "metro_headways": [(1, "0800,6")],
    "metro_sections": [(1, 1, 0, 111, 113, 101)],
}
HUNDREDTH_DEGREE_KM = 1.11194927


def run(spark, data_dir, job_name, side_files=None, **feeds):
    feeds_with_seq = {
        name: [(seq, *row) for seq, row in enumerate(rows)]
        for name, rows in feeds.items()
    }
    return get_all_jobs()[job_name](
        spark, write_tables(data_dir, (side_files or {}) | feeds_with_seq)
    )


def trip(card, start, origin, end, dest, fare=3):
    return [
        (card, at(start), f"1号线{origin}", "地铁", Decimal(0)),
        (card, at(end), f"1号线{dest}", "地铁", Decimal(fare)),
    ]


# (time, free flag, latitude offset in 0.01 degrees). The fifth ping is a GPS jump; the last follows a one-hour gap.
TRACK = [
    ("08:00", 0, 0),
    ("08:01", 1, 1),
    ("08:03", 0, 2),
    ("08:06", None, 4),
    ("08:07", 0, 90),
    ("08:11", 1, 91),
]
TRACK += [("08:12", 0, 91), ("09:12", 1, 92)]
PINGS = [
    ("t", at(time), flag, 121.0, 31 + lat_offset / 100, 30.0, "0")
    for time, flag, lat_offset in TRACK
]


def test_shifts_aggregate_steps_by_starting_flag_and_skip_gps_jumps(spark, tmp_path):
    expected_km = [
        pytest.approx(steps * HUNDREDTH_DEGREE_KM) for steps in (1 + 2 + 1, 1)
    ]
    assert collect_sorted_rows(
        run(spark, tmp_path, "taxi_shifts", taxi_pings=PINGS)
    ) == [
        (
            0,
            "t",
            at("08:00"),
            at("08:12"),
            7,
            60 + 180 + 60 + 240,
            120 + 60,
            *expected_km,
            0.75,
        ),
        (7, "t", at("09:12"), at("09:12"), 1, 0, 0, 0, 0, None),
    ]


def test_rides_include_only_occupied_intervals_strictly_within_a_shift(spark, tmp_path):
    assert collect_sorted_rows(
        run(spark, tmp_path, "taxi_rides", taxi_pings=PINGS)
    ) == [
        (
            2,
            "t",
            0,
            at("08:03"),
            121,
            31.02,
            at("08:11"),
            121,
            31.91,
            480,
            pytest.approx(3 * HUNDREDTH_DEGREE_KM),
        )
    ]


BUS_ROUTE_TABLES = {"bus_routes": [(1, "7,1:P,Q,R")]}
REPORTS = [
    *[
        ("08:00:00", "P", "出站"),
        ("08:05:00", "Q", "进站"),
        ("08:05:10", "Q", "进站"),
        ("08:05:30", "Q", "出站"),
    ],
    *[
        ("08:09:00", "R", "进站"),
        ("08:30:00", "Q", "进站"),
        ("08:30:15", "Q", "出站"),
        ("09:30:15", "Q", "出站"),
    ],
]
EVENTS = [
    ("v", "7", stop, event_type, "上行", at(time)) for time, stop, event_type in REPORTS
]


def test_dwell_time_spans_first_arrival_to_last_departure(spark, tmp_path):
    assert collect_sorted_rows(
        run(spark, tmp_path, "bus_dwell_times", BUS_ROUTE_TABLES, bus_events=EVENTS)
    ) == [
        ("7", 1, "P", 1, 0, None, None),
        ("7", 1, "Q", 3, 2, 22.5, 30),
        ("7", 1, "R", 1, 0, None, None),
    ]


def test_bus_run_ends_on_return_to_earlier_stop_or_inactivity_gap(spark, tmp_path):
    assert collect_sorted_rows(
        run(spark, tmp_path, "bus_runs", BUS_ROUTE_TABLES, bus_events=EVENTS)
    ) == [
        (0, "7", "v", 1, at("08:00"), 540, 3, True),
        (5, "7", "v", 1, at("08:30"), 15, 1, False),
        (7, "7", "v", 1, at("09:30:15"), 0, 1, False),
    ]


def test_peak_fleet_detects_short_overlaps_and_splits_hours_at_midnight(spark):
    runs = [
        ("1", "a", "08:00:30", 210),
        ("1", "b", "08:01:00", 210),
        ("1", "b", "08:04:30", 0),
    ]
    runs += [
        ("2", "a", "23:30:00", 5400),
        ("3", "a", "08:00:00", 60),
        ("3", "a", "08:01:00", 300),
    ]
    schema = (
        "line_id string, vehicle_id string, start_ts timestamp_ntz, run_seconds bigint"
    )
    assert collect_sorted_rows(
        peak_fleet(
            frame(
                spark,
                schema,
                [(*bus, at(start), duration) for *bus, start, duration in runs],
            )
        )
    ) == [
        ("1", date(2015, 4, 1), 2, at("08:01"), 420 / 3600),
        ("2", date(2015, 4, 1), 1, at("23:30"), 0.5),
        ("2", date(2015, 4, 2), 1, at("2015-04-02 00:00"), 1),
        ("3", date(2015, 4, 1), 1, at("08:00"), 0.1),
    ]


def test_journey_includes_legs_within_30_minutes_of_latest_leg_end(spark, tmp_path):
    bus_taps = [
        ("c", at(time), "45路", "公交", Decimal(2))
        for time in ("07:30", "07:30", "08:10", "09:10", "09:40:01")
    ]
    taps = bus_taps + trip("c", "08:00", "A", "08:40", "C")
    assert collect_sorted_rows(
        run(spark, tmp_path, "multimodal_journeys", card_taps=taps)
    ) == [
        (0, "c", at("07:30"), at("09:10"), 1, 3, "BMBB"),
        (4, "c", at("09:40:01"), at("09:40:01"), 0, 1, "B"),
    ]


def test_revenue_counts_every_paired_trip_with_or_without_a_path(spark, tmp_path):
    trips = [
        ("A", "C", 4),
        ("A", "C", 4),
        ("A", "C", 3),
        ("A", "C", 9),
        ("C", "A", 2),
        ("C", "A", 5),
        ("A", "A", 1),
    ]
    trips += [("?", "A", 7)]
    taps = [
        tap
        for card, (a, b, fare) in enumerate(trips)
        for tap in trip(str(card), "08:00", a, "09:00", b, fare)
    ]
    assert collect_sorted_rows(
        run(spark, tmp_path, "metro_fare_audit", card_taps=taps)
    ) == [
        ("1?", "1A", 7, 1, 7, 0, 0),
        ("1A", "1A", 1, 1, 1, 0, 0),
        ("1A", "1C", 4, 4, 20, 1, 1),
        ("1C", "1A", 5, 2, 7, 1, 0),
    ]


def test_train_loads_average_riders_per_train_in_each_half_hour(spark, tmp_path):
    """Riders wait 3 minutes, so the last one leaves A at 08:29 and B at 08:31, after the timetable ends."""
    taps = trip("a", "08:00", "A", "09:00", "C") + trip("b", "08:10", "A", "09:00", "B")
    taps += trip("c", "08:26", "A", "09:09", "C")
    assert collect_sorted_rows(
        run(spark, tmp_path, "metro_train_loads", METRO_LINE_TABLES, card_taps=taps)
    ) == [
        ("0111", "0112", at("08:00"), 3, 6, 0.6),
        ("0112", "0113", at("08:00"), 1, 6, 0.2),
        ("0112", "0113", at("08:30"), 1, None, None),
    ]


def test_travel_periods_have_exclusive_upper_bounds(spark):
    starts = [
        "00:00",
        "09:59:59",
        "10:00",
        "15:59:59",
        "16:00",
        "19:59:59",
        "20:00",
        "2015-04-03 23:59:59",
    ]
    starts += ["2015-04-04 00:00", "2015-04-05 23:59:59"]
    trips_df = frame(
        spark, "card_id bigint, in_ts timestamp_ntz", list(enumerate(map(at, starts)))
    )
    periods = [
        shares.index(1)
        for _, *shares in collect_sorted_rows(
            travel_time_shares(trips_df), "card_id", *TRAVEL_SHARES
        )
    ]
    assert periods == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


def test_partial_loads_merge_into_total_exactly_once(spark, tmp_path):
    taps = [
        (card + 100 * is_exit, *tap)
        for card in range(20)
        for is_exit, tap in enumerate(
            trip(str(card), "08:00" if card else "08:04", "A", "08:30", "B")
        )
    ]
    metro = MetroData(
        spark, write_tables(tmp_path / "in", METRO_LINE_TABLES | {"card_taps": taps})
    )
    load = count_load(
        expand_trips(derive(metro.boardings, share="trip_id % 18"), metro.timed_paths),
        apart=["share"],
    )
    partials = write_partial_loads(load, str(tmp_path / "partials"), "share")
    store = LoadStore(spark, str(tmp_path))
    for shard_ids in (range(9), range(6, 18), [0]):
        store.merge(
            {name: path for name, path in partials.items() if int(name) in shard_ids}
        )
    assert collect_sorted_rows(store.table.read()) == [
        ("0111", at("08:00"), "1A", 19, 0, 1, 0, 18),
        ("0111", at("08:05"), "1A", 1, 0, 0, 0, 1),
        ("0112", at("08:05"), "1B", 20, 0, 0, 0, 18),
    ]


def test_each_lookup_miss_type_is_reported_with_trip_counts(spark, tmp_path):
    paths = ["1A-1C:111,112,113", "1A-1B:111,199,199,112", "1C-1A:113,112,111"]
    side_files = METRO_LINE_TABLES | {
        "metro_paths": list(enumerate(paths, 1)),
        "metro_run_times": [(2, "1,A#B#2")],
    }
    trips = [
        ("08:00", "A", "C"),
        ("08:10", "A", "C"),
        ("09:00", "A", "C"),
        ("08:01", "A", "B"),
        ("08:02", "C", "A"),
    ]
    trips += [("08:03", "B", "C"), ("08:04", "X", "Y"), ("08:05", "X", "X")]
    taps = [
        tap
        for card, (start, a, b) in enumerate(trips)
        for tap in trip(str(card), start, a, "10:00", b)
    ]
    assert collect_sorted_rows(
        run(spark, tmp_path, "metro_lookup_misses", side_files, card_taps=taps)
    ) == [
        ("no_headway", "1,0900,101", 1, at("09:00"), at("09:00")),
        ("no_path", "1B-1C", 1, at("08:03"), at("08:03")),
        ("no_run_time", "0112-0113", 2, at("08:00"), at("08:10")),
        ("no_section", "0113,1", 1, at("08:02"), at("08:02")),
        ("unknown_id", "0199", 1, at("08:01"), at("08:01")),
        ("unknown_station", "1X", 1, at("08:04"), at("08:04")),
        ("unknown_station", "1Y", 1, at("08:04"), at("08:04")),
    ]


def test_unknown_id_is_reported_for_single_station_path(spark, tmp_path):
    side_files = METRO_LINE_TABLES | {
        "metro_paths": [(1, "1A-1B:199"), (2, "1A-1C:111")]
    }
    taps = trip("1", "08:00", "A", "08:09", "B") + trip("2", "08:01", "A", "08:40", "C")
    misses_df = run(spark, tmp_path, "metro_lookup_misses", side_files, card_taps=taps)
    assert collect_sorted_rows(misses_df) == [
        ("unknown_id", "0199", 1, at("08:00"), at("08:00"))
    ]


def test_malformed_side_file_lines_and_cells_are_reported(spark, tmp_path):
    malformed_tables = {
        "metro_stations": [(1, "id,name"), (2, "11,A"), (3, "111,A")],
        "metro_run_times": [(1, "x,y"), (2, "label,A#B#2,,A#B")],
        "metro_headways": [(1, "800,6,6"), (2, "0800,x"), (115, "0830,6,6,junk")],
        "metro_sections": [(1, 1, 0, 111, 113, 101), (2, 1, 1, 111, 113, 102)],
        "bus_routes": [(1, ""), (2, "7,1:P,Q")],
    }
    assert collect_sorted_rows(
        run(spark, tmp_path, "side_file_faults", METRO_LINE_TABLES | malformed_tables)
    ) == [
        ("bus_routes", 1, 0, "bad_line", ""),
        ("metro_headways", 1, 0, "bad_line", "800,6,6"),
        ("metro_headways", 2, 2, "bad_cell", "x"),
        ("metro_headways", 2, 3, "bad_cell", ""),
        ("metro_headways", 115, 0, "surplus_line", "0830,6,6,junk"),
        ("metro_run_times", 2, 4, "bad_cell", "A#B"),
        ("metro_stations", 2, 0, "bad_line", "11,A"),
    ]
