"""Test that models recover known patterns from small synthetic datasets containing outliers."""

from datetime import timedelta

import pytest

from tests.support import frame, collect_sorted_rows
from wayfare.models import BACKTEST_CUTOFF
from wayfare.models.demand import backtest_station_entries
from wayfare.models.destinations import backtest_destinations
from wayfare.models.durations import backtest_link_times, backtest_ride_times
from wayfare.models.segmentation import segment_by_shares
from wayfare.operators.bus.links import LINK_SCHEMA
from wayfare.operators.taxi.market import estimate_cell_taxis, estimate_heavy_flows


def time_from_cutoff(day, hour):
    """Return the timestamp at the given offset from the backtest cutoff, which is a Monday."""
    return BACKTEST_CUTOFF + timedelta(days=day, hours=hour)


def test_forecast_recovers_weekday_peak_per_station(spark):
    peaks = [
        (station, time_from_cutoff(day, hour), 100)
        for station, hour in (("0111", 8), ("0112", 18))
        for day in range(-7, -2)
    ]
    outliers = [
        ("0111", time_from_cutoff(-1, 13), 500),
        ("0113", time_from_cutoff(-9000, 0), 7),
        ("0114", time_from_cutoff(0, 8), 9),
    ]
    throughput = frame(
        spark,
        "station_id string, bucket_ts timestamp_ntz, entries bigint",
        peaks + outliers,
    )
    forecast = collect_sorted_rows(
        backtest_station_entries(throughput, BACKTEST_CUTOFF)
    )
    assert len(forecast) == 2 * 48
    for station, hour_ts, _, _, predicted in forecast:
        assert predicted == pytest.approx(
            100 * ((station, hour_ts.hour) in (("0111", 8), ("0112", 18))), abs=2
        )


def test_link_times_depend_on_stop_pair_and_hour_and_ignore_outliers(spark):
    typical_seconds = {
        (to_stop, hour): seconds * peak_factor
        for to_stop, seconds in (("Q", 60), ("R", 300))
        for hour, peak_factor in ((8, 2), (12, 1))
    }
    train_rows = [
        (to_stop, time_from_cutoff(-3, hour), seconds)
        for (to_stop, hour), seconds in typical_seconds.items()
    ] * 40
    outliers = [
        ("Q", time_from_cutoff(-4, 8), 90_000),
        ("R", time_from_cutoff(-4, 12), 0),
    ] * 3 + [("Q", time_from_cutoff(-3, 8), 10**6)] * 99
    test_rows = [
        (to_stop, time_from_cutoff(0, hour), seconds)
        for (to_stop, hour), seconds in typical_seconds.items()
    ] + [("new", time_from_cutoff(0, 3), 5)]
    links = frame(
        spark,
        LINK_SCHEMA,
        [
            (n, "7", "v", 1, 1, "P", *link)
            for n, link in enumerate(train_rows + outliers + test_rows)
        ],
    )
    *seen_predictions, unseen_prediction = [
        row[-1]
        for row in collect_sorted_rows(backtest_link_times(links, BACKTEST_CUTOFF))
    ]
    assert (
        seen_predictions == pytest.approx(list(typical_seconds.values()), rel=0.03)
        and 60 <= unseen_prediction <= 600
    )


def test_ride_times_increase_with_distance_and_stay_finite_at_extremes(spark):
    schema = (
        "ride_id bigint, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, ride_seconds bigint, dropoff_lat double, "
        "dropoff_lon double, pickup_lon double, pickup_lat double, from_x int, from_y int"
    )
    rides = [(-3, 200 * km, 31 + km / 111.2) for km in range(1, 21)] * 3 + [
        (-3, 0, 31),
        (-3, 30, -90),
    ]
    rides += [(0, 0, 31 + 6.5 / 111.2), (0, 0, 90), (0, 0, 31)]
    rows = [
        (
            n,
            time_from_cutoff(day, 9),
            time_from_cutoff(day, 11),
            *ride,
            121,
            121,
            31,
            0,
            0,
        )
        for n, (day, *ride) in enumerate(rides)
    ]
    typical_seconds, extreme_distance_seconds, zero_distance_seconds = [
        row[-1]
        for row in collect_sorted_rows(
            backtest_ride_times(frame(spark, schema, rows), BACKTEST_CUTOFF)
        )
    ]
    assert (
        typical_seconds == pytest.approx(1300, rel=0.03)
        and 0 < zero_distance_seconds < 60
        and 0 < extreme_distance_seconds < 1e7
    )


def test_destination_prediction_falls_back_from_card_to_station_to_network(spark):
    train_trips = [
        ("a", "0111", "0113"),
        ("b", "0111", "0112"),
        ("c", "0111", "0112"),
        ("d", "0112", "0111"),
    ]
    expected_exits = {
        ("a", "0111"): "0113",  # Most frequent exit for this card and entry station
        (
            "a",
            "0234",
        ): "0111",  # Return trip, entering on another line of the same interchange
        ("new", "0111"): "0112",  # Most frequent exit for this entry station
        ("new", "0999"): "0112",  # Most frequent exit across the network
    }
    rows = [
        (*trip, time_from_cutoff(-3, 8), time_from_cutoff(-3, 9))
        for trip in train_trips
    ]
    rows += [
        ("a", "0111", "0555", time_from_cutoff(-1, 23), time_from_cutoff(0, 1))
    ] * 5
    rows += [
        (*entry, "0777", time_from_cutoff(0, 8), time_from_cutoff(0, 9))
        for entry in expected_exits
    ]
    schema = "trip_id bigint, card_id string, entry_id string, exit_id string, in_ts timestamp_ntz, out_ts timestamp_ntz"
    trips = frame(spark, schema, [(n, *row) for n, row in enumerate(rows)])
    stations = frame(
        spark,
        "station_id string, bare_name string",
        [("0111", "A"), ("0113", "X"), ("0234", "X")],
    )
    predictions = collect_sorted_rows(
        backtest_destinations(trips, stations, BACKTEST_CUTOFF)
    )
    assert [row[-1] for row in predictions] == list(expected_exits.values())


@pytest.mark.parametrize("corners", [[0.0, 0.25, 0.5, 0.75, 1.0], [0.5]])
def test_segmentation_recovers_clusters_regardless_of_partitioning(spark, corners):
    shares = [
        abs(centre - step / 1000)
        for centre in corners
        for step in range(3 * (len(corners) > 1) + 1)
    ] * 5
    cards = frame(
        spark, "early double, late double", [(share, 1 - share) for share in shares]
    )
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(segment_by_shares(cards.repartition(n), ["early", "late"]))
        for n in (1, 3)
    )
    assert single_partition_rows == multi_partition_rows
    centre_segment_pairs = {
        (round(4 * early), segment) for early, _, segment in single_partition_rows
    }
    assert (
        len(centre_segment_pairs)
        == len({segment for _, segment in centre_segment_pairs})
        == len(corners)
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    to_x_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 ELSE int(id) END AS to_x"
    rides = spark.range(60_000, numPartitions=3).selectExpr(
        "-4000 AS from_x", "0 AS from_y", to_x_expr, "0 AS to_y"
    )
    assert collect_sorted_rows(estimate_heavy_flows(rides)) == [
        (-4000, 0, -1, 0, pytest.approx(300, abs=60), 60_000)
    ]


def test_approx_taxi_count_is_within_tolerance_for_high_cardinality_cell(spark):
    pings = spark.range(100_000).selectExpr(
        "string(id % 40000) AS taxi_id",
        "0 AS cell_x",
        "0 AS cell_y",
        "DATE '2024-03-01' AS ts",
    )
    assert collect_sorted_rows(estimate_cell_taxis(pings), "pings", "approx_taxis") == [
        (100_000, pytest.approx(40_000, rel=0.04))
    ]
