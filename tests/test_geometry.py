import random
from datetime import timedelta
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.event_log import logged_work
from tests.support import assert_same_rows, at, frame, collect_sorted_rows, run_sql
from tests.town import write_tables
from wayfare.models.usual_routes import learn_routes
from wayfare.operators.taxi import nearest
from wayfare.operators.taxi.nearest import find_nearest_vacant
from wayfare.operators.taxi.simplify import simplify_polyline
from wayfare.plans.taxi.data import TaxiData
from wayfare.plans.taxi.reports import taxi_route_clusters, taxi_track_simplify
from wayfare.session import using_settings


def max_distance_from_segment(points):
    start, chord = points[0], points[-1] - points[0]
    projection = np.clip(((points - start) / chord).real, 0, 1) if chord else 0
    return np.abs(points - start - projection * chord).max()


def brute_force_min_points(points, tolerance):
    min_points = [1]
    for end in range(1, len(points)):
        starts = sorted(range(end), key=min_points.__getitem__)
        min_points.append(
            1
            + min_points[
                next(
                    s
                    for s in starts
                    if max_distance_from_segment(points[s : end + 1]) <= tolerance
                )
            ]
        )
    return min_points[-1]


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-4, 4), st.integers(-4, 4), st.integers(0, 9)),
        min_size=1,
        max_size=25,
    )
)
def test_simplify_polyline_retains_minimum_number_of_points(moves):
    points = np.cumsum([complex(east, north) for east, north, _ in moves])
    tolerance = np.e
    is_anchor = np.array([anchor_sample == 9 for *_, anchor_sample in moves])
    retained_indices = simplify_polyline(points, is_anchor, tolerance)
    anchors = sorted({0, len(points) - 1, *np.flatnonzero(is_anchor)})
    assert set(anchors) <= set(retained_indices)
    assert all(
        max_distance_from_segment(points[a : b + 1]) <= tolerance
        for a, b in pairwise(retained_indices)
    )
    assert len(retained_indices) == 1 + sum(
        brute_force_min_points(points[a : b + 1], tolerance) - 1
        for a, b in pairwise(anchors)
    )


def test_simplified_tracks_stay_within_tolerance_across_slices_and_batches(
    slicing_spark, town
):
    with using_settings(
        slicing_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        simplified = taxi_track_simplify(slicing_spark, town).toArrow()
    pings = run_sql("FROM taxi_steps ORDER BY taxi_id, point_no", town)
    retained_seqs = set(simplified["seq"].to_pylist())
    min_points = 0
    assert_same_rows(
        simplified,
        pings.select(simplified.column_names).filter(
            pa.array(np.isin(pings["seq"], list(retained_seqs)))
        ),
    )
    for _, shift in groupby(pings.to_pylist(), key=lambda ping: ping["shift_id"]):
        shift = list(shift)
        points = np.array(
            [complex(ping["lon"] * 96_000, ping["lat"] * 111_000) for ping in shift]
        )
        flag_change_indices = [
            i
            for i, ping in enumerate(shift)
            if ping["free_flag"] != ping["flag_before"]
        ]
        anchors = sorted({0, len(shift) - 1, *flag_change_indices})
        retained_indices = [
            i for i, ping in enumerate(shift) if ping["seq"] in retained_seqs
        ]
        assert set(anchors) <= set(retained_indices)
        assert all(
            max_distance_from_segment(points[a : b + 1]) <= 50
            for a, b in pairwise(retained_indices)
        )
        min_points += 1 + sum(
            brute_force_min_points(points[a : b + 1], 50) - 1
            for a, b in pairwise(anchors)
        )
    assert len(retained_seqs) <= 1.1 * min_points


def write_ping_table(data_dir, pings):
    return write_tables(
        data_dir,
        {"taxi_pings": [(seq, *ping, 30, "0") for seq, ping in enumerate(pings)]},
    )


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_long_shifts_retain_no_extra_pings_at_chunk_or_slice_boundaries(
    request, session, tmp_path
):
    """One taxi is parked with two metres of jitter; the other moves slowly east and then north."""
    rng = np.random.default_rng(0)
    indices = np.arange(10_000)
    tracks = {
        "parked": rng.uniform(-2, 2, (10_000, 2)).view(complex).ravel(),
        "turning": np.minimum(indices[:5000], 2047)
        + 1j * np.maximum(indices[:5000] - 2047, 0),
    }
    pings = [
        (
            taxi_id,
            at("00:00") + timedelta(seconds=10 * i),
            1,
            121 + point.real / 96_000,
            31 + point.imag / 111_000,
        )
        for taxi_id, points in tracks.items()
        for i, point in enumerate(points)
    ]
    retained_rows = collect_sorted_rows(
        taxi_track_simplify(
            request.getfixturevalue(session), write_ping_table(tmp_path, pings)
        ),
        "seq",
    )
    assert (
        retained_rows[:3] == [(0,), (9999,), (10_000,)]
        and retained_rows[-1] == (14_999,)
        and len(retained_rows) <= 6
    )
    turning_indices = [seq - 10_000 for (seq,) in retained_rows[2:]]
    assert all(
        max_distance_from_segment(tracks["turning"][a : b + 1]) <= 50
        for a, b in pairwise(turning_indices)
    )


def test_slicing_long_track_does_not_change_retained_pings(
    spark, slicing_spark, tmp_path
):
    random_walk = np.cumsum(
        np.random.default_rng(0).normal(0, 8e-5, (9000, 2)), axis=0
    ) + (121, 31)
    data_dir = write_ping_table(
        tmp_path,
        [
            ("a", at("00:00") + timedelta(seconds=n), 1, *position)
            for n, position in enumerate(random_walk)
        ],
    )
    assert collect_sorted_rows(
        taxi_track_simplify(spark, data_dir), "seq"
    ) == collect_sorted_rows(taxi_track_simplify(slicing_spark, data_dir), "seq")


def test_nearest_vacant_excludes_own_id_in_dense_bin_with_shared_ids(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(6)
    taxi_ids = ["shared"] * 300 + ["also shared"] * 200 + ["a", "b"] * 5
    pings = [
        (
            taxi_id,
            at("08:00") + timedelta(seconds=rng.randrange(50)),
            rng.randrange(2),
            rng.gauss(121, 0.001),
            31.0,
        )
        for taxi_id in taxi_ids
    ]
    monkeypatch.setattr(nearest, "_PINGS_PER_SALT", 20)
    taxi = TaxiData(spark, data_dir := write_ping_table(tmp_path, pings))
    assert_same_rows(
        find_nearest_vacant(taxi.rides, taxi.pings, crowd=100),
        run_sql("FROM nearest_vacant_taxi", data_dir),
    )


def test_expanding_search_is_exact_in_dense_bins_at_pole_and_across_antimeridian(
    spark, tmp_path
):
    rng = random.Random(2)
    position_samplers = [
        lambda: (121 + rng.gauss(0, 0.002), 31 + rng.gauss(0, 0.002)),
        lambda: (121 + rng.gauss(0, 0.03), 31 + rng.gauss(0, 0.03)),
        lambda: (rng.choice([-1, 1]) * rng.uniform(179.99, 180), rng.uniform(0, 0.2)),
        lambda: (rng.uniform(-180, 180), rng.uniform(89.97, 90)),
        lambda: (0, 0),
    ]
    pings = [
        (
            f"t{rng.randrange(12)}",
            at("23:58") + timedelta(seconds=10 * rng.randrange(25)),
            rng.randrange(2),
            *sample_position(),
        )
        for sample_position in position_samplers * 150
    ]
    data_dir = write_ping_table(tmp_path, pings)
    taxi = TaxiData(spark, data_dir)
    assert_same_rows(
        find_nearest_vacant(taxi.rides, taxi.pings, crowd=4),
        run_sql("FROM nearest_vacant_taxi", data_dir),
    )


def test_dense_bin_search_does_not_reshuffle_pings(spark, tmp_path):
    rng, metrics = random.Random(3), {}
    pings = [
        (
            f"t{n % 60}",
            at("08:00") + timedelta(seconds=n // 20),
            int(n // 60 != 5),
            rng.gauss(121, 0.001),
            31.0,
        )
        for n in range(1200)
    ]
    taxi = TaxiData(spark, data_dir := write_ping_table(tmp_path, pings))
    for density_threshold in (10, 10_000):
        with logged_work(spark, tmp_path / str(density_threshold)) as metrics[
            density_threshold
        ]:
            actual = find_nearest_vacant(
                taxi.rides, taxi.pings, crowd=density_threshold
            ).toArrow()
        assert_same_rows(actual, run_sql("FROM nearest_vacant_taxi", data_dir))
    assert (metrics[10].shuffled, metrics[10].written) == (
        metrics[10_000].shuffled,
        metrics[10_000].written,
    )


def test_route_clustering_learns_two_usual_routes_and_flags_detour(spark, tmp_path):
    waypoints = {
        "east": [(0, 0), (6, 0), (6, 6)],
        "north": [(0, 0), (0, 6), (6, 6)],
        "rare": [(0, 0), (0, -6)],
    }
    waypoints |= {
        "detour": [(0, 0), (-6, -6), (-6, -9), (6, 6)],
        "jump": [(0, 0), (900, 0), (6, 6)],
    }
    rng, pings = random.Random(4), []
    for ride_index, route_type in enumerate(
        ["east"] * 12 + ["north"] * 6 + ["detour", "jump", "rare"]
    ):
        path = [
            complex(*waypoint) + complex(rng.random(), rng.random())
            for waypoint in waypoints[route_type]
        ]
        track = [
            path[0],
            *(point for a, b in pairwise(path) for point in np.linspace(a, b, 10)),
        ]
        for step, point in enumerate(track):
            is_vacant = int(step in (0, len(track) - 1))
            position = (120.91 + point.real / 100, 30.61 + point.imag / 100)
            pings.append(
                (
                    f"{route_type} {ride_index}",
                    at("08:00") + timedelta(minutes=step),
                    is_vacant,
                    *position,
                )
            )
    rides = collect_sorted_rows(
        taxi_route_clusters(spark, write_ping_table(tmp_path, pings)),
        "taxi_id",
        "verdict",
        "route_no",
    )
    assert len(rides) == 21
    assert {
        (taxi_id.split()[0], verdict, route_no if verdict == "usual" else None)
        for taxi_id, verdict, route_no in rides
    } == {
        ("east", "usual", 1),
        ("north", "usual", 2),
        ("detour", "off_route", None),
        ("jump", "bad_track", None),
        ("rare", "no_usual_route", None),
    }


def test_learns_majority_route_on_bin_boundaries_despite_denser_outlier_bins(spark):
    boundary_shapes = [
        shape for shape in product((0.04, 0.06), repeat=4) for _ in range(5)
    ]
    outlier_shapes = [
        (0.3 * x, 0.3 * y, -0.3, 0.0)
        for x, y in product((-1, 0, 1), (-1, 1))
        for _ in range(6)
    ]
    schema = "bow_lon double, bow_lat double, twist_lon double, twist_lat double"
    shapes = frame(spark, schema, boundary_shapes + outlier_shapes).selectExpr(
        "*", "0 AS from_x", "0 AS from_y", "1 AS to_x", "1 AS to_y", "5D AS ride_km"
    )
    routes = learn_routes(
        shapes, tolerance=0.1, min_rides=3, min_share=0.15
    ).selectExpr("inline(routes)")
    assert collect_sorted_rows(routes) == [
        pytest.approx((80 / 116, 5, 0.05, 0.05, 0.05, 0.05))
    ]
