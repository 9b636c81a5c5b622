"""Evaluate models on held-out days and compare approximate aggregates with exact results."""

from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise
from math import ceil, floor

import numpy as np
import pytest

from tests.support import (
    frame,
    collect_sorted_rows,
    run_sql,
    get_selected_param_values,
    run_concurrently,
)
from wayfare.cli import get_all_jobs
from wayfare.models import BACKTEST_CUTOFF, NotConvergedError, hop_times, segmentation
from wayfare.models.demand import backtest_cell_pickups, backtest_station_entries
from wayfare.operators.metro.riders import TRAVEL_SHARES

NO_HISTORY_CUTOFF = datetime(1990, 1, 1)


def parametrize_cases(place, *job_names):
    return pytest.mark.parametrize(
        "case", [(name, place) for name in job_names], ids="-".join
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, town, city):
    args_by_dataset = {
        "town": (town,),
        "city": (city,),
        "town without past": (town, NO_HISTORY_CUTOFF),
    }
    return run_concurrently(
        lambda case: get_all_jobs()[case[0]](
            spark, *args_by_dataset[case[1]]
        ).toArrow(),
        get_selected_param_values(request, "case"),
    )


@pytest.fixture
def result(outcomes, case):
    return outcomes[case].result().to_pandas()


def squared_error_ratio(result, measure):
    errors = [
        ((result[f"{prefix}_{measure}"] - result[f"actual_{measure}"]) ** 2).sum()
        for prefix in ("predicted", "baseline")
    ]
    return errors[0] / errors[1]


@parametrize_cases("city", "forecast_station_entries")
def test_station_forecasts_outperform_mean_baseline(result):
    assert (result.groupby("station_id").size() == 48).all() and (
        result.predicted_entries >= 0
    ).all()
    assert squared_error_ratio(result, "entries") <= 0.7


@parametrize_cases("city", "forecast_cell_pickups")
def test_pickup_forecasts_outperform_mean_baseline(result, city):
    pickups = run_sql(
        "SELECT * FROM taxi_cell_stats WHERE bucket_ts >= '2024-02-26' AND pickups > 0",
        city,
    ).to_pandas()
    train_totals, test_totals = (
        split.groupby(["cell_x", "cell_y"]).pickups.sum()
        for _, split in pickups.groupby(pickups.bucket_ts >= BACKTEST_CUTOFF)
    )
    cells = result.groupby(["cell_x", "cell_y"])
    assert (cells.baseline_pickups.first() * 168).to_dict() == pytest.approx(
        train_totals.to_dict()
    )
    assert (
        cells.actual_pickups.sum().to_dict()
        == test_totals.reindex(train_totals.index, fill_value=0).to_dict()
    )
    assert (cells.size() == 48).all() and (result.predicted_pickups >= 0).all()
    assert squared_error_ratio(result, "pickups") < 1


@pytest.mark.parametrize(
    "backtest, blind_until",
    [(backtest_station_entries, 48), (backtest_cell_pickups, 11)],
)
def test_forecast_has_no_leakage_from_target_hour_or_later(
    spark, backtest, blind_until
):
    schema = "station_id string, cell_x int, cell_y int, bucket_ts timestamp_ntz, entries int, pickup int, move_dir int"

    def forecast(surge):
        counts = [
            (cell, hour, (hour + cell) % 5 + surge * (hour >= 10))
            for cell in (0, 1)
            for hour in range(-168, 48)
        ]
        last_bucket = BACKTEST_CUTOFF + timedelta(minutes=55)
        rows = [
            (str(cell), cell, 0, last_bucket + timedelta(hours=hour), n, n, 8)
            for cell, hour, n in counts
        ]
        horizon_filter = f"hour_ts < TIMESTAMP_NTZ '{BACKTEST_CUTOFF + timedelta(hours=blind_until)}'"
        return [
            row[-1]
            for row in collect_sorted_rows(
                backtest(frame(spark, schema, rows), BACKTEST_CUTOFF).where(
                    horizon_filter
                )
            )
        ]

    assert forecast(surge=100) == pytest.approx(forecast(surge=0))


@parametrize_cases("city", "predict_bus_link_time", "predict_taxi_ride_time")
def test_duration_predictions_outperform_median_baseline(result, city):
    if "link_id" in result:
        actual = result.link_seconds
        train_sql = (
            "SELECT link_seconds FROM bus_link_times WHERE depart_ts < '2024-03-04'"
        )
    else:
        actual = result.ride_seconds
        train_sql = (
            "SELECT ride_seconds FROM taxi_rides WHERE dropoff_ts < '2024-03-04'"
        )
    baseline = np.median(run_sql(train_sql, city)[0])
    assert (result.predicted_seconds - actual).abs().median() <= 0.7 * (
        baseline - actual
    ).abs().median()


@parametrize_cases(
    "town without past", "predict_bus_link_time", "predict_taxi_ride_time"
)
def test_durations_are_predicted_even_without_training_rows(result):
    assert len(result) > 0 and result.predicted_seconds.between(0, 1e9).all()


@parametrize_cases("city", "predict_trip_destination")
def test_destination_predictions_outperform_most_frequent_exit_baseline(result, city):
    train_trips = run_sql(
        "SELECT entry_id, exit_id FROM routed_trips WHERE out_ts < '2024-03-04'", city
    ).to_pandas()
    most_frequent_exit = train_trips.groupby("entry_id").exit_id.agg(
        lambda exits: exits.mode().min()
    )
    assert result.predicted_exit_id.isin(train_trips.exit_id).all()
    baseline_accuracy = (
        result.entry_id.map(most_frequent_exit) == result.exit_id
    ).mean()
    assert (
        result.predicted_exit_id == result.exit_id
    ).mean() >= baseline_accuracy + 0.25


@parametrize_cases("town without past", "predict_trip_destination")
def test_no_destination_is_predicted_without_training_trips(result):
    assert len(result) > 0 and result.predicted_exit_id.isna().all()


@parametrize_cases("town", "fit_metro_hop_times")
def test_hop_times_match_dense_ridge_solution(result, town):
    trips = run_sql(
        """SELECT string_split(station_ids, ',') AS ids, trip_seconds
           FROM routed_trips JOIN read_paths USING (origin_key, dest_key)
           WHERE trip_seconds <= 10800 AND station_ids NOT LIKE '%0999%'""",
        town,
    )
    hop_index = {hop: i for i, hop in enumerate(zip(result.low_id, result.high_id))}
    design_matrix = np.zeros((len(trips), len(hop_index) + 1))
    design_matrix[:, -1] = 1
    for row, ids in enumerate(trips["ids"].to_pylist()):
        for hop in pairwise(ids):
            design_matrix[row, hop_index[min(hop), max(hop)]] += 1
    penalty = np.diag([10] * len(hop_index) + [0])
    expected_coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty,
        design_matrix.T @ trips["trip_seconds"]
        + penalty @ [*result.scheduled_seconds, 0],
    )
    assert [*result.fitted_seconds, *result.overhead_seconds.unique()] == pytest.approx(
        expected_coefficients, rel=1e-8
    )
    assert result.traversals.tolist() == design_matrix.sum(axis=0)[:-1].tolist()
    ride_hop = ("0111", "0112")
    transfer_hop = ("0113", "0234")
    untimed_hop = ("0235", "0236")
    assert [
        result.scheduled_seconds[hop_index[hop]]
        for hop in (ride_hop, transfer_hop, untimed_hop)
    ] == [120, 180, 0]


@parametrize_cases("city", "rider_segments")
def test_riders_are_assigned_to_nearest_centroid(result):
    shares = result[list(TRAVEL_SHARES)]
    centroids = shares.groupby(result.segment_no).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.segment_no]
    assert centroids.index.tolist() == [0, 1, 2, 3, 4] and np.allclose(
        shares.sum(axis=1), 1
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_distances.sum()
        <= 0.45 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "module, job",
    [(hop_times, "fit_metro_hop_times"), (segmentation, "rider_segments")],
)
def test_fit_raises_if_not_converged_within_max_iterations(
    spark, town, monkeypatch, module, job
):
    monkeypatch.setattr(module, "_MAX_ITERATIONS", 1)
    # Force the iterative L-BFGS solver, which is used for large networks.
    monkeypatch.setattr(
        hop_times,
        "LinearRegression",
        partial(hop_times.LinearRegression, solver="l-bfgs"),
    )
    with pytest.raises(NotConvergedError):
        get_all_jobs()[job](spark, town)


def assert_within_relative_error(result, exact, join_keys, rel_tol):
    joined = result.merge(exact.to_pandas(), on=join_keys, suffixes=("", "_exact"))
    assert len(joined) == len(result) == len(exact)
    for column in result.columns.difference(join_keys):
        assert (
            (joined[column] - joined[f"{column}_exact"]).abs()
            <= rel_tol * joined[f"{column}_exact"]
        ).all()


@parametrize_cases("town", "approx_cell_taxis")
def test_approx_taxis_per_cell_are_within_tolerance(result, town):
    query = """SELECT cell_x, cell_y, ts::DATE AS ping_date, count(*) AS pings, count(DISTINCT taxi_id) AS approx_taxis
               FROM taxi_ping_cells GROUP BY ALL"""
    assert_within_relative_error(
        result, run_sql(query, town), ["cell_x", "cell_y", "ping_date", "pings"], 0.1
    )


@parametrize_cases("town", "approx_station_riders")
def test_approx_daily_and_weekly_riders_are_within_tolerance(result, town):
    query = """SELECT DISTINCT entry_id AS station_id, in_ts::DATE AS travel_date, count(*) OVER one AS entries,
                      count(DISTINCT card_id) OVER one AS approx_day_cards,
                      count(DISTINCT card_id) OVER seven AS approx_week_cards
               FROM routed_trips
               WINDOW one AS (PARTITION BY entry_id, in_ts::DATE),
                      seven AS (PARTITION BY entry_id ORDER BY in_ts::DATE RANGE INTERVAL 6 DAY PRECEDING)"""
    assert_within_relative_error(
        result, run_sql(query, town), ["station_id", "travel_date", "entries"], 0.05
    )


@parametrize_cases("town", "approx_trip_time_quantiles")
def test_approx_quantiles_are_within_rank_error_bound(result, town):
    query = """SELECT entry_id[1:2]::INT AS from_line, exit_id[1:2]::INT AS to_line, day_class, count(*) AS trips,
                      list(trip_seconds ORDER BY trip_seconds) AS durations
               FROM routed_trips GROUP BY ALL"""
    groups = result.merge(run_sql(query, town).to_pandas(), how="outer")
    assert len(groups) == len(result)
    for group in groups.to_dict("records"):
        for percentile in (50, 90, 99):
            min_rank = floor((percentile - 0.5) * group["trips"] / 100)
            max_rank = ceil((percentile + 0.5) * group["trips"] / 100)
            assert (
                group[f"p{percentile}_seconds"]
                in group["durations"][max(min_rank - 1, 0) : max_rank]
            )


@parametrize_cases("city", "approx_heavy_od_pairs")
def test_heavy_hitters_include_frequent_and_exclude_infrequent_od_pairs(result, city):
    rides = run_sql("FROM rides_with_cells", city).to_pandas()
    exact_shares = rides.groupby(["from_x", "from_y", "to_x", "to_y"]).size() / len(
        rides
    )
    approx_shares = result.set_index(exact_shares.index.names).approx_rides / len(rides)
    assert (
        set(exact_shares[exact_shares >= 0.005].index)
        <= set(approx_shares.index)
        <= set(exact_shares[exact_shares >= 0.004].index)
    )
    assert (
        approx_shares - exact_shares[approx_shares.index]
    ).abs().max() <= 0.001 and (result.all_rides == len(rides)).all()
