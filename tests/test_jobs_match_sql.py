"""Compare each job that has a SQL spec against it on the edge-case town dataset, with and without hot-key slicing."""

import pytest

from tests.support import (
    assert_same_rows,
    run_sql,
    get_selected_param_values,
    run_concurrently,
)
from wayfare.cli import get_all_jobs
from wayfare.sql_specs import list_spec_names

SQL_NAME_BY_JOB = {
    "stream_cell_stats": "taxi_cell_stats",
    "stream_station_load": "station_load",
    "stream_metro_trips": "metro_trips",
    **{name: name for name in list_spec_names() if name in get_all_jobs()},
}

# One job for each hot-key handling strategy.
HOT_KEY_JOBS = [
    "cell_stats_late_backfill",
    "stream_metro_trips",
    "tap_pairing_audit",
    "multimodal_journeys",
    "feed_quality_report",
    "bus_link_times",
    "bus_dwell_times",
    "bus_runs",
    "bus_delay_incidents",
    "metro_transfer_volumes",
    "bus_missed_stop_times",
    "taxi_trajectories",
    "taxi_segments",
    "taxi_shifts",
    "taxi_search_times",
    "taxi_parked_spells",
    "taxi_gps_jumps",
    "cell_congestion_index",
]
CASES = [(name, "sliced") for name in HOT_KEY_JOBS] + [
    (name, "whole") for name in SQL_NAME_BY_JOB
]


@pytest.fixture(scope="module")
def outcomes(request, spark, slicing_spark, town):
    def run_case(case):
        name, slicing_mode = case
        result = get_all_jobs()[name](
            slicing_spark if slicing_mode == "sliced" else spark, town
        )
        return result.toArrow(), run_sql(f"SELECT * FROM {SQL_NAME_BY_JOB[name]}", town)

    return run_concurrently(run_case, get_selected_param_values(request, "case"))


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_spec(outcomes, case):
    result, expected = outcomes[case].result()
    assert len(expected) > 0
    assert_same_rows(result, expected)
