"""Check physical plans for scalability: few shuffles, pruned scans, and no Python UDFs or cross joins."""

import re

import pytest

from wayfare.cli import get_all_jobs
from wayfare.operators import sizing
from wayfare.operators.ordered import prepare_ordered_scan, row_number
from wayfare.plans.bus.data import BusData
from wayfare.plans.metro.data import MetroData
from wayfare.plans.taxi.data import TaxiData
from wayfare.session import using_settings


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with using_settings(df.sparkSession, settings):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def find_shuffle_keys(plan_text):
    return re.findall(r"Exchange \w+partitioning\((\w+)", plan_text)


def test_segments_and_rides_need_one_shuffle_and_one_sort(spark, town, plan):
    taxi = TaxiData(spark, town)
    for plan_text in (plan(taxi.segments), plan(taxi.rides)):
        assert (
            find_shuffle_keys(plan_text) == ["taxi_id"]
            and plan_text.count("Sort") == 1
            and "heading" not in plan_text
        )


def test_hot_key_slicing_adds_no_shuffle_or_sort_of_input_rows(
    slicing_spark, town, plan
):
    plan_text = plan(get_all_jobs()["taxi_ping_flags"](slicing_spark, town))
    assert (
        "_slice" in plan_text
        and find_shuffle_keys(plan_text) == ["taxi_id"]
        and plan_text.count("Sort") == 1
    )


def test_plan_size_is_bounded_with_hundreds_of_slices(slicing_spark, town, plan):
    with using_settings(slicing_spark, {"spark.sql.shuffle.partitions": "300"}):
        tracks = prepare_ordered_scan(
            TaxiData(slicing_spark, town).pings, ["taxi_id"]
        ).scan(point_no=row_number())
    assert tracks.hot_slices > 500 and len(plan(tracks.frame.where("_hot"))) < 20_000


def test_travel_mode_filter_is_pushed_down_to_taps_scan(spark, town, plan):
    assert re.search(
        r"PushedFilters: \[[^\]]*EqualTo\(travel_mode,地铁\)",
        plan(MetroData(spark, town).trips),
    )


def test_routes_are_broadcast_only_below_size_threshold(spark, town, plan, monkeypatch):
    assert "BroadcastHashJoin" in plan(BusData(spark, town).links)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 100)
    assert "Broadcast" not in plan(BusData(spark, town).links)


@pytest.mark.parametrize(
    "job",
    [
        "metro_hop_flows",
        "city_hourly_activity",
        "feed_quality_report",
        "taxi_supply_gap",
    ],
)
def test_reports_use_only_equi_joins_and_no_python_udfs(spark, town, plan, job):
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop",
        plan(get_all_jobs()[job](spark, town)),
    )
