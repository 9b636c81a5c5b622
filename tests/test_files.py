"""Tests for raw file ingestion and exports. All file contents are synthetic."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    at,
    frame,
    parse_late_taps,
    collect_sorted_rows,
    run_sql,
    get_selected_param_values,
    run_concurrently,
)
from wayfare.cli import main
from wayfare.operators.bus.links import LINK_SCHEMA
from wayfare.operators.metro.counts import LOAD_SCHEMA
from wayfare.operators.metro.trips import TRIP_SCHEMA
from wayfare.plans.bus import products as bus
from wayfare.plans.city.exports import ARCHIVED_PRODUCTS, product_text_archive
from wayfare.plans.metro import inputs
from wayfare.plans.metro import products as metro
from wayfare.plans.taxi import products as taxi
from wayfare.session import using_settings
from wayfare.sources import keyed_text
from wayfare.sources.csv_exports import LINKS_BY_LINE, LOAD_BY_STATION
from wayfare.sources.lines import read_lines
from wayfare.sources.side_files import RAW_FILES
from wayfare.storage import MissingInputError

LOGGED_EVENTS_SQL = """
SELECT *, if(is_arrival, '进站', '出站') AS event_word, if(direction = 1, '上行', '下行') AS direction_word
FROM ingest_bus_events
WHERE line_id IN ('10221', '0705')
"""
LABELLED_LINKS_SQL = """
SELECT line_id, line_pos, direction, from_no, from_stop || '-' || to_stop AS link_label, depart_ts, link_seconds
FROM bus_link_times
"""

# Each raw-file job, paired with the SQL that computes its expected result from the accepted lines.
FILE_JOBS = {
    "load": (
        lambda spark, raw_dir, out_dir: metro.station_load_from_files(
            spark, f"{raw_dir}/tap_log", raw_dir, out_dir
        ),
        "FROM station_load",
    ),
    "throughput": (
        lambda spark, raw_dir, out_dir: metro.throughput_from_files(
            spark, f"{raw_dir}/tap_log", raw_dir, out_dir
        ),
        "FROM station_throughput",
    ),
    "links": (
        lambda spark, raw_dir, out_dir: bus.bus_links_from_files(
            spark, f"{raw_dir}/bus_log", raw_dir, out_dir, ["10221", "0705", "1"]
        ),
        LABELLED_LINKS_SQL,
    ),
    "cells": (
        lambda spark, raw_dir, out_dir: taxi.cell_stats_from_files(
            spark, f"{raw_dir}/ping_log", out_dir
        ),
        "FROM taxi_cell_stats",
    ),
    "tracks": (
        lambda spark, raw_dir, out_dir: taxi.taxi_trajectories(
            spark, raw_dir, out_dir, f"{raw_dir}/ping_log"
        ),
        "FROM taxi_trajectories",
    ),
}


@pytest.fixture(scope="module")
def raw_town(town, tmp_path_factory):
    """Write the town dataset's late-arriving lines and side files to disk in their source encodings."""
    raw_dir = tmp_path_factory.mktemp("raw")
    for log in ("tap_log", "bus_log", "ping_log"):
        (raw_dir / log).mkdir()
        for line in pq.read_table(f"{town}/{log}.parquet").to_pylist():
            with open(raw_dir / log / line["file_name"], "ab") as file:
                file.write(
                    (
                        line["raw_line"]
                        if log == "tap_log"
                        else line["raw_line"].encode()
                    )
                    + b"\n"
                )
    for table, (file_name, encoding) in RAW_FILES.items():
        raw_lines = pq.read_table(f"{town}/{table}.parquet")["raw_line"].to_pylist()
        (raw_dir / file_name).write_bytes("\r\n".join(raw_lines).encode(encoding))
    shutil.copy(f"{town}/metro_sections.parquet", raw_dir)
    return str(raw_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, town, raw_town, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("out")
    input_tables = {
        "card_taps": parse_late_taps(town),
        "bus_events": run_sql(LOGGED_EVENTS_SQL, town),
        "taxi_pings": run_sql("FROM ingest_pings", town),
    }

    def run_job(name):
        job, sql = FILE_JOBS[name]
        return (
            job(spark, raw_town, f"{out_dir}/{name}").toArrow(),
            run_sql(sql, town, **input_tables),
            out_dir / name,
        )

    return run_concurrently(run_job, get_selected_param_values(request, "job"))


@pytest.mark.parametrize("job", FILE_JOBS)
def test_file_jobs_match_reference_sql_on_accepted_lines(outcomes, job):
    actual, expected, out_dir = outcomes[job].result()
    assert len(expected) > 0
    assert_same_rows(actual, expected)
    (quarantine_path,) = (out_dir / "quarantine").glob("*_lines")
    assert {"bad_fields", "no_id", "bad_time"} <= set(
        pq.read_table(quarantine_path)["reason"].to_pylist()
    )


def test_ingest_taps_validates_every_line_and_quarantines_rejects_unchanged(
    spark, town, tmp_path
):
    expected = parse_late_taps(town)
    assert_same_rows(inputs.ingest_taps(spark, town, str(tmp_path)), expected)
    lines = (
        pq.read_table(f"{town}/tap_log.parquet")
        .append_column("reason", expected["status"])
        .to_pylist()
    )
    quarantined = (
        pq.read_table(tmp_path / "quarantine" / "tap_lines").sort_by("seq").to_pylist()
    )
    assert quarantined == [line for line in lines if line["reason"] != "ok"]


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    files = {
        "b 2%.csv": [b"%d" % n * (n % 7) for n in range(900)],
        "a.csv": [b"x\ry", b""] * 5,
        "日.csv": [b""] * 700,
    }
    for name, raw_lines in files.items():
        (tmp_path / name).write_bytes(
            b"".join(raw_line + b"\n" for raw_line in raw_lines)
        )
    with using_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "512",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = sorted(read_lines(spark, str(tmp_path)).collect())
    assert len({line.seq for line in lines}) == len(lines)
    assert [(line.file_name, line.raw_line) for line in lines] == [
        (file_name, raw_line)
        for file_name in sorted(files)
        for raw_line in files[file_name]
    ]


def test_missing_side_file_fails_job_before_writing_output(spark, town, tmp_path):
    for table in ("card_taps", "metro_stations"):
        shutil.copy(f"{town}/{table}.parquet", tmp_path)
    with pytest.raises(MissingInputError, match="metro_paths"):
        metro.station_throughput(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def read_exported_text(export_dir):
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(export_dir).glob("part-*"))
    )


def test_station_partitions_are_time_ordered_lossless_and_overwritten_on_rerun(
    spark, tmp_path
):
    rows = [
        ("0111", at("08:05"), ' "A",\\ ', 1, 2, 3, None),
        ("0111", at("08:00"), "1湾", 1, 2, 3, 4),
        ("0111", at("08:10"), "湾\r", 1, 2, 3, 4),
        ("1401", at("08:00"), "", 1, 2, 3, 4),
    ]
    LOAD_BY_STATION.write(
        frame(spark, LOAD_SCHEMA, [("0999", at("07:00"), "stale", 1, 1, 1, 1)]),
        str(tmp_path),
    )
    LOAD_BY_STATION.write(frame(spark, LOAD_SCHEMA, rows), str(tmp_path))
    assert sorted(
        partition_dir.name for partition_dir in tmp_path.glob("station=*")
    ) == ["station=0111", "station=1401"]
    assert read_exported_text(tmp_path / "station=0111").startswith(
        "0111,1湾,2015-04-01,08:00:00,1,2,3,4\n"
    )
    assert collect_sorted_rows(LOAD_BY_STATION.read(spark, str(tmp_path))) == sorted(
        rows
    )


def test_large_line_partition_is_split_into_ordered_files(spark, tmp_path):
    links = [
        (pos, "07", "v", 1, 2, "P", "Q", at("08:00"), 90, pos)
        for pos in range(300, 0, -1)
    ]
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        LINKS_BY_LINE.write(
            frame(spark, f"{LINK_SCHEMA}, line_pos bigint", links), str(tmp_path)
        )
    assert len(list((tmp_path / "line=07").glob("part-*"))) > 1
    assert read_exported_text(tmp_path / "line=07") == "".join(
        f"07,1,2,P-Q,2015-04-01 08:00:00,90,{n}\n" for n in range(1, 301)
    )


def test_archived_products_round_trip(spark, town, tmp_path):
    line_counts = dict(
        collect_sorted_rows(
            product_text_archive(spark, town, str(tmp_path)).groupBy("product").count()
        )
    )
    stored_tables = {
        product: pq.read_table(tmp_path / product) for product in ARCHIVED_PRODUCTS
    }
    assert line_counts == {
        product: len(table) for product, table in stored_tables.items()
    }

    trips_df = keyed_text.read_trip_text(
        spark, f"{tmp_path}/metro_trips_text"
    ).rows.drop("trip_id")
    assert_same_rows(trips_df, stored_tables["metro_trips"].select(trips_df.columns))
    segments_df = keyed_text.parse_segment_text(
        keyed_text.read_text(spark, f"{tmp_path}/taxi_segments_text")
    ).rows
    assert_same_rows(
        segments_df, stored_tables["taxi_segments"].select(segments_df.columns)
    )
    load_df = metro.station_load(
        spark, town, timelines_dir=f"{tmp_path}/trip_timelines_text"
    )
    assert_same_rows(load_df, run_sql("FROM station_load", town))
    stats_df = taxi.taxi_cell_stats(
        spark, town, segments_dir=f"{tmp_path}/taxi_segments"
    )
    assert_same_rows(stats_df, stored_tables["taxi_cell_stats"])
    assert read_exported_text(
        tmp_path / "taxi_cell_stats_csv" / "cell=120.945_30.675"
    ).startswith("120.945,30.675,20")


def test_standard_sections_match_city_dataset(spark, city, tmp_path):
    assert_same_rows(
        inputs.write_standard_sections(spark, str(tmp_path)),
        run_sql("FROM metro_sections", city),
    )


def test_trip_archive_accepts_both_layouts_and_quarantines_malformed_lines(
    spark, tmp_path
):
    archive_dir = tmp_path / "archive"
    trip = (at("08:00"), at("08:20"), "1号线 A", "2号线C　")
    keyed_text.write_keyed_text(
        frame(spark, TRIP_SCHEMA, [(n, "007", *trip) for n in (1, 2)]),
        str(archive_dir),
        keyed_text.TRIPS,
    )
    assert (
        read_exported_text(archive_dir)
        == "007\t2015-04-01 08:00:00, 2015-04-01 08:20:00, 1号线 A,  2号线C　\n" * 2
    )
    (archive_dir / "older").write_text(
        "007\t2015-04-01 08:00:00,B,C\n007\t8:00,B,C\n007\tB,C\nno tab\n"
    )
    assert collect_sorted_rows(
        inputs.reload_trip_archive(spark, str(archive_dir), str(tmp_path))
    ) == [
        ("007", 1, at("08:00"), None, "B", "C"),
        ("007", 2, *trip),
        ("007", 3, *trip),
    ]
    reasons = pq.read_table(tmp_path / "quarantine" / "trip_archive")[
        "reason"
    ].to_pylist()
    assert sorted(reasons) == ["bad_fields", "bad_fields", "bad_time"]


def test_timeline_parsing_keeps_valid_points_and_quarantines_malformed_ones(
    spark, tmp_path
):
    points = [
        "2015-04-01,08:00:00,0111,1A->B,2",
        "junk",
        "2015-02-30,08:00:00,0111,1A,0",
        "2015-04-01,08:05:00,0112,1B,0",
    ]
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved" / "part").write_text(f"007\t{'->'.join(points)}\nno tab\n")
    presence_df = metro.trip_presence(
        spark, "unused", str(tmp_path), timelines_dir=str(tmp_path / "saved")
    )
    assert collect_sorted_rows(presence_df.drop("trip_id")) == [
        (1, "007", at("08:00"), "0111", "1A->B", 2),
        (4, "007", at("08:05"), "0112", "1B", 0),
    ]
    reasons = pq.read_table(tmp_path / "quarantine" / "trip_presence")[
        "reason"
    ].to_pylist()
    assert sorted(reasons) == ["bad_fields", "bad_fields", "bad_time"]


def test_cli_runs_job_on_raw_files(spark, town, raw_town, tmp_path):
    main(
        [
            "read_headways",
            "--data-dir",
            raw_town,
            "--raw",
            "--out-dir",
            str(tmp_path),
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "result"), run_sql("FROM read_headways", town)
    )
    assert len(pq.read_table(tmp_path / "quarantine" / "metro_headways")) > 0


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["bus_runs", "--data-dir", str(tmp_path)])
    assert "bus_routes" in capsys.readouterr().err
