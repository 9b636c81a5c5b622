import random
from collections import Counter
from itertools import groupby

import pytest

from tests.support import frame, collect_sorted_rows
from wayfare.functions.columns import aliased_columns
from wayfare.operators import ordered, quantiles, sizing
from wayfare.operators.lookup import lookup_join
from wayfare.operators.ordered import prepare_ordered_scan
from wayfare.session import using_settings

SCHEMA = "card string, ts int, seq bigint, value int"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows in equal thirds: a hot key, a hot key with a single timestamp, and many small keys."""
    rng = random.Random(3)
    events = [("hot", rng.randrange(50)) for _ in range(400)] + [("copies", 7)] * 400
    events += [(f"card{rng.randrange(90)}", rng.randrange(50)) for _ in range(400)]
    rng.shuffle(events)
    return [
        (*event, seq, rng.randrange(-99, 99) if rng.random() < 0.03 else None)
        for seq, event in enumerate(events)
    ]


def reference_sequential_scan(rows):
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        _, _, seqs, values = zip(*group)
        for i, seq in enumerate(seqs):
            preceding_non_nulls = [value for value in values[:i] if value is not None]
            last_non_null = preceding_non_nulls[-1] if preceding_non_nulls else None
            yield (
                seq,
                values[i - 1] if i else None,
                seqs[i + 1] if i + 1 < len(seqs) else None,
                seqs[0],
                last_non_null if values[i] is None else values[i],
                last_non_null,
                max(preceding_non_nulls, default=None),
                sum(seqs[: i + 1]),
                i + 1,
                sum(seqs),
            )


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_ordered_scans_match_sequential_reference(request, session, rows):
    scans = {
        "a": ordered.previous("value"),
        "b": ordered.following("seq"),
        "c": ordered.first("seq"),
        "d": ordered.latest("value"),
        "e": ordered.last_non_null_before("value"),
        "f": ordered.max_before("value"),
        "g": ordered.running_sum("seq"),
        "h": ordered.row_number(),
        "i": ordered.key_total("seq"),
    }
    scanned = prepare_ordered_scan(
        frame(request.getfixturevalue(session), SCHEMA, rows), ["card"]
    ).scan(**scans)
    assert collect_sorted_rows(scanned.rows, "seq", *scans) == sorted(
        reference_sequential_scan(rows)
    )


def test_only_hot_keys_are_sliced_and_slice_size_is_bounded(slicing_spark, rows):
    sliced = prepare_ordered_scan(frame(slicing_spark, SCHEMA, rows), ["card"])
    slice_sizes = Counter(collect_sorted_rows(sliced.frame, "card", "_slice"))
    assert {card for card, slice_id in slice_sizes if slice_id} == {"hot", "copies"}
    assert max(slice_sizes.values()) < len(rows) / 16


def test_scans_skip_slices_emptied_by_filter(slicing_spark, rows):
    filtered = prepare_ordered_scan(frame(slicing_spark, SCHEMA, rows), ["card"]).where(
        "value IS NOT NULL"
    )
    expected = reference_sequential_scan([row for row in rows if row[3] is not None])
    assert collect_sorted_rows(
        filtered.scan(a=ordered.previous("value")).rows, "seq", "a"
    ) == sorted(row[:2] for row in expected)


def test_scan_of_empty_input_returns_no_rows(slicing_spark):
    assert (
        prepare_ordered_scan(frame(slicing_spark, SCHEMA, []), ["card"])
        .scan(n=ordered.row_number())
        .rows.collect()
        == []
    )


def test_quantiles_ignore_nulls_and_never_interpolate(spark):
    groups = {
        "even": [1, 1, 4, 9, None],
        "odd": [5, 2, 2],
        "ten": range(1, 11),
        "none": [None],
    }
    durations = frame(
        spark,
        "name string, seconds bigint",
        [(name, v) for name, group in groups.items() for v in group],
    )
    aggregations = aliased_columns(
        median=quantiles.median("seconds"),
        p90=quantiles.quantile("seconds", 90),
        mean=quantiles.mean("seconds"),
    )
    assert collect_sorted_rows(
        quantiles.duration_histogram(durations, ["name"], "seconds")
        .groupBy("name")
        .agg(*aggregations)
    ) == [
        ("even", 2.5, 9, 3.75),
        ("none", None, None, None),
        ("odd", 2.0, 5, 3.0),
        ("ten", 5.5, 9, 5.5),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_matches_plain_join_and_spreads_hot_keys_across_partitions(
    slicing_spark, rows, how, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 0)
    taps = frame(slicing_spark, SCHEMA, rows)
    owners = frame(
        slicing_spark,
        "card string, owner string",
        [("hot", "a"), ("card7", "b"), ("unused", "c")],
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with using_settings(slicing_spark, shuffle_join_settings):
        joined = lookup_join(taps, owners, ["card"], how)
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            taps.join(owners, "card", how)
        )
        counts_by_partition_and_key = Counter(
            collect_sorted_rows(
                joined.selectExpr("spark_partition_id() AS task", "card")
            )
        )
    assert max(counts_by_partition_and_key.values()) < 400 / 3
