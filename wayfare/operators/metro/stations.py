"""Station reports built from the throughput and load tables.

Both tables have at most one row per station and five-minute bucket, so every window partition is
bounded by network size and date range, regardless of ridership.
"""

from pyspark.sql import DataFrame

from wayfare.functions.clock import epoch_seconds, hour_start, is_weekend
from wayfare.functions.columns import aliased_exprs, derive, aliased_columns
from wayfare.functions.stations import DOWN, UP
from wayfare.storage import materialize

# Card sketches have 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def peak_hours(throughput: DataFrame) -> DataFrame:
    """Find each station's busiest 60-minute window per day (earliest if tied) and its share of the daily total."""
    group_cols = ["station_id", "travel_date"]
    hour_window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY second RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING)"
    return (
        derive(
            throughput, travel_date="date(bucket_ts)", second=epoch_seconds("bucket_ts")
        )
        .transform(
            derive,
            hour_entries=f"sum(entries) {hour_window}",
            hour_exits=f"sum(exits) {hour_window}",
        )
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                peak="min(struct(-(hour_entries + hour_exits) AS quietness, bucket_ts, hour_entries, hour_exits))",
                day_total="sum(total)",
            )
        )
        .selectExpr(
            *group_cols,
            "peak.bucket_ts AS peak_start_ts",
            "peak.hour_entries AS peak_entries",
            "peak.hour_exits AS peak_exits",
            "day_total",
            "(peak_entries + peak_exits) / day_total AS peak_share",
        )
    )


def most_crowded_platforms(load: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` platforms, ranked by peak number of waiting riders."""
    rank_window = "PARTITION BY travel_date ORDER BY peak_waiting DESC, day_waiting DESC, station_id, direction"
    return (
        load.selectExpr(
            "*",
            f"stack(2, {UP}, waiting_up, {DOWN}, waiting_down) AS (direction, waiting)",
        )
        .where("waiting > 0")
        .groupBy(
            *aliased_columns(travel_date="date(bucket_ts)"),
            "station_id",
            "station_key",
            "direction",
        )
        .agg(
            *aliased_columns(
                peak_waiting="max(waiting)",
                peak_ts="min_by(bucket_ts, struct(-waiting, bucket_ts))",
                day_waiting="sum(waiting)",
            )
        )
        .selectExpr(
            "travel_date",
            f"row_number() OVER ({rank_window}) AS crowd_rank",
            "* EXCEPT (travel_date)",
        )
        .where(f"crowd_rank <= {top_n}")
    )


def roll_up_throughput(throughput: DataFrame) -> DataFrame:
    """Roll up ridership to station, line and network level, per day and across all days."""
    levels_expr = "stack(3, 'station', station_id, 'line', left(station_id, 2), 'network', 'all') AS (unit_kind, unit_id)"
    network_total = "sum(IF(unit_kind = 'network', entries + exits, 0)) OVER (PARTITION BY travel_period)"
    return (
        throughput.selectExpr("*", levels_expr)
        .groupBy("unit_kind", "unit_id", "bucket_ts")
        .agg(*aliased_columns(entries="sum(entries)", exits="sum(exits)"))
        .transform(
            derive, travel_period="explode(array(string(date(bucket_ts)), 'all'))"
        )
        .groupBy("unit_kind", "unit_id", "travel_period")
        .agg(
            *aliased_columns(
                entries="sum(entries)",
                exits="sum(exits)",
                peak_total="max(entries + exits)",
            )
        )
        .transform(derive, network_share=f"(entries + exits) / {network_total}")
    )


def hourly_entries(throughput: DataFrame) -> DataFrame:
    """Sum entries per station and hour, omitting hours with no entries."""
    return (
        throughput.where("entries > 0")
        .groupBy("station_id", *aliased_columns(hour_ts=hour_start("bucket_ts")))
        .agg(*aliased_columns(entries="sum(entries)"))
    )


def entry_anomalies(throughput: DataFrame, threshold: float = 3) -> DataFrame:
    """Detect hours in which a station's entries deviate from its weekday or weekend median for that hour.

    The score is the deviation in Poisson standard deviations. Missing hours are zero-filled on every
    date with entries anywhere in the network, so closures are detected as well as spikes.
    """
    hourly = materialize(hourly_entries(throughput))
    dates = hourly.selectExpr(
        *aliased_exprs(travel_date="date(hour_ts)", weekend=is_weekend("hour_ts"))
    ).distinct()
    station_hours = (
        hourly.select("station_id")
        .distinct()
        .transform(derive, weekend="explode(array(false, true))")
        .join(dates, "weekend")
        .transform(derive, hour_of_day="explode(sequence(0, 23))")
        .transform(
            derive,
            hour_ts="CAST(travel_date AS TIMESTAMP_NTZ) + INTERVAL 1 HOUR * hour_of_day",
        )
    )
    return (
        station_hours.join(hourly, ["station_id", "hour_ts"], "left")
        .fillna({"entries": 0})
        .transform(
            derive,
            usual_entries="median(entries) OVER (PARTITION BY station_id, weekend, hour_of_day)",
        )
        .transform(derive, score="(entries - usual_entries) / sqrt(usual_entries + 1)")
        .where(f"abs(score) >= {threshold}")
        .select("station_id", "hour_ts", "entries", "usual_entries", "score")
    )


def sketch_daily_cards(routed_trips: DataFrame) -> DataFrame:
    """Compute the entry count and a HyperLogLog sketch of card IDs per station and date."""
    # Hash card IDs first because the sketch ignores empty strings.
    return routed_trips.groupBy(
        *aliased_columns(station_id="entry_id", travel_date="date(in_ts)")
    ).agg(
        *aliased_columns(
            entries="count(*)",
            card_sketch=f"hll_sketch_agg(xxhash64(card_id), {_HLL_LG_CONFIG_K})",
        )
    )


def estimate_station_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct cards per station using only the daily sketches."""
    return (
        derive(sketches, days_later="explode(sequence(0, 6))")
        .groupBy(
            "station_id",
            *aliased_columns(travel_date="date_add(travel_date, days_later)"),
        )
        .agg(
            *aliased_columns(
                entries="sum(entries) FILTER (WHERE days_later = 0)",
                approx_day_cards="max(hll_sketch_estimate(card_sketch)) FILTER (WHERE days_later = 0)",
                approx_week_cards="hll_sketch_estimate(hll_union_agg(card_sketch))",
            )
        )
        .where("entries IS NOT NULL")
    )
