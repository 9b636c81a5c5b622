"""Combined hourly activity metrics for metro, bus and taxi."""

from pyspark.sql import DataFrame

from wayfare.functions.clock import hour_start
from wayfare.functions.columns import derive, aliased_columns
from wayfare.operators.quantiles import duration_histogram, median


def hourly_activity(
    throughput: DataFrame, links: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return one row per hour with activity in any mode. Each mode is aggregated before the join."""
    hour_key = aliased_columns(hour_ts=hour_start("bucket_ts"))
    metro = throughput.groupBy(*hour_key).agg(
        *aliased_columns(metro_entries="sum(entries)", metro_exits="sum(exits)")
    )
    departures = derive(links, hour_ts=hour_start("depart_ts"))
    bus = (
        duration_histogram(
            departures,
            ["hour_ts"],
            "link_seconds",
            distinct="struct(line_id, vehicle_id)",
        )
        .groupBy("hour_ts")
        .agg(
            *aliased_columns(
                bus_links="sum(frequency)",
                buses="sum(distinct_count)",
                median_link_seconds=median("link_seconds"),
            )
        )
    )
    taxi = segments.groupBy(*hour_key).agg(
        *aliased_columns(
            taxis="count(DISTINCT taxi_id)",
            taxi_pickups="sum(pickup)",
            taxi_speed="avg(speed)",
        )
    )
    count_cols = [
        "metro_entries",
        "metro_exits",
        "bus_links",
        "buses",
        "taxis",
        "taxi_pickups",
    ]
    return (
        metro.join(bus, "hour_ts", "full")
        .join(taxi, "hour_ts", "full")
        .fillna(0, count_cols)
    )
