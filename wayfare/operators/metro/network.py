"""Fastest paths and line closure impact on the metro graph of ride and transfer edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import derive, aliased_columns
from wayfare.operators.graph.shortest_paths import shortest_paths
from wayfare.operators.metro.routes import TRANSFER_MINUTES
from wayfare.storage import materialize

# This weight exceeds the maximum transfer count of any route over four-digit station IDs, so a
# single cost orders routes by travel time, then by transfer count.
_COST_PER_MINUTE = 10_000


def build_network_edges(
    stations: DataFrame, run_times: DataFrame, transfer_minutes: int = TRANSFER_MINUTES
) -> DataFrame:
    """Build ride edges, grouped by line, and transfer edges between the lines at each interchange."""
    src_stations = stations.selectExpr(
        "station_id AS src", "metro_line AS from_line", "bare_name AS from_name"
    )
    dst_stations = stations.selectExpr(
        "station_id AS dst", "metro_line AS to_line", "bare_name AS to_name"
    )
    ride_edges = (
        run_times.join(src_stations, "from_name")
        .join(dst_stations, "to_name")
        .where("from_line = to_line")
        .selectExpr(
            "src",
            "dst",
            f"{_COST_PER_MINUTE}L * run_minutes AS cost",
            "from_line AS edge_group",
        )
    )
    transfer_edges = src_stations.join(
        dst_stations, F.expr("from_name = to_name AND from_line != to_line")
    ).selectExpr(
        "src",
        "dst",
        f"{_COST_PER_MINUTE * transfer_minutes + 1}L AS cost",
        "int(NULL) AS edge_group",
    )
    return ride_edges.unionByName(transfer_edges)


def find_fastest_paths(stations: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the fastest path between each connected pair of station IDs, breaking ties by fewest transfers."""
    searches = stations.selectExpr("station_id AS source", "int(NULL) AS closed_group")
    return (
        shortest_paths(edges, searches)
        .where("node != source")
        .selectExpr(
            "source AS from_id",
            "node AS to_id",
            f"int(cost div {_COST_PER_MINUTE}) AS travel_minutes",
            f"int(cost % {_COST_PER_MINUTE}) AS transfers",
            "route AS station_ids",
        )
    )


def audit_signposted_paths(
    routed_trips: DataFrame,
    paths: DataFrame,
    edges: DataFrame,
    fastest_paths: DataFrame,
) -> DataFrame:
    """Return used paths that are slower than the fastest path or include an edge missing from the network.

    `signposted_minutes` is null if any step is neither a ride nor a transfer. `lost_minutes` is the
    total time the path's trips would have saved by following `quickest_ids`.
    """
    used_paths = paths.join(
        routed_trips.groupBy("path_id").agg(*aliased_columns(trips="count(*)")),
        "path_id",
    )
    return (
        used_paths.selectExpr(
            "*", "posexplode(slice(station_ids, 2, size(station_ids))) AS (pos, dst)"
        )
        .transform(
            derive,
            src="station_ids[pos]",
            from_id="station_ids[0]",
            to_id="element_at(station_ids, -1)",
        )
        .join(edges, ["src", "dst"], "left")
        .groupBy("origin_key", "dest_key", "trips", "from_id", "to_id")
        .agg(
            *aliased_columns(
                signposted_minutes=f"IF(every(cost IS NOT NULL), int(sum(cost div {_COST_PER_MINUTE})), NULL)"
            )
        )
        .join(fastest_paths, ["from_id", "to_id"], "left")
        .where("signposted_minutes IS NULL OR signposted_minutes > travel_minutes")
        .selectExpr(
            "origin_key",
            "dest_key",
            "trips",
            "signposted_minutes",
            "travel_minutes AS quickest_minutes",
            "trips * (signposted_minutes - travel_minutes) AS lost_minutes",
            "station_ids AS quickest_ids",
        )
    )


def closure_impact(
    routed_trips: DataFrame, stations: DataFrame, edges: DataFrame
) -> DataFrame:
    """Count trips that would be unroutable or delayed by suspending each line while its stations stay open."""
    lines = stations.select("metro_line").distinct()
    # Safe to collect: line numbers have two digits, so there are at most 100 rows.
    closed_groups_sql = ", ".join(
        ["int(NULL)", *(str(row.metro_line) for row in lines.collect())]
    )
    searches = stations.selectExpr(
        "station_id AS source", f"explode(array({closed_groups_sql})) AS closed_group"
    )
    demand = (
        routed_trips.where("entry_id != exit_id")
        .groupBy(*aliased_columns(source="entry_id", node="exit_id"))
        .agg(*aliased_columns(trips="count(*)"))
    )
    baseline_minutes_expr = "min(minutes) OVER (PARTITION BY source, node)"
    scenario_stats = materialize(
        shortest_paths(edges, searches)
        .selectExpr(
            "source",
            "node",
            "closed_group AS metro_line",
            f"cost div {_COST_PER_MINUTE} AS minutes",
        )
        .join(demand, ["source", "node"])
        .transform(derive, extra=f"minutes - {baseline_minutes_expr}")
        .groupBy("metro_line")
        .agg(
            *aliased_columns(
                served_trips="sum(trips)",
                delayed_trips="sum(IF(extra > 0, trips, 0))",
                extra_minutes="sum(extra * trips)",
                max_extra_minutes="int(max(extra))",
            )
        )
    )
    baseline_trip_count = scenario_stats.selectExpr(
        "nvl(max(served_trips), 0)"
    ).first()[0]
    return (
        lines.join(scenario_stats, "metro_line", "left")
        .fillna(0)
        .transform(derive, served_trips=f"{baseline_trip_count}L - served_trips")
        .withColumnRenamed("served_trips", "cut_trips")
    )
