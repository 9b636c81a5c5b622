"""Spatial analysis of rides: pickup hotspots, cell centrality and self-contained regions."""

from pyspark.sql import DataFrame

from wayfare.functions.columns import derive, aliased_columns
from wayfare.functions.geo import cell_id, decode_cell_id
from wayfare.operators.graph.bisection import find_self_contained_regions
from wayfare.operators.graph.communities import find_communities, symmetrize_edges
from wayfare.operators.graph.components import with_lattice_components
from wayfare.operators.graph.pagerank import pagerank
from wayfare.operators.lookup import lookup_join
from wayfare.storage import materialize


def find_hotspot_zones(rides: DataFrame, squares_per_degree: int = 500) -> DataFrame:
    """Return grid squares with above-average pickups, each labelled with its zone of connected dense squares."""
    squares = materialize(
        rides.groupBy(
            *aliased_columns(
                square_x=f"int(floor(pickup_lon * {squares_per_degree}))",
                square_y=f"int(floor(pickup_lat * {squares_per_degree}))",
            )
        ).agg(*aliased_columns(pickups="count(*)"))
    )
    total_pickups, square_count = squares.selectExpr(
        "nvl(sum(pickups), 0)", "greatest(count(*), 1)"
    ).first()
    x_stride = 360 * squares_per_degree
    dense_squares = derive(
        squares.where(f"pickups > {total_pickups // square_count}"),
        node=f"square_x * {x_stride}L + square_y",
    )
    zone_members = with_lattice_components(
        dense_squares, [1, x_stride - 1, x_stride, x_stride + 1]
    )
    zones = zone_members.groupBy("component").agg(
        *aliased_columns(
            zone_x="min_by(square_x, node)",
            zone_y="min_by(square_y, node)",
            zone_squares="count(*)",
            zone_pickups="sum(pickups)",
        )
    )
    return lookup_join(zone_members, zones, ["component"]).drop("component", "node")


def _count_rides_between_cells(rides: DataFrame) -> DataFrame:
    edge_keys = aliased_columns(
        src=cell_id("from_x", "from_y"), dst=cell_id("to_x", "to_y")
    )
    return materialize(
        rides.groupBy(*edge_keys).agg(*aliased_columns(weight="count(*)"))
    )


def _cell_columns_from_id(node: str, prefix: str) -> list[str]:
    return [
        f"{expr} AS {prefix}_{axis}" for expr, axis in zip(decode_cell_id(node), "xy")
    ]


def rank_cells(rides: DataFrame) -> DataFrame:
    """Compute each cell's PageRank in the ride graph, excluding self-loops."""
    edges = _count_rides_between_cells(rides).where("src != dst")
    ride_counts = (
        edges.selectExpr(
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, leaving, arriving)"
        )
        .groupBy("node")
        .agg(*aliased_columns(rides_out="sum(leaving)", rides_in="sum(arriving)"))
    )
    return ride_counts.join(pagerank(edges), "node").selectExpr(
        *_cell_columns_from_id("node", "cell"), "rides_out", "rides_in", "score"
    )


def assign_regions(rides: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each cell with a pickup or drop-off to a self-contained region, where most rides are internal.

    `ride_ends` counts the cell's pickups and drop-offs, and `inside_share` is the fraction whose other
    endpoint is in the same region. `region_inside_share` is that fraction for the whole region and always
    exceeds 0.5. A monocentric city has few such regions, so each cell also gets a finer `district` within
    its region, with more internal rides than expected by chance. Both are identified by their busiest cell.
    """
    edges = _count_rides_between_cells(rides)
    cell_regions = materialize(find_self_contained_regions(edges))
    labelled_edges = (
        symmetrize_edges(edges)
        .join(cell_regions.toDF("src", "region"), "src")
        .join(cell_regions.toDF("dst", "other_region"), "dst")
    )
    # Turn cross-region edges into self-loops: they still count in the null model but cannot merge cells across regions.
    intra_region_edges = materialize(
        derive(labelled_edges, dst="IF(region = other_region, dst, src)")
    )
    cells = materialize(
        intra_region_edges.groupBy("region", *aliased_columns(node="src"))
        .agg(
            *aliased_columns(
                ride_ends="sum(weight)",
                inside="sum(IF(region = other_region, weight, 0))",
            )
        )
        .join(find_communities(intra_region_edges, resolution), "node")
    )
    busiest_cell = "min_by(node, struct(-ride_ends, node))"
    districts = cells.groupBy("community").agg(
        *aliased_columns(district_hub=busiest_cell)
    )
    regions = cells.groupBy("region").agg(
        *aliased_columns(
            hub=busiest_cell,
            region_cells="count(*)",
            region_inside_share="sum(inside) / sum(ride_ends)",
        )
    )
    return (
        cells.join(regions, "region")
        .join(districts, "community")
        .selectExpr(
            *_cell_columns_from_id("node", "cell"),
            *_cell_columns_from_id("hub", "region"),
            *_cell_columns_from_id("district_hub", "district"),
            "ride_ends",
            "inside / ride_ends AS inside_share",
            "region_cells",
            "region_inside_share",
        )
    )
