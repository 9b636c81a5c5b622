"""Build all eight data products in a single resumable run."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.bus.events import validate_bus_events
from wayfare.operators.metro.counts import LOAD_COUNTS
from wayfare.plans.bus.data import BusData
from wayfare.plans.bus.products import publish_links
from wayfare.plans.metro.products import (
    MetroNetwork,
    publish_load,
    publish_throughput,
    publish_timelines,
    publish_trips,
)
from wayfare.plans.taxi.products import (
    publish_cell_stats,
    publish_segments,
    publish_trajectories,
)
from wayfare.session import run_concurrently
from wayfare.sources.side_files import SideFiles
from wayfare.sources.tables import load_table
from wayfare.storage import (
    is_complete,
    mark_complete,
    resolve_output_folder,
    read_table,
)

# Control total expression for each product, used to reconcile it against other tables and other runs.
CONTROL_TOTALS = {
    "metro_trips": "count(DISTINCT card_id)",
    "station_throughput": "sum(total)",
    "trip_timelines": "sum(points)",
    "station_load": f"sum({' + '.join(LOAD_COUNTS)})",
    "bus_link_times": "sum(link_seconds)",
    "taxi_trajectories": "count(DISTINCT taxi_id)",
    "taxi_segments": "sum(pickup)",
    "taxi_cell_stats": "sum(pickups)",
}
PRODUCTS = tuple(CONTROL_TOTALS)

# Maps each derived product to its upstream product. All others are built directly from a feed.
PRODUCT_DEPENDENCIES = {
    "station_throughput": "metro_trips",
    "trip_timelines": "metro_trips",
    "station_load": "metro_trips",
    "taxi_cell_stats": "taxi_segments",
}


def read_product(spark: SparkSession, out_dir: str, product: str) -> DataFrame:
    """Read a stored product. Raises `RuntimeError` if it is not marked complete, even if output files exist."""
    if not is_complete(spark, f"{out_dir}/{product}"):
        raise RuntimeError(f"{product} is not complete in {out_dir}")
    return read_table(spark, f"{out_dir}/{product}")


def _build_publishers(
    spark: SparkSession, data_dir: str
) -> dict[str, Callable[..., DataFrame]]:
    """Open all inputs and return a publisher per product, each taking its upstream product (if any) and `out_dir`."""
    network = MetroNetwork.open(SideFiles(spark, data_dir))
    bus = BusData(spark, data_dir)
    taps = load_table(spark, data_dir, "card_taps")
    pings = load_table(spark, data_dir, "taxi_pings")
    return {
        "metro_trips": partial(publish_trips, taps),
        "station_throughput": partial(
            publish_throughput, side_files=network.side_files
        ),
        "trip_timelines": partial(publish_timelines, network=network),
        "station_load": partial(publish_load, network=network),
        "bus_link_times": partial(
            publish_links, *validate_bus_events(bus.raw_events), network.side_files
        ),
        "taxi_trajectories": partial(publish_trajectories, pings),
        "taxi_segments": partial(publish_segments, pings),
        "taxi_cell_stats": publish_cell_stats,
    }


def build_products(
    spark: SparkSession, data_dir: str, out_dir: str, products: Sequence[str] = PRODUCTS
) -> DataFrame:
    """Build any requested products and dependencies missing from `out_dir`, and return control totals for `products`.

    A product is marked complete once its table, quarantine and export have been written. Later runs
    skip completed products, so new input data requires a new `out_dir`.
    """
    if unknown := set(products) - set(PRODUCTS):
        raise ValueError(f"Unknown products {sorted(unknown)}; choose from {PRODUCTS}")
    publishers = _build_publishers(spark, data_dir)
    required_products = {
        *products,
        *(
            PRODUCT_DEPENDENCIES[product]
            for product in products
            if product in PRODUCT_DEPENDENCIES
        ),
    }

    def build_product(product: str) -> None:
        if not is_complete(spark, f"{out_dir}/{product}"):
            upstream_dfs = (
                [read_product(spark, out_dir, PRODUCT_DEPENDENCIES[product])]
                if product in PRODUCT_DEPENDENCIES
                else []
            )
            publishers[product](*upstream_dfs, out_dir=out_dir)
            mark_complete(spark, f"{out_dir}/{product}")
        build_downstream(product)

    def build_downstream(upstream: str | None) -> None:
        run_concurrently(
            spark,
            *(
                partial(build_product, product)
                for product in required_products
                if PRODUCT_DEPENDENCIES.get(product) == upstream
            ),
        )

    build_downstream(None)
    return compute_control_totals(spark, out_dir, products)


def compute_control_totals(
    spark: SparkSession, out_dir: str, products: Sequence[str] = PRODUCTS
) -> DataFrame:
    """Return the row count and control total for each stored product."""
    totals = [
        read_product(spark, out_dir, product).selectExpr(
            f"'{product}' AS product",
            "count(*) AS row_count",
            f"nvl({CONTROL_TOTALS[product]}, 0) AS control_total",
        )
        for product in products
    ]
    return reduce(DataFrame.unionByName, totals)


def all_products_with_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all products in two runs, with the first covering only those built directly from the feeds.

    The second run skips the completed products and builds the rest, as a restart after a failure would.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    build_products(
        spark,
        data_dir,
        out_dir,
        [product for product in PRODUCTS if product not in PRODUCT_DEPENDENCIES],
    )
    return build_products(spark, data_dir, out_dir)
