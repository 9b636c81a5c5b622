"""Export data products as tab-separated key-value text for consumers that do not read Parquet."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.bus.links import order_links
from wayfare.operators.ordered import cluster_by_key
from wayfare.operators.stored_order import cluster_stored
from wayfare.plans.bus.data import BusData
from wayfare.plans.city.products import build_products, read_product
from wayfare.plans.metro.data import MetroData
from wayfare.session import run_concurrently
from wayfare.sources import keyed_text
from wayfare.storage import resolve_output_folder

LAYOUTS = {
    "metro_trips": keyed_text.TRIPS,
    "station_throughput": keyed_text.THROUGHPUT,
    "trip_timelines": keyed_text.TIMELINES,
    "station_load": keyed_text.LOAD,
    "bus_link_times": keyed_text.BUS_LINKS,
    "taxi_trajectories": keyed_text.TRAJECTORIES,
    "taxi_segments": keyed_text.SEGMENTS,
    "taxi_cell_stats": keyed_text.CELL_STATS,
}
ARCHIVED_PRODUCTS = (
    "metro_trips",
    "trip_timelines",
    "taxi_trajectories",
    "taxi_segments",
    "taxi_cell_stats",
)
_SORTED_BY_KEY_AND_TIME = (
    "metro_trips",
    "trip_timelines",
    "taxi_trajectories",
    "taxi_segments",
)


def _export_products(
    spark: SparkSession, products: Mapping[str, DataFrame], out_dir: str, **options: Any
) -> DataFrame:
    def export_product(product: str) -> DataFrame:
        export_dir = f"{out_dir}/{product}_text"
        keyed_text.write_keyed_text(
            products[product], export_dir, LAYOUTS[product], **options
        )
        return keyed_text.read_text(spark, export_dir).selectExpr(
            f"'{product}' AS product", "text AS text_line"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(export_product, product) for product in products)
        ),
    )


def keyed_text_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export throughput, station load and bus links as text directly from the feeds, and return the text lines."""
    metro = MetroData(spark, data_dir, reuse_trips=True)
    bus = BusData(spark, data_dir)
    products = {
        "station_load": metro.load,
        "station_throughput": metro.throughput,
        "bus_link_times": order_links(bus.links),
    }
    return _export_products(spark, products, resolve_output_folder(spark, out_dir))


def product_text_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    products: Sequence[str] = ARCHIVED_PRODUCTS,
    compression: str = "gzip",
) -> DataFrame:
    """Archive stored products as text, first building any missing from `out_dir`, and return the text lines.

    Text output is several times larger than the tables, so it is compressed unless `compression` is `none`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    build_products(spark, data_dir, out_dir, products)

    def read_clustered_product(product: str) -> tuple[str, DataFrame]:
        cluster_fn = (
            cluster_stored if product in _SORTED_BY_KEY_AND_TIME else cluster_by_key
        )
        return product, cluster_fn(
            read_product(spark, out_dir, product), LAYOUTS[product].order
        )

    tables = dict(
        run_concurrently(
            spark, *(partial(read_clustered_product, product) for product in products)
        )
    )
    return _export_products(
        spark, tables, out_dir, ordered=False, compression=compression
    )
