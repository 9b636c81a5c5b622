"""Find the nearest vacant taxi to each pickup with an exact spatiotemporal nearest-neighbour join.

Pings are binned by time period and by cubes much wider than the search radius, and each pickup is
replicated only to the bins its search range overlaps. A ping is thus shuffled once and a pickup a few
times, regardless of fleet size. Finer grids for dense areas are built within each task (`tile_search`).

Bins too large for one task are salted across several tasks. Pings from a bin's most frequent taxi id
get separate salts, so that an id shared by many terminals is not compared with itself.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wayfare.functions.clock import epoch_seconds
from wayfare.functions.columns import aliased_exprs, derive, aliased_columns
from wayfare.functions.geo import globe_position, great_circle_km
from wayfare.operators.lookup import filter_by_keys, lookup_join
from wayfare.operators.sizing import tasks_for_rows
from wayfare.operators.taxi.tile_search import TOLERANCE_KM, find_nearest_pings
from wayfare.storage import materialize

_START_COLUMNS = ("taxi_id", "ts", "lon", "lat")
_AXES = ("x", "y", "z")
_BIN_KEY = ["period", *(f"cube_{axis}" for axis in _AXES)]
_POINT_FIELDS = "id bigint, taxi_id string, period bigint, second bigint, lon double, lat double, bucket int".split(
    ", "
)

# Approximate number of pings searched at once: one salt of a skewed bin, or many small bins combined.
_PINGS_PER_SALT = 65_536
_RADII_PER_CUBE = 8


def _with_spacetime_coordinates(points: DataFrame) -> DataFrame:
    return points.selectExpr(
        "*", *aliased_exprs(second=epoch_seconds("ts"), **globe_position("lon", "lat"))
    )


def _bin_pings(pings: DataFrame, radius_km: float, max_age: int) -> DataFrame:
    cube_exprs = {
        f"cube_{axis}": f"floor({axis} / {_RADII_PER_CUBE * radius_km}D)"
        for axis in _AXES
    }
    return _with_spacetime_coordinates(pings).selectExpr(
        "*", *aliased_exprs(period=f"floor(second / {max_age + 1})", **cube_exprs)
    )


def _explode_search_bins(
    searches: DataFrame, radius_km: float, max_age: int
) -> DataFrame:
    """Explode each search into one row per overlapping bin: one or two per spatial axis, and about two in time."""
    padded_radius_km = radius_km + TOLERANCE_KM
    cube_size_km = _RADII_PER_CUBE * radius_km
    bin_ranges = {
        f"cube_{axis}": (
            f"({axis} - {padded_radius_km}D) / {cube_size_km}D",
            f"({axis} + {padded_radius_km}D) / {cube_size_km}D",
        )
        for axis in _AXES
    }
    bin_ranges["period"] = (
        f"(second - {max_age}) / {max_age + 1}",
        f"second / {max_age + 1}",
    )
    binned_searches = _with_spacetime_coordinates(searches)
    for name, (low, high) in bin_ranges.items():
        binned_searches = binned_searches.withColumn(
            name, F.expr(f"explode_outer(sequence(floor({low}), floor({high})))")
        )
    return binned_searches


def _with_bin_counts(binned_pings: DataFrame) -> DataFrame:
    """Return each bin's ping count (`pings`), most frequent taxi id (`busiest`) and ping count for all other ids (`others`)."""
    return (
        binned_pings.groupBy(*_BIN_KEY, "taxi_id")
        .agg(*aliased_columns(own="count(*)"))
        .groupBy(*_BIN_KEY)
        .agg(
            *aliased_columns(
                pings="sum(own)",
                others="sum(own) - max(own)",
                busiest="max_by(taxi_id, own)",
            )
        )
    )


def _prune_candidate_pings(vacant_pings: DataFrame) -> DataFrame:
    """Keep the only possible matches per position and timestamp: the last ping, and the last from a different taxi."""
    return (
        vacant_pings.groupBy(*_BIN_KEY, "second", "lon", "lat", "ts", "taxi_id")
        .agg(*aliased_columns(seq="max(seq)"))
        .transform(
            derive,
            place="row_number() OVER (PARTITION BY lon, lat, ts ORDER BY seq DESC)",
        )
        .where("place <= 2")
        .drop("place")
    )


def _split_skewed_bins(
    visits: DataFrame, binned_pings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt pings with a `part` column and replicate searches to each part they could match. Most bins have one part."""
    skewed_bins = materialize(
        binned_pings.groupBy(*_BIN_KEY).count().where(f"count > {_PINGS_PER_SALT}")
    )
    if skewed_bins.isEmpty():
        return derive(visits, part="0L"), derive(binned_pings, part="0L")

    unskewed_pings = lookup_join(
        binned_pings, skewed_bins, _BIN_KEY, "left", stored=True
    ).where("count IS NULL")
    pruned_pings = materialize(
        _prune_candidate_pings(
            filter_by_keys(binned_pings, skewed_bins.select(*_BIN_KEY), stored=True)
        )
    )
    binned_pings = pruned_pings.union(unskewed_pings.select(*pruned_pings.columns))
    skewed_bins = materialize(_with_bin_counts(pruned_pings))
    visits = lookup_join(visits, skewed_bins, _BIN_KEY, "left", stored=True)

    # Within a bin, the most frequent taxi id gets the highest salts and all other ids share the lower ones.
    salt_counts = {
        "other_parts": f"nvl(others, 0) div {_PINGS_PER_SALT} + 1",
        "busiest_parts": f"nvl((pings - others) div {_PINGS_PER_SALT} + 1, 0)",
    }
    visits = derive(visits, **salt_counts).transform(
        derive,
        part="explode(sequence(0, other_parts + IF(taxi_id = busiest, 0, busiest_parts) - 1))",
    )
    binned_pings = derive(
        lookup_join(binned_pings, skewed_bins, _BIN_KEY, "left", stored=True),
        **salt_counts,
    ).transform(
        derive,
        part="IF(taxi_id = busiest, other_parts + pmod(hash(seq), busiest_parts), pmod(hash(seq), other_parts))",
    )
    return visits, binned_pings


def _group_by_bucket(
    points: DataFrame, id_column: str, buckets: int, tasks: int
) -> GroupedData:
    points = derive(
        points,
        id=id_column,
        bucket=f"pmod(xxhash64({', '.join(_BIN_KEY)}, bigint(part)), {buckets})",
    )
    projected = points.selectExpr(
        *(
            f"CAST({name} AS {data_type})"
            for name, data_type in map(str.split, _POINT_FIELDS)
        )
    )
    return projected.repartition(tasks, "bucket").groupBy("bucket")


def _find_nearest_within_radius(
    searches: DataFrame,
    vacant_pings: DataFrame,
    radius_km: float,
    max_age: int,
    crowd: int,
) -> DataFrame:
    """Return the nearest vacant ping for each search that has one within the radius. Expects materialized inputs."""

    def search_bucket(bucket_searches: pa.Table, pings: pa.Table) -> pa.Table:
        return find_nearest_pings(bucket_searches, pings, radius_km, max_age, crowd)

    row_count = vacant_pings.count() + searches.count()
    buckets = row_count // _PINGS_PER_SALT + 1
    tasks = max(
        tasks_for_rows(row_count),
        min(buckets, vacant_pings.sparkSession.sparkContext.defaultParallelism),
    )
    searches, vacant_pings = (
        df.dropna(subset=_START_COLUMNS) for df in (searches, vacant_pings)
    )
    binned_searches, binned_pings = _split_skewed_bins(
        _explode_search_bins(searches, radius_km, max_age),
        _bin_pings(vacant_pings, radius_km, max_age),
    )
    rank_key = "struct(km, search_second - ping_second AS age, ~ping_id AS earliness, ping_taxi_id AS taxi_id)"
    return (
        _group_by_bucket(binned_searches, "ride_id", buckets, tasks)
        .cogroup(_group_by_bucket(binned_pings, "seq", buckets, tasks))
        .applyInArrow(
            search_bucket,
            ", ".join(
                f"{prefix}_{field}"
                for prefix in ("search", "ping")
                for field in _POINT_FIELDS
            ),
        )
        .transform(
            derive,
            km=great_circle_km("search_lon", "search_lat", "ping_lon", "ping_lat"),
        )
        .groupBy(*aliased_columns(ride_id="search_id"))
        .agg(*aliased_columns(best=f"min({rank_key})"))
        .where(f"best.km <= {radius_km}D")
        .selectExpr(
            "ride_id",
            "best.taxi_id AS nearest_taxi_id",
            "best.km AS nearest_km",
            "best.age AS age_seconds",
        )
    )


def find_nearest_vacant(
    rides: DataFrame,
    valid_pings: DataFrame,
    radius_km: float = 2.0,
    max_age_seconds: int = 60,
    crowd: int = 256,
) -> DataFrame:
    """Return each ride's nearest vacant ping from another taxi shortly before pickup, or nulls if there is none.

    Distance ties are broken by the latest ping. `crowd` is the maximum number of pings a search compares
    without first trying a smaller radius. It affects only the execution strategy, never the results.
    """
    pickups = materialize(
        rides.selectExpr(
            "ride_id",
            "taxi_id",
            "pickup_ts AS ts",
            "pickup_lon AS lon",
            "pickup_lat AS lat",
        )
    )
    # Deduplicate pickups with the same taxi, time and position into one search, keyed by the lowest ride id.
    searches = materialize(
        pickups.groupBy(*_START_COLUMNS).agg(*aliased_columns(ride_id="min(ride_id)"))
    )
    vacant_pings = materialize(
        valid_pings.where("free_flag = 1").select(*_START_COLUMNS, "seq")
    )
    matches = _find_nearest_within_radius(
        searches, vacant_pings, radius_km, max_age_seconds, crowd
    )
    return lookup_join(
        pickups,
        searches.join(matches, "ride_id").drop("ride_id"),
        _START_COLUMNS,
        "left",
    ).drop(*_START_COLUMNS)
