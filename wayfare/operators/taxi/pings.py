"""Validate GPS pings and assign them to grid cells. `free_flag` is 1 when vacant and 0 when occupied."""

from pyspark.sql import DataFrame

from wayfare.functions.columns import derive, aliased_columns
from wayfare.functions.geo import ORIGIN_LAT, ORIGIN_LON, grid_cell
from wayfare.operators.checked import ValidationResult, check
from wayfare.operators.ordered import Ordered, prepare_ordered_scan, row_number

CELL_KEY = ("cell_x", "cell_y")

# A taxi with no pings for this long is considered out of service.
MAX_GAP_SECONDS = 3600
# In km/h. A taxi below STANDING_SPEED is stationary; a reading above MAX_SPEED is a GPS error.
STANDING_SPEED, MAX_SPEED = 10, 250

_MISSING_KEY_CHECKS = {"no_taxi": "taxi_id IS NULL", "no_time": "ts IS NULL"}
_INVALID_GPS_CHECKS = {
    "bad_position": "(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90) IS NOT TRUE",
    "bad_speed": "(abs(speed) < double('Infinity')) IS NOT TRUE",
}
HAS_INVALID_GPS = " OR ".join(_INVALID_GPS_CHECKS.values())


def validate_ping_keys(pings: DataFrame) -> ValidationResult:
    """Validate that pings have a non-null `taxi_id` and `ts`. Other columns are not checked."""
    return check(pings, **_MISSING_KEY_CHECKS)


def validate_pings(pings: DataFrame) -> ValidationResult:
    """Check pings for non-null keys, in-range coordinates and a finite speed, and add the grid cell to valid rows.

    A null `free_flag` defaults to occupied.
    """
    valid_pings, rejects = check(pings, **_MISSING_KEY_CHECKS, **_INVALID_GPS_CHECKS)
    return ValidationResult(_with_grid_cell(valid_pings), rejects)


def _with_grid_cell(usable: DataFrame) -> DataFrame:
    cell_exprs = {
        "cell_x": grid_cell("lon", ORIGIN_LON),
        "cell_y": grid_cell("lat", ORIGIN_LAT),
    }
    return derive(usable.drop("heading"), free_flag="nvl(free_flag, 0)", **cell_exprs)


def build_validated_tracks(pings: DataFrame) -> tuple[Ordered, DataFrame]:
    """Return valid pings ordered per taxi, and the rejects, which are read in the same pass as any hot-key rows."""
    is_invalid = " OR ".join([*_MISSING_KEY_CHECKS.values(), HAS_INVALID_GPS])
    tracks = prepare_ordered_scan(
        pings, ["taxi_id"], many_scans=True, leave_out=is_invalid
    )
    return tracks.transform(_with_grid_cell), validate_pings(tracks.left_out).rejects


def filter_speed_samples(
    valid_pings: DataFrame, max_speed: float = MAX_SPEED
) -> DataFrame:
    """Keep pings from occupied taxis with a plausible speed. Taxis cruising for a fare do not reflect traffic."""
    return valid_pings.where(f"free_flag = 0 AND speed BETWEEN 0 AND {max_speed}")


def number_track_points(pings: DataFrame) -> DataFrame:
    """Number each taxi's pings in time order as `point_no`, leaving their values unchanged.

    The output is clustered by taxi and sorted by time. A very large track spans consecutive partitions.
    """
    tracks = (
        prepare_ordered_scan(pings, ["taxi_id"])
        .for_storage()
        .scan(point_no=row_number())
    )
    return tracks.rows.select(
        "taxi_id", "point_no", "ts", "free_flag", "lon", "lat", "speed", "heading"
    )


def get_latest_positions(valid_pings: DataFrame) -> DataFrame:
    """Return each taxi's latest ping and ping count. Also supports streaming DataFrames."""
    return (
        valid_pings.groupBy("taxi_id")
        .agg(
            *aliased_columns(
                ping="max(struct(ts, seq, lon, lat, speed, free_flag, cell_x, cell_y))",
                pings="count(*)",
            )
        )
        .select("taxi_id", "ping.*", "pings")
        .selectExpr("taxi_id", "seq AS last_seq", "* EXCEPT (taxi_id, seq)")
    )
