"""Taxi shift sessionization, plus ride, passenger search, parking and GPS anomaly metrics.

A shift is a sequence of a taxi's pings with no gap of `MAX_GAP_SECONDS` or more. A step connects
consecutive pings in a shift; it is flagged as a jump if its implied speed exceeds `MAX_SPEED`.
"""

from pyspark.sql import DataFrame

from wayfare.functions.clock import period_index
from wayfare.functions.columns import derive, aliased_columns
from wayfare.functions.geo import great_circle_km
from wayfare.operators.ordered import (
    Ordered,
    following,
    prepare_ordered_scan,
    latest,
    previous,
)
from wayfare.operators.quantiles import duration_histogram, median
from wayfare.operators.taxi.pings import (
    CELL_KEY,
    HAS_INVALID_GPS,
    MAX_SPEED,
    MAX_GAP_SECONDS,
    STANDING_SPEED,
)

SESSION_SCHEMA = "taxi_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, pings bigint, unusable_pings bigint"

SHIFT_ID = latest("IF(opens_shift, seq, NULL)")


def _exceeds_max_speed(km: str, seconds: str) -> str:
    return f"{km} * 3600 / greatest({seconds}, 1) > {MAX_SPEED}"


def _km_between(from_prefix: str, to_prefix: str) -> str:
    return great_circle_km(
        f"{from_prefix}lon", f"{from_prefix}lat", f"{to_prefix}lon", f"{to_prefix}lat"
    )


def with_steps(valid_pings: DataFrame) -> Ordered:
    """Add lag and lead columns (`previous_*`, `next_*`) and metrics for the step from the previous ping.

    `step_seconds`, `step_km` and `is_jump` are null for the first ping of a shift (`opens_shift`).
    `driven_km` excludes jumps.
    """
    return (
        prepare_ordered_scan(valid_pings, ["taxi_id"], many_scans=True)
        .scan(
            **{
                f"previous_{name}": previous(name)
                for name in ("ts", "lon", "lat", "free_flag", "speed", *CELL_KEY)
            },
            **{f"next_{name}": following(name) for name in ("ts", "lon", "lat")},
        )
        .derive(
            gap_seconds="bigint(ts - previous_ts)",
            opens_shift=f"(gap_seconds < {MAX_GAP_SECONDS}) IS NOT TRUE",
            ends_shift=f"(bigint(next_ts - ts) < {MAX_GAP_SECONDS}) IS NOT TRUE",
            step_seconds="IF(opens_shift, NULL, gap_seconds)",
            step_km=f"IF(opens_shift, NULL, {_km_between('previous_', '')})",
            is_jump=_exceeds_max_speed("step_km", "step_seconds"),
            driven_km="IF(NOT is_jump, step_km, 0)",
        )
    )


def split_shifts(valid_pings: DataFrame) -> DataFrame:
    """Return one row per shift with its occupied and vacant time and distance."""
    was_occupied = "previous_free_flag = 0"
    return (
        with_steps(valid_pings)
        .scan(shift_id=SHIFT_ID)
        .rows.groupBy("shift_id", "taxi_id")
        .agg(
            *aliased_columns(
                start_ts="min(ts)",
                end_ts="max(ts)",
                pings="count(*)",
                occupied_seconds=f"sum(IF({was_occupied}, nvl(step_seconds, 0), 0))",
                vacant_seconds=f"sum(IF({was_occupied}, 0, nvl(step_seconds, 0)))",
                occupied_km=f"sum(IF({was_occupied}, driven_km, 0))",
                vacant_km=f"sum(IF({was_occupied}, 0, driven_km))",
            )
        )
        .transform(
            derive,
            utilisation="try_divide(occupied_seconds, occupied_seconds + vacant_seconds)",
        )
    )


def summarise_rides(steps: Ordered, **extra_aggs: str) -> DataFrame:
    """Return one row per complete ride, including its pickup (`from_*`) and drop-off (`to_*`) cells.

    Rides in progress at the start or end of a shift lack a pickup or drop-off and are excluded.
    `extra_aggs` are additional aggregate expressions over a ride's pings. The first ping is flagged
    `is_pickup` and the last `is_dropoff`.
    """
    base_aggs = {
        **{
            f"{event}_{name}": f"max({name}) FILTER (WHERE is_{event})"
            for event in ("pickup", "dropoff")
            for name in ("ts", "lon", "lat")
        },
        "ride_seconds": "bigint(max(ts) - min(ts))",
        "ride_km": "sum(IF(is_pickup, 0, driven_km))",
        **{
            f"{prefix}_{axis}": f"max(cell_{axis}) FILTER (WHERE is_{event})"
            for prefix, event in (("from", "pickup"), ("to", "dropoff"))
            for axis in "xy"
        },
    }
    return (
        steps.derive(
            is_pickup="NOT opens_shift AND free_flag = 0 AND previous_free_flag != 0",
            is_dropoff="NOT opens_shift AND free_flag != 0 AND previous_free_flag = 0",
        )
        .scan(
            shift_id=SHIFT_ID, ride_id=latest("IF(opens_shift OR is_pickup, seq, NULL)")
        )
        .rows.where("ride_id != shift_id AND (free_flag = 0 OR is_dropoff)")
        .groupBy("ride_id", "taxi_id", "shift_id")
        .agg(*aliased_columns(**base_aggs, **extra_aggs))
        .where("dropoff_ts IS NOT NULL")
    )


def extract_rides(valid_pings: DataFrame) -> DataFrame:
    """Extract complete rides from pings. See `summarise_rides` for details."""
    return summarise_rides(with_steps(valid_pings))


def compute_search_times(rides: DataFrame) -> DataFrame:
    """Compute rehire counts and the median time to the next pickup per drop-off cell and hour of day."""
    keys = [*CELL_KEY, "hour_of_day"]
    searches = (
        prepare_ordered_scan(
            rides, ["taxi_id", "shift_id"], ["pickup_ts", "ride_id"], costly=True
        )
        .scan(next_ride=following("struct(pickup_ts, from_x, from_y)"))
        .rows.selectExpr(
            "to_x AS cell_x",
            "to_y AS cell_y",
            "hour(dropoff_ts) AS hour_of_day",
            "bigint(next_ride.pickup_ts - dropoff_ts) AS seconds",
            "next_ride.from_x = to_x AND next_ride.from_y = to_y AS stayed",
        )
    )
    return (
        duration_histogram(
            searches, keys, "seconds", rides="count(*)", stays="count_if(stayed)"
        )
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                dropoffs="sum(rides)",
                rehired="sum(frequency)",
                rehired_in_cell="sum(stays)",
                median_search_seconds=median("seconds"),
            )
        )
    )


def find_parked_periods(valid_pings: DataFrame, min_seconds: int = 600) -> DataFrame:
    """Find periods in which a vacant taxi is stationary in one cell for at least `min_seconds`."""
    was_parked_in_same_cell = (
        f"NOT opens_shift AND previous_free_flag = 1 AND previous_speed < {STANDING_SPEED}"
        " AND previous_cell_x = cell_x AND previous_cell_y = cell_y"
    )
    return (
        with_steps(valid_pings)
        .where(f"free_flag = 1 AND speed < {STANDING_SPEED}")
        .scan(spell_id=latest(f"IF({was_parked_in_same_cell}, NULL, seq)"))
        .rows.groupBy("spell_id", "taxi_id", *CELL_KEY)
        .agg(
            *aliased_columns(
                start_ts="min(ts)",
                spell_seconds="bigint(max(ts) - min(ts))",
                pings="count(*)",
                mean_lon="avg(lon)",
                mean_lat="avg(lat)",
            )
        )
        .where(f"spell_seconds >= {min_seconds}")
    )


def count_gps_jumps(valid_pings: DataFrame) -> DataFrame:
    """Count steps, jumps and spikes per taxi. A spike is a single outlier ping between two consistent ones."""
    next_step_is_jump = (
        f"NOT ends_shift AND {_exceeds_max_speed('onward_km', 'bigint(next_ts - ts)')}"
    )
    pings = with_steps(valid_pings).derive(
        onward_km=_km_between("", "next_"),
        bypass_km=_km_between("previous_", "next_"),
        is_spike=f"is_jump AND {next_step_is_jump} AND NOT ({_exceeds_max_speed('bypass_km', 'bigint(next_ts - previous_ts)')})",
    )
    return pings.rows.groupBy("taxi_id").agg(
        *aliased_columns(
            step_count="count_if(NOT opens_shift)",
            jumps="count_if(is_jump)",
            spikes="count_if(is_spike)",
            longest_jump_km="max(step_km) FILTER (WHERE is_jump)",
        )
    )


def build_partial_sessions(pings: DataFrame) -> DataFrame:
    """Pre-aggregate pings by taxi and time bucket. Buckets are too short to span more than one session."""
    return (
        pings.groupBy(
            "taxi_id", *aliased_columns(period=period_index("ts", MAX_GAP_SECONDS))
        )
        .agg(
            *aliased_columns(
                start_ts="min(ts)",
                end_ts="max(ts)",
                pings="count(*)",
                unusable_pings=f"count_if({HAS_INVALID_GPS})",
            )
        )
        .drop("period")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge partial or complete sessions that are less than `MAX_GAP_SECONDS` apart.

    Window partitions stay small: a taxi has at most a few input rows per hour, regardless of ping volume.
    """
    window_spec = "PARTITION BY taxi_id ORDER BY start_ts"
    max_previous_end_ts = f"max(end_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        derive(
            sessions,
            continues=f"bigint(start_ts - {max_previous_end_ts}) < {MAX_GAP_SECONDS}",
        )
        .transform(
            derive,
            session_start=f"max(IF(continues, NULL, start_ts)) OVER ({window_spec})",
        )
        .groupBy("taxi_id", *aliased_columns(start_ts="session_start"))
        .agg(
            *aliased_columns(
                end_ts="max(end_ts)",
                pings="sum(pings)",
                unusable_pings="sum(unusable_pings)",
            )
        )
    )
