"""Split taxi tracks into segments and aggregate them per grid cell and five-minute bucket.

A track can be resumed without its earlier pings if its first row has a `carried` state struct with
the track's `first_speed` and `idle_count`, and the `speed_sum` and number of `samples` of the
open segment. `build_segments_and_states` produces these rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wayfare.functions.clock import BUCKET_MINUTES, time_bucket
from wayfare.functions.columns import aliased_exprs, derive, aliased_columns
from wayfare.functions.geo import ORIGIN_LAT, ORIGIN_LON, cell_centre, move_direction
from wayfare.operators.checked import ValidationResult
from wayfare.operators.ordered import (
    TIME_ORDER,
    Ordered,
    first,
    following,
    prepare_ordered_scan,
    latest,
    previous,
    running_sum,
)
from wayfare.operators.taxi.pings import (
    CELL_KEY,
    MAX_SPEED,
    MAX_GAP_SECONDS,
    STANDING_SPEED,
    build_validated_tracks,
)
from wayfare.storage import materialize

# The `move_dir` code for a segment that ends at a five-minute bucket boundary.
ROLLOVER = 8

SEGMENT_SCHEMA = (
    "segment_id bigint, taxi_id string, bucket_ts timestamp_ntz, free_flag int, pickup int, dropoff int, "
    "cell_x int, cell_y int, move_dir int, speed double"
)
CELL_BUCKET_KEY = (*CELL_KEY, "bucket_ts")
DIRECTION_COUNTS = tuple(f"dir{code}" for code in range(ROLLOVER + 1))
CELL_STATS_SCHEMA = (
    "cell_x int, cell_y int, bucket_ts timestamp_ntz, cell_lon double, cell_lat double, taxis bigint, "
    "free_segments bigint, pickups bigint, dropoffs bigint, speed double, "
) + ", ".join(f"{name} bigint" for name in DIRECTION_COUNTS)


@dataclass(frozen=True)
class TrackRules:
    """Thresholds for detecting reporting gaps, parked taxis and implausible speeds."""

    silence_seconds: int = MAX_GAP_SECONDS
    idle_speed: float = STANDING_SPEED
    idle_limit: int = 720
    max_speed: float = MAX_SPEED


DEFAULT_RULES = TrackRules()


def _carried_or_default(track: Ordered, field: str, default: str) -> str:
    return (
        f"coalesce(carried.{field}, {default})"
        if "carried" in track.frame.columns
        else default
    )


def mark_gaps(track: Ordered, rules: TrackRules = DEFAULT_RULES) -> Ordered:
    """Add lag and lead columns, the taxi's `first_speed`, and `live` (no reporting gap before this ping)."""
    return track.scan(
        previous_ts=previous("ts"),
        previous_flag=previous("free_flag"),
        previous_x=previous("cell_x"),
        previous_y=previous("cell_y"),
        next_ts=following("ts"),
        first_speed=first(_carried_or_default(track, "first_speed", "speed")),
    ).derive(live=f"(bigint(ts - previous_ts) < {rules.silence_seconds}) IS TRUE")


def mark_idle(track: Ordered, rules: TrackRules = DEFAULT_RULES) -> Ordered:
    """Add `idle`, `idle_count` (idle pings since the taxi last moved) and `active` (live and below the idle limit).

    A taxi can be idle only if its very first ping was slow. Reporting gaps do not reset the count.
    """
    is_slow = f"speed < {rules.idle_speed}"
    initial_idle_count = _carried_or_default(
        track, "idle_count", f"int(free_flag = 1 AND {is_slow})"
    )
    return (
        track.derive(
            idle="live AND cell_x = previous_x AND cell_y = previous_y AND previous_flag = 1"
            f" AND {is_slow} AND first_speed < {rules.idle_speed}"
        )
        .scan(
            idle_total=running_sum(
                f"IF(previous_ts IS NULL, {initial_idle_count}, int(idle))"
            )
        )
        .scan(idle_at_move=latest("IF(live AND NOT idle, idle_total, NULL)"))
        .derive(
            idle_count="idle_total - nvl(idle_at_move, 0)",
            active=f"live AND NOT (idle AND idle_count >= {rules.idle_limit})",
        )
    )


def mark_transitions(track: Ordered) -> Ordered:
    """Add `pickup` and `dropoff`, set to 1 where an active taxi becomes occupied or vacant, respectively."""
    return track.derive(
        pickup="int(active AND free_flag < previous_flag)",
        dropoff="int(active AND free_flag > previous_flag)",
    )


def _flag_tracks(track: Ordered, rules: TrackRules) -> Ordered:
    return mark_transitions(mark_idle(mark_gaps(track, rules), rules))


def flag_pings(valid_pings: DataFrame, rules: TrackRules = DEFAULT_RULES) -> Ordered:
    """Flag reporting gaps, idle periods, pickups and drop-offs in each track with a single shuffle and sort."""
    return _flag_tracks(
        prepare_ordered_scan(valid_pings, ["taxi_id"], many_scans=True), rules
    )


def _number_segments(flagged_tracks: Ordered, rules: TrackRules) -> Ordered:
    """Assign each ping the `segment_no` of the segment that it, or the next closing ping, `closes`.

    A closing ping's own speed belongs to the next segment, so speed samples are lagged by
    one row.
    """
    is_sample = f"previous_ts IS NULL OR (active AND speed <= {rules.max_speed})"
    return (
        flagged_tracks.derive(
            rolls_over=f"minute(ts) div {BUCKET_MINUTES} != minute(previous_ts) div {BUCKET_MINUTES}",
            closes="active AND (rolls_over OR cell_x != previous_x OR cell_y != previous_y"
            " OR free_flag != previous_flag)",
            own_speed=_carried_or_default(
                flagged_tracks, "speed_sum", f"IF({is_sample}, speed, 0)"
            ),
            own_samples=_carried_or_default(
                flagged_tracks, "samples", f"bigint({is_sample})"
            ),
        )
        .scan(
            speed_sum=previous("own_speed"),
            samples=previous("own_samples"),
            closed=running_sum("int(closes)"),
        )
        .derive(segment_no="closed + int(NOT closes)")
    )


def _conditional_aggregates(condition: str, **exprs: str) -> dict[str, str]:
    """Build aggregates that extract numeric values from each group's single row matching `condition`, without a sort."""
    return {
        name: f"max({expr}) FILTER (WHERE {condition})" for name, expr in exprs.items()
    }


_SEGMENT_MEASURES = {
    "speed_sum": "sum(speed_sum)",
    "samples": "sum(samples)",
    **_conditional_aggregates(
        "closes",
        segment_id="seq",
        end_ts="previous_ts",
        free_flag="previous_flag",
        pickup="pickup",
        dropoff="dropoff",
        cell_x="previous_x",
        cell_y="previous_y",
        rolls_over="rolls_over",
        east="cell_x - previous_x",
        north="cell_y - previous_y",
    ),
}


def _select_closed_segments(
    segment_aggregates: DataFrame, *extra_columns: str
) -> DataFrame:
    return segment_aggregates.where("segment_id IS NOT NULL").selectExpr(
        "segment_id",
        "taxi_id",
        *aliased_exprs(bucket_ts=time_bucket("end_ts")),
        "free_flag",
        "pickup",
        "dropoff",
        *CELL_KEY,
        *aliased_exprs(
            move_dir=f"IF(rolls_over, {ROLLOVER}, {move_direction('east', 'north')})",
            speed="try_divide(speed_sum, samples)",
        ),
        *extra_columns,
    )


def build_segments(
    valid_pings: DataFrame, rules: TrackRules = DEFAULT_RULES
) -> DataFrame:
    """Split each track into segments wherever an active taxi's five-minute bucket, cell or `free_flag` changes.

    A segment takes its time, cell and flag from its last ping, and its id from the closing ping's `seq`.
    `segment_no` numbers the segments per taxi. Segments still open at the end of the input are not emitted.
    """
    return _aggregate_segments(flag_pings(valid_pings, rules), rules)


def _aggregate_segments(flagged_tracks: Ordered, rules: TrackRules) -> DataFrame:
    pings = _number_segments(flagged_tracks, rules).rows
    return _select_closed_segments(
        pings.groupBy("taxi_id", "segment_no").agg(
            *aliased_columns(**_SEGMENT_MEASURES)
        ),
        "segment_no",
    )


def validate_and_segment(
    pings: DataFrame, rules: TrackRules = DEFAULT_RULES, *, for_storage: bool = False
) -> ValidationResult:
    """Validate raw pings and return their segments along with the rejected pings.

    With `for_storage`, segments are clustered by taxi and sorted by time. This requires an extra
    shuffle only if a taxi's track is too large for one task.
    """
    tracks, rejects = build_validated_tracks(pings)
    segments = _aggregate_segments(_flag_tracks(tracks, rules), rules)
    sort_keys = ["taxi_id", "segment_no"]
    if for_storage:
        partitioned = (
            segments.repartitionByRange(*sort_keys) if tracks.hot_slices else segments
        )
        segments = partitioned.sortWithinPartitions(*sort_keys)
    return ValidationResult(segments.drop("segment_no"), rejects)


def build_segments_and_states(
    valid_pings: DataFrame,
    order_by: Sequence[str],
    rules: TrackRules = DEFAULT_RULES,
    *,
    costly: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the segments with the `day` they closed on, and each taxi's state at the end of each `day`.

    Pings must have a `day` column. A state row is the day's last ping plus the `carried` struct
    needed to resume the track. Segments also retain the closing ping's tiebreaker columns, which
    are those between `ts` and `seq` in `order_by`.
    """
    tiebreakers = [name for name in order_by if name not in TIME_ORDER]
    ping_columns = [*order_by, "free_flag", "speed", *CELL_KEY]
    state_columns = [
        *ping_columns,
        "first_speed",
        "idle_count",
        "own_speed",
        "own_samples",
        "closes",
    ]
    track = prepare_ordered_scan(
        valid_pings, ["taxi_id"], order_by, costly=costly, many_scans=True
    )
    cumulative_window = "OVER (PARTITION BY taxi_id, segment_no ORDER BY day)"
    daily_aggregates = materialize(
        _number_segments(_flag_tracks(track, rules), rules)
        # Compute this once; inlined in each aggregate's filter, it would be evaluated a dozen times per ping.
        .derive(ends_day="date(next_ts) IS DISTINCT FROM day")
        .rows.groupBy("taxi_id", "segment_no", "day")
        .agg(
            *aliased_columns(
                **_SEGMENT_MEASURES,
                **_conditional_aggregates(
                    "closes", **{name: name for name in tiebreakers}
                ),
                **_conditional_aggregates(
                    "ends_day", **{f"last_{name}": name for name in state_columns}
                ),
            )
        )
        .transform(
            derive,
            speed_sum=f"nvl(sum(speed_sum) {cumulative_window}, 0)",
            samples=f"nvl(sum(samples) {cumulative_window}, 0)",
        )
    )
    states = daily_aggregates.where("last_seq IS NOT NULL").selectExpr(
        "taxi_id",
        "day",
        *(f"last_{name} AS {name}" for name in ping_columns),
        """struct(
            last_first_speed AS first_speed,
            last_idle_count AS idle_count,
            last_own_speed + IF(last_closes, 0, speed_sum) AS speed_sum,
            last_own_samples + IF(last_closes, 0, samples) AS samples
        ) AS carried""",
    )
    return _select_closed_segments(daily_aggregates, *tiebreakers, "day"), states


def cell_stats(segments: DataFrame) -> DataFrame:
    """Aggregate supply, demand, speed and flow per cell and five-minute bucket. `speed` is the mean of segment means."""
    measures = {
        "taxis": "count(DISTINCT taxi_id)",
        "free_segments": "sum(free_flag)",
        "pickups": "sum(pickup)",
        "dropoffs": "sum(dropoff)",
        "speed": "avg(speed)",
        **{
            name: f"count_if(move_dir = {code})"
            for code, name in enumerate(DIRECTION_COUNTS)
        },
    }
    centre_exprs = aliased_exprs(
        cell_lon=cell_centre("cell_x", ORIGIN_LON),
        cell_lat=cell_centre("cell_y", ORIGIN_LAT),
    )
    return (
        segments.groupBy(*CELL_BUCKET_KEY)
        .agg(*aliased_columns(**measures))
        .selectExpr(*CELL_BUCKET_KEY, *centre_exprs, *measures)
    )
