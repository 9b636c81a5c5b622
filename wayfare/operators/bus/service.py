"""Bus service metrics: stop visits, headways and route runs.

All metrics are derived from the route-matched events returned by `events.with_stop_no`.
"""

from pyspark.sql import DataFrame

from wayfare.functions.clock import epoch_seconds, period_start
from wayfare.functions.columns import derive, aliased_columns
from wayfare.operators.bus.events import BUS_KEY, ROUTE_KEY, STOP_KEY
from wayfare.operators.ordered import (
    Ordered,
    prepare_ordered_scan,
    latest,
    previous,
    row_number,
)
from wayfare.operators.quantiles import duration_histogram, median
from wayfare.operators.sizing import broadcast_if_small

# Inactivity timeout: a gap this long between a bus's events ends its visit and its run.
MAX_EVENT_GAP_SECONDS = 3600
_DAY_SECONDS = 86_400

_SAME_VISIT = "continues AND stop_name = previous_stop"
_SAME_RUN = "continues AND stop_no >= previous_no"


def _with_previous_event(matched_events: DataFrame) -> Ordered:
    """Add the bus's previous event and a `continues` flag: same direction and within the inactivity timeout."""
    return (
        prepare_ordered_scan(matched_events, BUS_KEY, many_scans=True)
        .scan(
            previous_seq=previous("seq"),
            previous_ts=previous("ts"),
            previous_direction=previous("direction"),
            previous_stop=previous("stop_name"),
            previous_no=previous("stop_no"),
        )
        .derive(
            gap_seconds="bigint(ts - previous_ts)",
            continues=f"direction = previous_direction AND gap_seconds < {MAX_EVENT_GAP_SECONDS}",
        )
    )


def build_stop_visits(matched_events: DataFrame) -> DataFrame:
    """Sessionize a bus's consecutive events at a stop into one row per visit.

    `dwell_seconds` is the time from first arrival to last departure, or null if no departure follows an arrival.
    """
    events = _with_previous_event(matched_events).scan(
        visit_id=latest(f"IF({_SAME_VISIT}, NULL, seq)"), event_no=row_number()
    )
    is_complete = "min(event_no) FILTER (WHERE is_arrival) < max(event_no) FILTER (WHERE NOT is_arrival)"
    dwell = "bigint(max(ts) FILTER (WHERE NOT is_arrival) - min(ts) FILTER (WHERE is_arrival))"
    return events.rows.groupBy(*STOP_KEY, "vehicle_id", "visit_id").agg(
        *aliased_columns(
            visit_ts="min(ts)", dwell_seconds=f"IF({is_complete}, {dwell}, NULL)"
        )
    )


def dwell_times(visits: DataFrame) -> DataFrame:
    """Compute visit counts per stop, with the median and maximum dwell time of complete visits."""
    return (
        duration_histogram(visits, STOP_KEY, "dwell_seconds", visits="count(*)")
        .groupBy(*STOP_KEY)
        .agg(
            *aliased_columns(
                visits="sum(visits)",
                complete_visits="sum(frequency)",
                median_dwell_seconds=median("dwell_seconds"),
                max_dwell_seconds="max(dwell_seconds)",
            )
        )
    )


def headway_regularity(
    visits: DataFrame, bunching_threshold_seconds: int = 60
) -> DataFrame:
    """Compute headway statistics and the expected wait of a randomly arriving rider, per stop and date.

    Visits are pre-aggregated by second, so a window partition holds at most 86,400 rows.
    """
    stop_day_key = [*STOP_KEY, "service_date"]
    gap = f"bigint(visit_ts - lag(visit_ts) OVER (PARTITION BY {', '.join(stop_day_key)} ORDER BY visit_ts))"
    return (
        visits.groupBy(
            *STOP_KEY, *aliased_columns(service_date="date(visit_ts)"), "visit_ts"
        )
        .agg(*aliased_columns(buses="count(*)"))
        .transform(derive, gap=gap)
        .groupBy(*stop_day_key)
        .agg(
            *aliased_columns(
                headways="sum(buses) - 1",
                mean_headway_seconds="try_divide(nvl(sum(gap), 0), sum(buses) - 1)",
                max_headway_seconds="nvl(max(gap), 0)",
                bunched=f"sum(buses - 1) + count_if(gap < {bunching_threshold_seconds})",
                expected_wait_seconds="try_divide(sum(gap * gap), 2 * sum(gap))",
            )
        )
        .where("headways > 0")
    )


def build_route_runs(matched_events: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Build one row per run: a bus's consecutive events in one direction with non-decreasing stop numbers."""
    events = _with_previous_event(matched_events).scan(
        run_id=latest(f"IF({_SAME_RUN}, NULL, seq)")
    )
    termini = route_stops.groupBy(*ROUTE_KEY).agg(
        *aliased_columns(terminus_no="max(stop_no)")
    )
    return (
        events.rows.join(broadcast_if_small(termini), list(ROUTE_KEY))
        .groupBy("run_id", *BUS_KEY, "direction")
        .agg(
            *aliased_columns(
                start_ts="min(ts)",
                run_seconds="bigint(max(ts) - min(ts))",
                stops_seen="count(DISTINCT stop_name)",
                is_complete="min(stop_no) <= 1 AND max(stop_no) = max(terminus_no)",
            )
        )
    )


def peak_fleet(runs: DataFrame) -> DataFrame:
    """Compute peak concurrent buses, the time of the first peak and total bus hours, per line and date.

    Runs include the seconds of their first and last events and are split at midnight. A bus counts
    once where two of its runs overlap. Deltas are pre-aggregated by second before the running sum,
    so a window partition holds at most one row per second of the day.
    """
    start = epoch_seconds("start_ts")
    line_day_key = ["line_id", "day"]
    return (
        derive(runs, start=start, end=f"{start} + run_seconds")
        .transform(
            derive,
            day=f"explode(sequence(floor(start / {_DAY_SECONDS}), floor(end / {_DAY_SECONDS})))",
        )
        .transform(derive, start=f"greatest(start, day * {_DAY_SECONDS})")
        .transform(derive, end=f"least(end, (day + 1) * {_DAY_SECONDS})")
        .selectExpr(
            "*",
            "stack(2, start, 1, end - start, end + 1, -1, 0L) AS (second, runs, seconds)",
        )
        .groupBy(*line_day_key, "vehicle_id", "second")
        .agg(*aliased_columns(runs="sum(runs)", seconds="sum(seconds)"))
        .transform(
            derive,
            open_runs="sum(runs) OVER (PARTITION BY line_id, day, vehicle_id ORDER BY second)",
        )
        .groupBy(*line_day_key, "second")
        .agg(
            *aliased_columns(
                joining="sum(int(open_runs > 0) - int(open_runs > runs))",
                seconds="sum(seconds)",
            )
        )
        .transform(
            derive,
            buses="sum(joining) OVER (PARTITION BY line_id, day ORDER BY second)",
        )
        .groupBy(*line_day_key)
        .agg(
            *aliased_columns(
                peak_buses="max(buses)",
                peak="min_by(second, struct(-buses, second))",
                seconds="sum(seconds)",
            )
        )
        .selectExpr(
            "line_id",
            "date_from_unix_date(int(day)) AS service_date",
            "peak_buses",
            f"{period_start('peak', 1)} AS peak_ts",
            "seconds / 3600 AS bus_hours",
        )
    )


def interpolate_missed_stops(
    matched_events: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Return the unreported stops within each run, with times linearly interpolated from the surrounding events."""
    stop_names = route_stops.groupBy(*ROUTE_KEY, "stop_no").agg(
        *aliased_columns(stop_name="min(stop_name)")
    )
    offset_seconds = (
        "gap_seconds * (missed_no - previous_no) div (stop_no - previous_no)"
    )
    return (
        _with_previous_event(matched_events)
        .rows.where(f"{_SAME_RUN} AND previous_no >= 1 AND stop_no >= previous_no + 2")
        .transform(derive, missed_no="explode(sequence(previous_no + 1, stop_no - 1))")
        .selectExpr(
            "previous_seq AS after_seq",
            *BUS_KEY,
            "direction",
            f"previous_ts + INTERVAL 1 SECOND * ({offset_seconds}) AS estimated_ts",
            "missed_no AS stop_no",
        )
        .join(broadcast_if_small(stop_names), [*ROUTE_KEY, "stop_no"], "left")
        .select(
            "after_seq", "stop_no", *BUS_KEY, "direction", "stop_name", "estimated_ts"
        )
    )
