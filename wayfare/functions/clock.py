"""Arithmetic on wall-clock timestamps (`timestamp_ntz`).

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone, which
shifts timestamps around daylight-saving transitions. These helpers do not depend on that time zone.
"""

from datetime import datetime

from wayfare.functions.text import cast_if_matches

BUCKET_MINUTES = 5
BUCKET_SECONDS = 60 * BUCKET_MINUTES

# Timetable codes for the three day types, and the first hour of service.
MONDAY_TO_THURSDAY, FRIDAY, WEEKEND = 1, 5, 6
FIRST_SERVICE_HOUR = 5

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def timestamp_literal(value: datetime) -> str:
    """Format a datetime as a `TIMESTAMP_NTZ` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds from `start` to `end`."""
    return f"bigint(({end}) - ({start}))"


def epoch_seconds(ts: str) -> str:
    """Return the seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(_EPOCH, ts)


def period_index(ts: str, seconds: int) -> str:
    """Return the index of the period of length `seconds` that contains `ts`, counted from the epoch."""
    return f"floor({epoch_seconds(ts)} / {seconds})"


def period_start(index: str, seconds: int) -> str:
    """Return the start timestamp of the period with the given `period_index`."""
    return f"({_EPOCH} + INTERVAL {seconds} SECOND * ({index}))"


def time_bucket(ts: str, minutes: int = BUCKET_MINUTES) -> str:
    """Floor the timestamp to a multiple of `minutes`."""
    return period_start(period_index(ts, 60 * minutes), 60 * minutes)


def hour_start(ts: str) -> str:
    """Floor the timestamp to the hour."""
    return time_bucket(ts, 60)


def add_minutes(ts: str, minutes: str) -> str:
    """Floor the timestamp to the minute, then add `minutes`."""
    return period_start(f"{period_index(ts, 60)} + ({minutes})", 60)


def is_weekend(ts: str) -> str:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return f"(weekday({ts}) >= 5)"


def day_class(ts: str) -> str:
    """Return the timetable day type: 1 for Monday to Thursday, 5 for Friday, 6 for weekends."""
    day_types = [MONDAY_TO_THURSDAY] * 4 + [FRIDAY] + [WEEKEND] * 2
    return f"get(array({', '.join(map(str, day_types))}), weekday({ts}))"


def service_slot(ts: str) -> str:
    """Return the half-hour timetable slot as `HH00` or `HH30`, clamping earlier hours to the first service hour."""
    return f"lpad(string(100 * greatest(hour({ts}), {FIRST_SERVICE_HOUR}) + 30 * (minute({ts}) div 30)), 4, '0')"


def parse_ts(text: str) -> str:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm:ss` format, returning null if it is invalid."""
    return cast_if_matches(text, _TIMESTAMP_PATTERN, "TIMESTAMP_NTZ")


def format_ts(ts: str, separator: str = " ") -> str:
    """Format the timestamp as `yyyy-MM-dd` and `HH:mm:ss` joined by `separator`."""
    return f"replace(string({ts}), ' ', '{separator}')"
