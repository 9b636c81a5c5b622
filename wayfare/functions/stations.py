"""Expressions for the four metro station identifier formats and the rules based on station ids.

A gate reports `1号线A`; its key is `1A`; its bare name is `A`; its id is four digits such as
`0111`, of which the first two are the line. An interchange has one id and one key per line.
"""

from collections.abc import Sequence

# The Chinese word for "line", which separates the line number from the station name.
LINE_SUFFIX = "号线"

# Station pairs where a ring line wraps around: in the up direction, the second id follows the first.
RING_WRAPAROUND_PAIRS = (("0426", "0401"),)

UP, DOWN = 0, 1


def station_key(station: str) -> str:
    """Convert a gate-reported station to its key by removing spaces and `LINE_SUFFIX`."""
    return f"replace(replace({station}, ' ', ''), '{LINE_SUFFIX}', '')"


def station_name(key: str) -> str:
    """Strip the line number from a station key. All lines of an interchange share the resulting name."""
    return f"trim(LEADING '0123456789' FROM {key})"


def pad_station_id(station_id: str) -> str:
    """Zero-pad a three- or four-digit station id to four digits."""
    return f"lpad({station_id}, 4, '0')"


def station_line_number(station_id: str) -> str:
    """Extract the line number from a four-digit station id as an integer."""
    return f"int(substring({station_id}, 1, 2))"


def is_same_line(left_id: str, right_id: str) -> str:
    """Check whether two station ids are on the same line; false if either is null."""
    return f"((substring({left_id}, 1, 2) = substring({right_id}, 1, 2)) IS TRUE)"


def display_name(station_id: str, key: str) -> str:
    """Build the published station name from the line number in the id and the name in the key."""
    return f"concat(string({station_line_number(station_id)}), '{LINE_SUFFIX}', {station_name(key)})"


def path_endpoints(ids: str) -> tuple[str, str]:
    """Return the entry and exit station ids of a path.

    A trailing transfer is ignored because riders do not change lines just to exit.
    """
    last = f"try_element_at({ids}, -1)"
    second_last = f"try_element_at({ids}, -2)"
    return (
        f"get({ids}, 0)",
        f"IF({is_same_line(last, second_last)}, {last}, coalesce({second_last}, {last}))",
    )


def travel_direction(
    from_id: str,
    to_id: str,
    wraparound_pairs: Sequence[tuple[str, str]] = RING_WRAPAROUND_PAIRS,
) -> str:
    """Return 0 (up) if the station id increases, else 1 (down); reversed where a ring line wraps around."""
    wraparound_cases = "".join(
        f"WHEN {from_id} = '{before}' AND {to_id} = '{after}' THEN {UP} "
        f"WHEN {from_id} = '{after}' AND {to_id} = '{before}' THEN {DOWN} "
        for before, after in wraparound_pairs
    )
    return f"CASE {wraparound_cases}WHEN {to_id} > {from_id} THEN {UP} ELSE {DOWN} END"


def expected_wait(headway_minutes: str) -> str:
    """Return the expected wait in minutes: half the headway, rounded up."""
    return f"int((({headway_minutes}) + 1) div 2)"
