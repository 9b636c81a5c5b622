"""Synthetic test data for a small transit network. All ids, names and corrupted lines are fictional.

Timestamps use coarse increments so that ties and exact threshold values are common. To simulate key
skew, one card, one bus and one taxi each make up about a third of their feed, partly as duplicates
of a single row.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from wayfare.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

# Covers weekday mornings, two midnight crossings, a clock reset and New York's daylight-saving gap.
START_TIMES = [
    datetime(2024, 2, 28, 7, 50),
    datetime(2024, 2, 29, 7, 55),
    datetime(2024, 3, 1, 23, 40),
    datetime(2024, 3, 3, 23, 50),
    datetime(2024, 3, 4, 8, 0),
    datetime(2024, 3, 10, 1, 55),
    datetime(2000, 1, 1, 0, 30),
]

# X is the interchange for lines 1, 2 and 3, and Y for 2 and 4. Line 4 is a ring. Line 14 has no timetable.
STATIONS = {
    111: "A",
    112: "B",
    113: "X",
    234: "X",
    235: "湾",
    236: "Y",
    330: "X",
    401: "Y",
    426: "D",
    1401: "E",
    1402: "F",
}
RIDES = [(111, 112), (112, 113), (234, 235), (235, 236), (401, 426), (1401, 1402)]
TRANSFERS = [(113, 234), (113, 330), (330, 234), (236, 401)]

ROUTES = [
    "10450,1:P,Q,R,S,T",
    "10450,2:T,S,R,Q,P,,",
    '10221,1:P,Q,P,R, S ,"T"',
    "10221,2:S,,Q,P",
    "0705,1:P,P,P,Q,R,S",
]


def _key(station_id):
    return f"{station_id // 100}{STATIONS[station_id]}"


def _generate_path_lines():
    lines = []
    for origin in STATIONS:
        paths = [[origin]]
        for path in paths:
            neighbours = [
                dst
                for edge in RIDES + TRANSFERS
                for src, dst in (edge, edge[::-1])
                if src == path[-1]
            ]
            paths += [
                [*path, node]
                for node in neighbours
                if all(node != known_path[-1] for known_path in paths)
            ]
        lines += [
            f"{_key(origin)}-{_key(path[-1])}:{','.join(map(str, path))}"
            for path in paths
        ]
    corrections = [
        "1B-2湾:112,113,330,234,235,,",
        "1X-2Y:113,330,234,235,236",
        "1A-4Y:111,999,401",
        "4D-1B:426",
    ]
    malformed = ["", "1A-1B:111,?", "1A-1X：111,112,113", "1A-2X:"]
    return (
        [line for line in lines if not line.startswith("1B-4D")]
        + corrections
        + malformed
    )


def _build_lookup_tables():
    slots = [
        f"{hour:02d}{minute:02d}" for hour in range(5, 24) for minute in (0, 30)
    ] * 3
    headways = [
        ",".join([slot, *(str(1 + (7 * row + 5 * n) % 23) for n in range(5))])
        for row, slot in enumerate(slots)
    ]
    headways[6], headways[43], headways[76] = (
        "0800,7,,x,4",
        "730,1,1,1,1,1",
        headways[76] + ",9,9",
    )
    stations = [
        "111,header",
        "235,旧",
        *(f"{station_id},{name}" for station_id, name in STATIONS.items()),
        "331,A",
        "77,G",
        "114,",
        "",
    ]
    files = {
        "metro_stations": stations,
        "metro_paths": _generate_path_lines(),
        "metro_run_times": [
            "line,A#X#1",
            "1,A#B#9,B#X#4,,B#A#2",
            "2,X#湾#0,湾#Y#x,#Y#1",
            "4,Y#D#5",
            "3,A#X#20,E#F#2",
        ],
        "metro_headways": headways,
        "bus_routes": [*ROUTES, "10450,1:P,Q,U,V,W", "10450,3:P,Q", "no route"],
    }
    sections = [
        (1, 0, 100, 199, 101),
        (1, 0, 112, 112, 111),
        (1, 1, 0, 9999, 101),
        (2, 0, 200, 299, 201),
    ]
    sections += [(2, 1, 200, 235, 201), (4, 0, 400, 499, 401), (4, 1, 400, 499, 402)]
    tables = {name: list(enumerate(lines, 1)) for name, lines in files.items()}
    return {
        **tables,
        "metro_sections": [(row_no, *row) for row_no, row in enumerate(sections, 1)],
    }


def _taps(rng):
    gates = [f"{station_id // 100}号线{name}" for station_id, name in STATIONS.items()]
    gates = (
        gates[:9] * 4
        + gates[9:] * 2
        + [" 1号线A ", "2号线 湾", "1号线B　", "A", "", "9号线Z"]
    )
    rows = [
        ("007", START_TIMES[0], "14号线E", "地铁", Decimal(0)),
        ("007", START_TIMES[1], "14号线F", "地铁", Decimal(3)),
    ]
    for card in [f"{number:03d}" for number in range(10, 30)] + ["000"] * 8 + [""]:
        commute_gates = rng.sample(gates[:9], 2)
        for ts in rng.sample(START_TIMES, 5):
            for tap_index in range(rng.choice([2, 2, 3, 4, 7])):
                ts += timedelta(
                    seconds=rng.choice([0, 40, 100, 300, 300, 900, 1800, 1801, 3600])
                )
                if rng.random() < 0.25:
                    boarding_ts = ts - timedelta(
                        seconds=rng.choice([0, 900, 1800, 1801])
                    )
                    rows.append(
                        (
                            card,
                            boarding_ts,
                            f"{rng.randrange(3)}路",
                            rng.choice(["公交"] * 5 + ["地铁 "]),
                            Decimal(2),
                        )
                    )
                fare = Decimal(rng.choice([tap_index % 2 * 4] * 9 + [0, 3, -1]))
                rows.append(
                    (
                        card,
                        ts,
                        (
                            commute_gates[tap_index]
                            if tap_index < 2
                            else rng.choice(gates)
                        ),
                        "地铁",
                        fare,
                    )
                )
    for card in range(90, 95):
        rows += [
            (str(card), START_TIMES[0], "1号线B", "地铁", Decimal(0)),
            (str(card), START_TIMES[1], "2号线湾", "地铁", Decimal(3)),
        ]
    for card in range(100, 125):
        rows += [
            (str(card), START_TIMES[4], "4号线D", "地铁", Decimal(0)),
            (str(card), START_TIMES[5], "4号线Y", "地铁", Decimal(3)),
        ]
    return rows + [("000", START_TIMES[1], "1号线A", "地铁", Decimal(0))] * 40


def _generate_bus_events(rng):
    rows = []
    for vehicle, route in [("v1", ROUTES[0])] * 7 + [
        (f"v{n}", route) for n in range(1, 5) for route in ROUTES
    ]:
        line, direction = route.partition(":")[0].split(",")
        for ts in rng.sample(START_TIMES, 3):
            for stop in route.partition(":")[2].rstrip(",").split(","):
                for event_type in rng.choice(
                    [["进站", "出站"]] * 7
                    + [[], [], ["进站", "进站", "出站"], ["出站", "进站"], ["?"]]
                ):
                    ts += timedelta(
                        seconds=rng.choice(
                            [0, 30, 60, 60, 60, 90, 120, 300, 900] * 3 + [3599, 3600]
                        )
                    )
                    reported_direction = rng.choice(
                        ["上下"[int(direction) - 1] + "行"] * 30
                        + ["上行", "下行", "环行"]
                    )
                    reported_stop = rng.choice([stop] * 50 + ["Z", "", "V", "W", "R"])
                    rows.append(
                        (
                            vehicle,
                            rng.choice([line] * 80 + ["K1", "", "99", "１２"]),
                            reported_stop,
                            event_type,
                            reported_direction,
                            ts,
                        )
                    )
    multi_day_events = [("v9", "10450", "P", "出站", "上行", START_TIMES[0])]
    multi_day_events += [
        ("v9", "10450", "Q", "进站", "上行", ts) for ts in START_TIMES[1:4]
    ]
    return (
        rows
        + multi_day_events
        + [("v1", "10450", "Q", "进站", "上行", START_TIMES[2])] * 40
    )


def _pings(rng):
    rows = []
    for taxi in ["01", "02", "03", "1", "", "000", "000", "000", "000", "west"]:
        for ts in rng.sample(START_TIMES, 4):
            lon, lat, flag = (
                (119.98, 29.97, 1)
                if taxi == "west"
                else (120.96, 30.69, rng.randrange(2))
            )
            for _ in range(45):
                ts += timedelta(
                    seconds=rng.choice(
                        [0, 10, 30, 30, 60, 60, 300] * 9 + [3420, 3599, 3600]
                    )
                )
                lon, lat = (
                    round(degrees + rng.choice([-3, -1, 0, 0, 1, 3]) * 0.002, 6)
                    for degrees in (lon, lat)
                )
                flag = rng.choice([flag] * 4 + [1 - flag])
                speed = rng.choice(
                    [0, 5, 9.9, 10, 19, 20, 35, 60, 250] * 4 + [-1, 251, nan, inf]
                )
                position = rng.choice(
                    [(lon, lat)] * 90
                    + [(0, 0), (lon + 0.5, lat), (181, lat), (lon, nan)]
                )
                rows.append(
                    (taxi, ts, rng.choice([flag] * 50 + [2]), *position, speed, "90")
                )
    parked_times = [
        START_TIMES[2] + timedelta(seconds=10 * n - 5000 + 4000 * (n > 600))
        for n in range(780)
    ]
    rows += [
        ("parked", ts, int(n != 750), 120.95, 30.68 + n % 3 * 1e-5, n % 5, "x")
        for n, ts in enumerate(parked_times)
    ]
    return rows + [("000", START_TIMES[0], 1, 120.96, 30.69, 5, "90")] * 150


def _simulate_ingestion(rng, rows, ts_index):
    """Return loaded and late rows in a realistic arrival order, with duplicates, out-of-order rows and nulls."""
    rows = rows + rng.sample(rows, len(rows) // 25)
    rows.sort(
        key=lambda row: (
            rng.choice(START_TIMES[:6]) if rng.random() < 0.12 else row[ts_index]
        )
    )
    loaded, late = [], []
    for row in rows:
        random_value = rng.random()
        if random_value < 0.85:
            loaded.append(
                tuple(None if rng.random() < 0.01 else value for value in row)
            )
        if random_value > 0.6:
            late.append(row)
    return [(3 * i - 30, *row) for i, row in enumerate(loaded)], late


def _log(rng, lines, encoding=None):
    corruptions = [
        lambda line: line + "\r",
        lambda line: line + ",,\r",
        lambda line: line + ",extra",
        lambda line: line[: len(line) // 2],
        lambda line: line[line.index(",") :],
        lambda line: '"' + line,
        lambda line: line.replace("-02-29", "-02-30")
        .replace("2000-", "0000-")
        .replace("23:", "24:"),
        lambda line: line.replace(":00", ":0", 1),
        lambda line: line.replace("0,", "0e0,").replace("4,", "4.,"),
        lambda line: "",
    ]
    lines = [
        rng.choice(corruptions)(line) if rng.random() < 0.15 else line for line in lines
    ]
    if encoding:
        lines = [
            line.encode(encoding).replace(b"Y", rng.choice([b"Y"] * 4 + [b"\xffY"]))
            for line in lines
        ]
    return [(2 * i, f"day-{i // 100:02d}.csv", line) for i, line in enumerate(lines)]


def build_town(seed=1):
    """Generate all input tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)
    taps, late_taps = _simulate_ingestion(rng, _taps(rng), 1)
    events, late_events = _simulate_ingestion(rng, _generate_bus_events(rng), 5)
    pings, late_pings = _simulate_ingestion(
        rng, [ping for ping in _pings(rng) if ping[0] != "parked"], 1
    )
    parked_pings = [ping for ping in _pings(rng) if ping[0] == "parked"]
    tap_lines = [
        f"{card},{ts:%Y-%m-%d,%H:%M:%S},{gate},{mode},{fare},-"
        for card, ts, gate, mode, fare in late_taps
    ]
    bus_lines = [
        f"{bus},{line},{stop},0,{event_type},{direction},{ts}"
        for bus, line, stop, event_type, direction, ts in late_events
    ]
    ping_lines = [
        f"{taxi},0,{flag},0,0,0,0,{ts},{','.join(map(str, rest))},4"
        for taxi, ts, flag, *rest in late_pings
    ]
    return {
        **_build_lookup_tables(),
        "card_taps": taps,
        "bus_events": events,
        "taxi_pings": pings
        + [(6 * i + 1, *ping) for i, ping in enumerate(parked_pings)],
        "tap_log": _log(rng, tap_lines, "gbk"),
        "bus_log": _log(rng, bus_lines),
        "ping_log": _log(rng, ping_lines),
    }


def to_arrow_table(rows, schema):
    """Convert rows to an Arrow table using a flat DDL schema."""
    fields = [
        (name, ARROW_TYPES[dtype])
        for name, dtype in (field.split() for field in schema.split(", "))
    ]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(fields)
        }
    )


def write_tables(data_dir, tables):
    """Write the input tables to a directory as Parquet files and return its path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
