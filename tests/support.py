"""Test helpers for building small DataFrames, running reference SQL, and comparing results."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.town import to_arrow_table
from wayfare.sql_specs import inline_dependencies

PARSED_TAPS_SCHEMA = (
    "seq bigint, status string, card_id string, ts timestamp_ntz, "
    "station string, travel_mode string, fare decimal(10,2)"
)


def at(text):
    """Parse an ISO timestamp, defaulting the date to Wednesday 2015-04-01 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2015-04-01 {text}")


def frame(spark, schema, rows):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _parse_tap(raw_line):
    fields = raw_line.decode("gbk", "replace").removesuffix("\r").rstrip(",").split(",")
    if len(fields) < 6:
        return ("bad_fields",)
    card_id, date_str, time_str, station, mode, fare = fields[:6]
    if not card_id:
        return ("no_id",)
    try:
        ts = datetime.strptime(f"{date_str} {time_str}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return ("bad_time",)
    if str(ts) != f"{date_str} {time_str}":
        return ("bad_time",)
    if not re.fullmatch(r"-?[0-9]{1,8}(\.[0-9]{1,2})?", fare):
        return ("bad_fare",)
    return ("ok", card_id, ts, station, mode, Decimal(fare))


def parse_late_taps(data_dir):
    """Parse and validate each late-arriving tap line in plain Python, since DuckDB cannot decode GBK."""
    lines = pq.read_table(f"{data_dir}/tap_log.parquet").to_pylist()
    return to_arrow_table(
        [(line["seq"], *_parse_tap(line["raw_line"]), *[None] * 5) for line in lines],
        PARSED_TAPS_SCHEMA,
    )


def run_sql(sql, data_dir, **tables):
    """Run a DuckDB query over `data_dir` and any extra Arrow tables. The query may reference the jobs' SQL specs."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in tables:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}', can_have_nan = true)"
                )
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(inline_dependencies(sql)))


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    is_float = {field.name: pa.types.is_floating(field.type) for field in actual.schema}
    sort_keys = [(name, "ascending") for name in sorted(is_float, key=is_float.get)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if is_float[name]:
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-9,
                err_msg=name,
            )
            actual_col = actual_col.is_null()
            expected_col = expected_col.is_null()
        assert (
            actual_col.to_pylist() == expected_col.to_pylist()
        ), f"column {name} differs"


def run_concurrently(func, cases):
    """Return the completed future of `func(case)` for each case. Small jobs mostly wait, so they overlap well."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def get_selected_param_values(request, param_name):
    """Return the distinct values of a parameter across the selected tests in the requesting module."""
    callspecs = [
        item.callspec
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    return list(
        dict.fromkeys(
            spec.params[param_name] for spec in callspecs if param_name in spec.params
        )
    )
