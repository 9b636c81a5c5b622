"""Parsers for the three raw feeds.

Each parser takes lines (`seq`, `file_name`, `raw_line`) and returns one row per line with a
`status`: `ok`, or the first validation rule it fails. Valid lines have typed values; rejected
lines keep `file_name` and `raw_line` instead. Every line is parsed independently.
"""

from pyspark.sql import DataFrame

from wayfare.functions.clock import parse_ts
from wayfare.functions.columns import aliased_exprs, derive, first_matching_reason
from wayfare.functions.text import cast_if_matches, strip_trailing_commas
from wayfare.operators.bus.events import event_encoding_exprs, event_validation_rules
from wayfare.operators.checked import ValidationResult
from wayfare.sources.lines import GBK, UTF8, with_text
from wayfare.sources.sinks import quarantine
from wayfare.storage import write_table

OK = "ok"

_FARE_PATTERN = r"-?[0-9]{1,8}(?:\.[0-9]{1,2})?"
_FLAG_PATTERN = "-?[0-9]{1,9}"
_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


def _extract_fields(lines: DataFrame, encoding: str, **field_exprs: str) -> DataFrame:
    # The generator blocks predicate pushdown, which would otherwise re-evaluate the split in each filter.
    split_expr = (
        f"explode(array(split({strip_trailing_commas('text')}, ','))) AS fields"
    )
    split_df = with_text(lines, encoding).selectExpr(
        "seq", "file_name", "raw_line", split_expr
    )
    return split_df.selectExpr("*", *aliased_exprs(**field_exprs))


def _with_status(
    fields_df: DataFrame, columns: list[str], **reject_rules: str
) -> DataFrame:
    return derive(
        fields_df, status=first_matching_reason(OK, **reject_rules)
    ).selectExpr(
        "seq",
        "status",
        *aliased_exprs(
            **{name: f"IF(status = '{OK}', {name}, NULL)" for name in columns}
        ),
        *aliased_exprs(
            **{
                name: f"IF(status = '{OK}', NULL, {name})"
                for name in ("file_name", "raw_line")
            }
        ),
    )


def parse_taps(lines: DataFrame, encoding: str = GBK) -> DataFrame:
    """Parse card taps: `card,yyyy-MM-dd,HH:mm:ss,station,mode,fare`. Extra fields are ignored."""
    fields_df = _extract_fields(
        lines,
        encoding,
        card_id="get(fields, 0)",
        ts=parse_ts("concat(get(fields, 1), ' ', get(fields, 2))"),
        station="get(fields, 3)",
        travel_mode="get(fields, 4)",
        fare=cast_if_matches("get(fields, 5)", _FARE_PATTERN, "DECIMAL(10, 2)"),
    )
    return _with_status(
        fields_df,
        ["card_id", "ts", "station", "travel_mode", "fare"],
        bad_fields="size(fields) < 6",
        no_id="card_id = ''",
        bad_time="ts IS NULL",
        bad_fare="fare IS NULL",
    )


def parse_bus_events(lines: DataFrame, encoding: str = UTF8) -> DataFrame:
    """Parse bus events: exactly `vehicle,line,stop,unused,event word,direction word,yyyy-MM-dd HH:mm:ss`."""
    fields_df = _extract_fields(
        lines,
        encoding,
        vehicle_id="get(fields, 0)",
        line_id="get(fields, 1)",
        stop_name="get(fields, 2)",
        event_word="get(fields, 4)",
        direction_word="get(fields, 5)",
        ts=parse_ts("get(fields, 6)"),
    )
    return _with_status(
        derive(fields_df, **event_encoding_exprs()),
        ["vehicle_id", "line_id", "stop_name", "is_arrival", "direction", "ts"],
        bad_fields="size(fields) != 7",
        no_id="vehicle_id = ''",
        **event_validation_rules(),
    )


def parse_pings(lines: DataFrame, encoding: str = UTF8) -> DataFrame:
    """Parse GPS pings with at least 12 fields. Unparseable flags become 0 and unparseable numbers null."""
    fields_df = _extract_fields(
        lines,
        encoding,
        taxi_id="get(fields, 0)",
        free_flag=f"nvl({cast_if_matches('get(fields, 2)', _FLAG_PATTERN, 'INT')}, 0)",
        ts=parse_ts("get(fields, 7)"),
        lon=cast_if_matches("get(fields, 8)", _NUMBER_PATTERN, "DOUBLE"),
        lat=cast_if_matches("get(fields, 9)", _NUMBER_PATTERN, "DOUBLE"),
        speed=cast_if_matches("get(fields, 10)", _NUMBER_PATTERN, "DOUBLE"),
        heading="get(fields, 11)",
    )
    return _with_status(
        fields_df,
        ["taxi_id", "ts", "free_flag", "lon", "lat", "speed", "heading"],
        bad_fields="size(fields) < 12",
        no_id="taxi_id = ''",
        bad_time="ts IS NULL",
    )


def split_by_status(parsed_df: DataFrame) -> ValidationResult:
    """Split parsed lines into valid typed rows and rejected lines with their file name and reason."""
    return ValidationResult(
        parsed_df.where(f"status = '{OK}'").drop("status", "file_name", "raw_line"),
        parsed_df.where(f"status != '{OK}'").selectExpr(
            "seq", "file_name", "raw_line", *aliased_exprs(reason="status")
        ),
    )


def store_parsed(parsed_df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write parsed lines in a single pass over the raw input and return the stored table.

    The partition `<name>/status=ok` is the typed table. The few rejected lines are copied from
    the other partitions to `quarantine/<name>`.
    """
    stored_df = write_table(
        parsed_df, f"{out_dir}/{name}", partition_by="status"
    ).select(*parsed_df.columns)
    quarantine(split_by_status(stored_df).rejects, out_dir, name)
    return stored_df


def ingest(parsed_df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write parsed lines with `store_parsed` and return the valid rows."""
    return split_by_status(store_parsed(parsed_df, out_dir, name)).rows


def select_parse_results(parsed_df: DataFrame) -> DataFrame:
    """Drop the raw input columns, keeping each line's status and, if valid, its parsed values."""
    return parsed_df.drop("file_name", "raw_line")
