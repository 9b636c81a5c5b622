"""Parsers for the side files containing metro and bus network reference data.

Each parser takes decoded lines (`row_no`, `raw_line`) and returns a table deduplicated by key,
so lookup joins never fan out, together with the rejected lines or cells.
Whitespace is not trimmed, and later lines override earlier ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.clock import FRIDAY, MONDAY_TO_THURSDAY, WEEKEND
from wayfare.functions.columns import aliased_exprs, derive, aliased_columns
from wayfare.functions.stations import station_line_number, pad_station_id, station_name
from wayfare.functions.text import does_not_match, strip_trailing_commas
from wayfare.operators.checked import ValidationResult, check
from wayfare.operators.metro.routes import RouteMap, Timetable
from wayfare.operators.sizing import coalesce_if_tiny
from wayfare.sources.lines import GBK, UTF8, read_side_file
from wayfare.sources.tables import load_table

# The raw file name and encoding of each side table.
RAW_FILES = {
    "metro_stations": ("stations.csv", GBK),
    "metro_paths": ("paths.txt", UTF8),
    "metro_run_times": ("run_times.csv", GBK),
    "metro_headways": ("headways.csv", GBK),
    "bus_routes": ("routes.txt", UTF8),
}

# Half-hour slots per day class. The timetable has one line per slot, in consecutive blocks by day class.
SLOTS_PER_DAY = 38
_TIMETABLE_LINES = 3 * SLOTS_PER_DAY
_SLOT, _HEADWAY = "[0-9]{4}", "[0-9]{1,4}"


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], position: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that appears last in the file."""
    struct_fields = [
        *position,
        *(name for name in df.columns if name not in (*keys, *position)),
    ]
    return (
        df.groupBy(*keys)
        .agg(*aliased_columns(latest=f"max(struct({', '.join(struct_fields)}))"))
        .selectExpr(*keys, "latest.*")
    )


def parse_stations(lines: DataFrame) -> ValidationResult:
    """Parse `id,name` lines after the header into one row per station ID, with its metro line, key and bare name."""
    valid_df, rejected_df = check(
        lines.where("row_no != 1"),
        malformed_line=does_not_match("raw_line", "(?s)[0-9]{3,4},[^,].*"),
    )
    parsed_df = valid_df.selectExpr(
        "row_no",
        *aliased_exprs(
            station_id=pad_station_id("split_part(raw_line, ',', 1)"),
            name="split_part(raw_line, ',', 2)",
        ),
    )
    stations = get_latest_by_key(parsed_df, ["station_id"]).selectExpr(
        "station_id",
        *aliased_exprs(
            metro_line=station_line_number("station_id"),
            station_key="concat(metro_line, name)",
            bare_name=station_name("station_key"),
        ),
    )
    return ValidationResult(stations, rejected_df)


def parse_paths(lines: DataFrame) -> ValidationResult:
    """Parse `origin-destination:id,id,...` lines into one array of IDs per ordered pair of station keys.

    `path_id` is the source line number, used as a compact join key downstream.
    """
    valid_df, rejected_df = check(
        derive(lines, text=strip_trailing_commas("raw_line")),
        malformed_line=does_not_match(
            "text", "[^-:]+-[^-:]+:[0-9]{3,4}(?:,[0-9]{3,4})*+"
        ),
    )
    parsed_df = valid_df.selectExpr(
        "row_no",
        *aliased_exprs(
            origin_key="substring_index(text, '-', 1)",
            dest_key="substring_index(substring_index(text, ':', 1), '-', -1)",
            ids="substring_index(text, ':', -1)",
        ),
    )
    paths = get_latest_by_key(parsed_df, ["origin_key", "dest_key"]).selectExpr(
        "origin_key",
        "dest_key",
        *aliased_exprs(
            path_id="row_no",
            station_ids=f"transform(split(ids, ','), id -> {pad_station_id('id')})",
        ),
    )
    return ValidationResult(paths, rejected_df.drop("text"))


def parse_run_times(lines: DataFrame) -> ValidationResult:
    """Parse run times between adjacent stations, emitting both directions.

    Each line after the header has a label followed by `name#name#minutes` cells.
    """
    cells = (
        lines.where("row_no != 1")
        .selectExpr("row_no", "posexplode(split(raw_line, ',')) AS (cell_no, cell)")
        .where("cell_no > 0 AND cell != ''")
    )
    valid_df, rejected_df = check(
        cells, malformed_cell=does_not_match("cell", "[^#]+#[^#]+#[0-9]{1,4}")
    )
    bidirectional_df = derive(valid_df, parts="split(cell, '#')").selectExpr(
        "row_no",
        "cell_no",
        "stack(2, parts[0], parts[1], parts[1], parts[0]) AS (from_name, to_name)",
        "int(parts[2]) AS run_minutes",
    )
    run_times = get_latest_by_key(
        bidirectional_df, ["from_name", "to_name"], ["row_no", "cell_no"]
    )
    return ValidationResult(run_times.drop("row_no", "cell_no"), rejected_df)


def parse_headways(lines: DataFrame, sections: DataFrame) -> ValidationResult:
    """Parse minutes between trains from lines of `HHmm` followed by one field per section code, in ascending order."""
    section_columns = (
        sections.agg(*aliased_columns(codes="sort_array(collect_set(section_code))"))
        .selectExpr("posexplode(codes) AS (place, section_code)")
        .selectExpr("section_code", *aliased_exprs(cell_no="place + 1"))
    )
    cells = lines.selectExpr(
        "row_no",
        "substring_index(raw_line, ',', 1) AS service_slot",
        "posexplode(split(raw_line, ',')) AS (cell_no, cell)",
    )
    valid_df, rejected_df = check(
        cells,
        malformed_slot=does_not_match("service_slot", _SLOT),
        malformed_cell=does_not_match("cell", _HEADWAY),
    )
    parsed_df = valid_df.join(section_columns, "cell_no").selectExpr(
        "row_no",
        "service_slot",
        "section_code",
        *aliased_exprs(
            day_class=(
                f"CASE WHEN row_no <= {SLOTS_PER_DAY} THEN {MONDAY_TO_THURSDAY} "
                f"WHEN row_no <= {2 * SLOTS_PER_DAY} THEN {FRIDAY} ELSE {WEEKEND} END"
            ),
            headway_minutes="int(cell)",
        ),
    )
    return ValidationResult(
        get_latest_by_key(
            parsed_df, ["day_class", "service_slot", "section_code"]
        ).drop("row_no"),
        rejected_df,
    )


def number_stops(stops: DataFrame) -> DataFrame:
    """Number the stops of each route from rows of `line_id`, `direction`, `row_no`, `place`, `stop_name`.

    A counter resets to 0 on each input line. A stop's first occurrence on the route increments the
    counter and takes its value; a duplicate decrements it and keeps its original number.
    """
    partition_clause = "PARTITION BY line_id, direction"
    return (
        derive(
            stops,
            is_new=f"row_number() OVER ({partition_clause}, stop_name ORDER BY row_no, place) = 1",
        )
        .transform(
            derive,
            stop_no=f"int(sum(IF(is_new, 1, -1)) OVER ({partition_clause}, row_no ORDER BY place))",
        )
        .where("is_new")
        .selectExpr("line_id", "direction", "stop_name", "stop_no")
    )


def parse_route_stops(lines: DataFrame) -> ValidationResult:
    """Parse `line,direction:stop,stop,...` into one numbered row per bus line, direction and stop."""
    valid_df, rejected_df = check(
        derive(lines, text=strip_trailing_commas("raw_line")),
        malformed_line=does_not_match("text", "[^,:]+,[12]:[^:]+"),
    )
    parsed_df = valid_df.selectExpr(
        "row_no",
        "substring_index(text, ',', 1) AS line_id",
        "IF(endswith(substring_index(text, ':', 1), '1'), 1, 2) AS direction",
        "posexplode(split(substring_index(text, ':', -1), ',')) AS (place, stop_name)",
    )
    return ValidationResult(number_stops(parsed_df), rejected_df.drop("text"))


def format_route_lines(route_stops: DataFrame) -> ValidationResult:
    """Format numbered stops as sorted route file lines, rejecting names with delimiters, which cannot be escaped."""
    valid_df, rejected_df = check(
        route_stops, unwritable_name=r"stop_name RLIKE '[,:\r\n]'"
    )
    names_expr = "array_join(sort_array(collect_list(struct(stop_no, stop_name))).stop_name, ',')"
    routes = (
        valid_df.groupBy("line_id", "direction")
        .agg(*aliased_columns(names=names_expr))
        .orderBy("line_id", "direction")
    )
    return ValidationResult(
        routes.selectExpr("concat(line_id, ',', direction, ':', names) AS raw_line"),
        rejected_df,
    )


def _line_errors(lines: DataFrame, fault: str = "bad_line") -> DataFrame:
    return lines.selectExpr(
        "row_no", "0 AS field_no", f"'{fault}' AS fault", "raw_line AS raw_text"
    )


def _cell_errors(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "row_no", "cell_no + 1 AS field_no", "'bad_cell' AS fault", "cell AS raw_text"
    )


def _headway_errors(lines: DataFrame, sections: DataFrame) -> DataFrame:
    """Return errors for invalid time slots, lines past the end of the timetable, and missing or malformed section fields."""
    valid_slot_df, invalid_slot_df = check(
        lines, bad_line=does_not_match("substring_index(raw_line, ',', 1)", _SLOT)
    )
    cells = (
        valid_slot_df.withColumn(
            "codes", sections.selectExpr("collect_set(section_code)").scalar()
        )
        .selectExpr("row_no", "raw_line", "posexplode(codes) AS (place, code)")
        .selectExpr(
            "row_no",
            *aliased_exprs(
                cell_no="place + 1", cell="split_part(raw_line, ',', place + 2)"
            ),
        )
    )
    return (
        _line_errors(invalid_slot_df)
        .unionByName(
            _line_errors(lines.where(f"row_no > {_TIMETABLE_LINES}"), "surplus_line")
        )
        .unionByName(_cell_errors(cells.where(does_not_match("cell", _HEADWAY))))
    )


@dataclass(frozen=True)
class SideFiles:
    """Reader for a directory of side files: preloaded tables of lines or, if `raw`, the files in `RAW_FILES`.

    Sections have no text format and always come from the `metro_sections` table. Requesting a
    missing file raises `MissingInputError` before any processing starts.
    """

    spark: SparkSession
    folder: str
    raw: bool = False

    def _lines(self, table: str) -> DataFrame:
        if not self.raw:
            return coalesce_if_tiny(load_table(self.spark, self.folder, table))
        file_name, encoding = RAW_FILES[table]
        return read_side_file(self.spark, f"{self.folder}/{file_name}", encoding)

    def requiring(self, tables: Sequence[str]) -> "SideFiles":
        """Check that the given tables exist and return `self`."""
        for table in tables:
            self._lines(table)
        return self

    def stations(self) -> ValidationResult:
        return parse_stations(self._lines("metro_stations"))

    def paths(self) -> ValidationResult:
        return parse_paths(self._lines("metro_paths"))

    def run_times(self) -> ValidationResult:
        return parse_run_times(self._lines("metro_run_times"))

    def sections(self) -> DataFrame:
        return coalesce_if_tiny(load_table(self.spark, self.folder, "metro_sections"))

    def headways(self) -> ValidationResult:
        return parse_headways(self._lines("metro_headways"), self.sections())

    def route_map(self) -> RouteMap:
        return RouteMap(self.stations().rows, self.paths().rows)

    def timetable(self) -> Timetable:
        return Timetable(self.sections(), self.headways().rows)

    def route_stops(self) -> ValidationResult:
        return parse_route_stops(self._lines("bus_routes"))

    def faults(self, tables: Sequence[str] = tuple(RAW_FILES)) -> DataFrame:
        """Return parse errors as `side_file`, `row_no`, `field_no` (0 for a whole line), `fault`, `raw_text`."""
        error_builders = {
            "metro_stations": lambda: _line_errors(self.stations().rejects),
            "metro_paths": lambda: _line_errors(self.paths().rejects),
            "metro_run_times": lambda: _cell_errors(self.run_times().rejects),
            "metro_headways": lambda: _headway_errors(
                self._lines("metro_headways"), self.sections()
            ),
            "bus_routes": lambda: _line_errors(self.route_stops().rejects),
        }
        error_dfs = (
            error_builders[table]().selectExpr(f"'{table}' AS side_file", "*")
            for table in tables
        )
        return reduce(DataFrame.unionByName, error_dfs)
