"""Jobs that ingest bus files and publish the bus data product: travel times between adjacent stops."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayfare.incremental.bus_links import DailyLinkStore, LineLinkStore
from wayfare.models.stop_order import count_stop_transitions, learn_stop_order
from wayfare.operators.bus.events import filter_lines, validate_bus_events, with_stop_no
from wayfare.operators.bus.links import make_links, order_links
from wayfare.plans.bus.data import BusData
from wayfare.sources.csv_exports import LINKS_BY_LINE
from wayfare.sources.feeds import (
    ingest,
    parse_bus_events,
    store_parsed,
    select_parse_results,
)
from wayfare.sources.lines import read_lines
from wayfare.sources.side_files import RAW_FILES, SideFiles, format_route_lines
from wayfare.sources.sinks import quarantine_rejects, publish, run_with_reports
from wayfare.sources.tables import load_table
from wayfare.sources.upsert_table import collect_distinct_days, filter_by_days
from wayfare.storage import materialize, resolve_output_folder, overwrite_writer


def ingest_bus_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Ingest raw bus log lines into a typed table and return the parse result for each line.

    Reads the UTF-8 files in `raw_dir` if provided, otherwise the `bus_log` table.
    """
    raw_lines = (
        read_lines(spark, raw_dir)
        if raw_dir
        else load_table(spark, data_dir, "bus_log")
    )
    return select_parse_results(
        store_parsed(
            parse_bus_events(raw_lines),
            resolve_output_folder(spark, out_dir),
            "bus_lines",
        )
    )


def read_route_stops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, raw: bool = False
) -> DataFrame:
    """Read each route's numbered stops from the table of text lines, or from the UTF-8 file if `raw` is set."""
    return quarantine_rejects(
        SideFiles(spark, data_dir, raw).route_stops(),
        resolve_output_folder(spark, out_dir),
        "bus_routes",
    )


def bus_route_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer each bus line's stop order from its events alone and write a route file covering all lines.

    The output directory can be used as the raw side file directory for the bus jobs. Stops whose names
    contain a comma, colon or line break keep their number in the result but are quarantined from the file.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    events = validate_bus_events(load_table(spark, data_dir, "bus_events"))
    stops = publish(
        learn_stop_order(count_stop_transitions(events.rows)),
        None,
        out_dir,
        "bus_route_recovery",
    )
    route_file_lines = quarantine_rejects(
        format_route_lines(stops.where("stop_no IS NOT NULL")),
        out_dir,
        "bus_route_recovery",
    )
    file_name, _ = RAW_FILES["bus_routes"]
    overwrite_writer(route_file_lines).text(f"{out_dir}/{file_name}")
    return stops


def publish_links(
    events: DataFrame, rejects: DataFrame | None, side_files: SideFiles, out_dir: str
) -> DataFrame:
    """Build links from valid events, write them with their position within each bus line, and export CSV per line."""

    def write_links() -> DataFrame:
        links = order_links(
            make_links(with_stop_no(events, side_files.route_stops().rows))
        )
        published_links = publish(links, rejects, out_dir, "bus_link_times")
        LINKS_BY_LINE.write(published_links, f"{out_dir}/bus_link_times_csv")
        return published_links

    get_faults = partial(side_files.faults, ["bus_routes"])
    return run_with_reports(
        side_files.spark,
        write_links,
        out_dir,
        "bus_link_times",
        side_file_faults=get_faults,
    )


def bus_link_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lines: Sequence[str] | None = None,
) -> DataFrame:
    """Compute travel times between adjacent stops for the given `lines` (default: all) and export them per line."""
    side_files = SideFiles(spark, data_dir).requiring(["bus_routes"])
    events = load_table(spark, data_dir, "bus_events")
    filtered_events = events if lines is None else filter_lines(events, lines)
    return publish_links(
        *validate_bus_events(filtered_events),
        side_files,
        resolve_output_folder(spark, out_dir),
    )


def bus_links_from_files(
    spark: SparkSession,
    raw_dir: str,
    side_dir: str,
    out_dir: str,
    lines: Sequence[str] | None = None,
) -> DataFrame:
    """Build links from raw event and route files for the given `lines` (default: all).

    Writes one directory of sorted links per line and returns the exported rows.
    """
    side_files = SideFiles(spark, side_dir, raw=True).requiring(["bus_routes"])
    events = ingest(parse_bus_events(read_lines(spark, raw_dir)), out_dir, "bus_lines")
    publish_links(
        events if lines is None else filter_lines(events, lines),
        None,
        side_files,
        out_dir,
    )
    return LINKS_BY_LINE.read(spark, f"{out_dir}/bus_link_times_csv")


def bus_links_late_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lines: Sequence[str] = ("10450", "10221"),
    raw_dir: str | None = None,
    loaded_only: bool = False,
) -> DataFrame:
    """Rebuild the stored links for the given `lines` to include late-arriving events, and return the full table.

    Late events are read from `raw_dir` if provided, otherwise from the `bus_log` table. They are
    skipped if `loaded_only` is set. Links for other bus lines are left unchanged.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    bus = BusData(spark, data_dir)
    late_events = None
    if not loaded_only:
        raw_lines = (
            read_lines(spark, raw_dir)
            if raw_dir
            else load_table(spark, data_dir, "bus_log")
        )
        late_events = with_stop_no(
            ingest(parse_bus_events(raw_lines), out_dir, "bus_lines"), bus.route_stops
        )
    store = LineLinkStore(bus.placed_events, out_dir)
    store.repair(lines, late_events)
    return store.table.read().selectExpr(
        "line_id", "line_pos", "* EXCEPT (line_id, line_pos, link_id)"
    )


def bus_links_daily_increment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Incrementally load links for `day`, or for each day in turn if omitted, and return daily totals."""
    store = DailyLinkStore(spark, resolve_output_folder(spark, out_dir))
    events = BusData(spark, data_dir).placed_events
    if day:
        store.add_day(day, events)
    else:
        # The feed is in arrival order, so partition it by day once to avoid a full scan on every run.
        events_by_day = materialize(
            events.selectExpr("*", "date(ts) AS day"), partition_by="day"
        )
        for event_day in collect_distinct_days(events_by_day):
            store.add_day(
                event_day, filter_by_days(events_by_day, [event_day]).drop("day")
            )
    return store.daily_totals()
