"""Reports on metro flows, stations, riders and the network."""

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.metro import flows, network, riders, stations
from wayfare.operators.metro.trips import pair_trips
from wayfare.plans.metro.data import MetroData
from wayfare.sources.side_files import SideFiles
from wayfare.storage import resolve_output_folder, write_table


def metro_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and median duration per origin-destination (OD) pair, day type and hour."""
    return flows.od_matrix(MetroData(spark, data_dir).routed_trips)


def od_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the OD matrix of paired trips to match gate totals, compensating for missing taps."""
    metro = MetroData(spark, data_dir)
    return flows.balance_to_gates(metro.routed_trips, metro.gate_taps)


def model_vs_observed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station pairs whose observed travel times deviate from the timetable."""
    metro = MetroData(spark, data_dir)
    return flows.compare_with_timetable(metro.boardings, metro.timed_paths)


def metro_hop_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count riders per hour on each hop between adjacent stations and flag each line's busiest hop."""
    metro = MetroData(spark, data_dir)
    return flows.hop_flows(metro.boardings, metro.timed_paths)


def metro_train_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate train occupancy per hop and half hour to identify where more trains are needed."""
    metro = MetroData(spark, data_dir)
    return flows.train_loads(
        metro.boardings,
        metro.timed_paths,
        metro.route_map,
        metro.side_files.timetable(),
    )


def metro_fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fare table from fares paid, and report revenue and trips charged a different fare."""
    return flows.audit_fares(pair_trips(MetroData(spark, data_dir).gate_taps, "fare"))


def metro_transfer_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers per interchange, platform pair and hour."""
    metro = MetroData(spark, data_dir)
    return flows.transfer_volumes(metro.boardings, metro.timed_paths)


def riders_in_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count riders in the metro system at five-minute intervals."""
    return flows.count_riders_in_system(MetroData(spark, data_dir).trips)


def approx_trip_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail journey times between lines, by day type."""
    return flows.estimate_journey_times(MetroData(spark, data_dir).routed_trips)


def station_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per station and day."""
    return stations.peak_hours(MetroData(spark, data_dir).throughput)


def top_crowded_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most crowded platforms per day."""
    return stations.most_crowded_platforms(MetroData(spark, data_dir).platform_load)


def throughput_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ridership at station, line and network level, per day and across all days."""
    return stations.roll_up_throughput(MetroData(spark, data_dir).throughput)


def station_entry_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a station's entry count is unusually high or low."""
    return stations.entry_anomalies(MetroData(spark, data_dir).throughput)


def approx_station_riders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write distinct-card sketches per entry station and day, and use them to estimate daily and weekly riders."""
    sketches = stations.sketch_daily_cards(MetroData(spark, data_dir).routed_trips)
    return stations.estimate_station_cards(
        write_table(sketches, f"{resolve_output_folder(spark, out_dir)}/card_sketches")
    )


def card_home_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer home and work stations for each regularly used card."""
    return riders.infer_commutes(MetroData(spark, data_dir).routed_trips)


def multimodal_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain each card's metro trips and bus boardings into end-to-end journeys."""
    metro = MetroData(spark, data_dir)
    return riders.chain_journeys(metro.trips, metro.taps)


def _build_network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    side_files = SideFiles(spark, data_dir)
    nodes = side_files.stations().rows
    return nodes, network.build_network_edges(nodes, side_files.run_times().rows)


def metro_quickest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fastest path for every station pair, to rebuild or validate the path file."""
    return network.find_fastest_paths(*_build_network(spark, data_dir))


def signposted_path_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signposted paths that are slower than the fastest path or use edges missing from the side files."""
    (nodes, edges), metro = _build_network(spark, data_dir), MetroData(spark, data_dir)
    fastest_paths = network.find_fastest_paths(nodes, edges)
    return network.audit_signposted_paths(
        metro.routed_trips, metro.route_map.paths, edges, fastest_paths
    )


def metro_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each line, count the trips that would be delayed or left without a route if it closed."""
    nodes, edges = _build_network(spark, data_dir)
    return network.closure_impact(MetroData(spark, data_dir).routed_trips, nodes, edges)
