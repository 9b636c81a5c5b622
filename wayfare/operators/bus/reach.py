"""Stop reachability based on observed bus movements."""

from pyspark.sql import DataFrame

from wayfare.functions.clock import epoch_seconds, period_index, period_start
from wayfare.functions.columns import aliased_exprs, aliased_columns
from wayfare.operators.graph.earliest_arrivals import earliest_arrivals

_HOUR_SECONDS = 3600


def hourly_reach(links: DataFrame) -> DataFrame:
    """Count the other stops reachable from each stop within each clock hour, with the mean arrival offset.

    A journey is a chain of links, each departing from the previous link's destination at or after its arrival.
    Stops with the same name are treated as one, transfers take no time, and walking is not modelled.
    """
    connections = links.selectExpr(
        *aliased_exprs(
            period=period_index("depart_ts", _HOUR_SECONDS),
            src="from_stop",
            dst="to_stop",
            departs=f"pmod({epoch_seconds('depart_ts')}, {_HOUR_SECONDS})",
            arrives="departs + link_seconds",
        )
    )
    non_source_arrival = "IF(node = source, NULL, arrival)"
    return (
        earliest_arrivals(connections.where(f"arrives < {_HOUR_SECONDS}"))
        .groupBy(
            *aliased_columns(
                hour_ts=period_start("period", _HOUR_SECONDS), stop_name="source"
            )
        )
        .agg(
            *aliased_columns(
                reachable_stops=f"count({non_source_arrival})",
                mean_seconds=f"avg({non_source_arrival})",
            )
        )
    )
