WITH totals(product, row_count, total) AS (
    SELECT 'metro_trips', count(*), count(DISTINCT card_id) FROM metro_trips
    UNION ALL SELECT 'station_throughput', count(*), sum(total) FROM station_throughput
    UNION ALL SELECT 'trip_timelines', count(*), sum(points) FROM trip_timelines
    UNION ALL SELECT 'station_load', count(*), sum(riding_up + riding_down + waiting_up + waiting_down)
              FROM station_load
    UNION ALL SELECT 'bus_link_times', count(*), sum(link_seconds) FROM bus_link_times
    UNION ALL SELECT 'taxi_trajectories', count(*), count(DISTINCT taxi_id) FROM taxi_trajectories
    UNION ALL SELECT 'taxi_segments', count(*), sum(pickup) FROM taxi_segments
    UNION ALL SELECT 'taxi_cell_stats', count(*), sum(pickups) FROM taxi_cell_stats
)
SELECT product, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM totals
