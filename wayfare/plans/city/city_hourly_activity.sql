WITH activity AS (
    SELECT bucket_ts AS ts, entries, exits FROM station_throughput
    UNION ALL BY NAME
    SELECT depart_ts AS ts, [line_id, vehicle_id] AS bus, link_seconds FROM bus_link_times
    UNION ALL BY NAME
    SELECT bucket_ts AS ts, taxi_id, pickup, speed FROM taxi_segments
)
SELECT date_trunc('hour', ts) AS hour_ts,
       coalesce(sum(entries), 0)::BIGINT AS metro_entries, coalesce(sum(exits), 0)::BIGINT AS metro_exits,
       count(bus) AS bus_links, count(DISTINCT bus) AS buses, median(link_seconds) AS median_link_seconds,
       count(DISTINCT taxi_id) AS taxis, coalesce(sum(pickup), 0)::BIGINT AS taxi_pickups, avg(speed) AS taxi_speed
FROM activity
GROUP BY ALL
