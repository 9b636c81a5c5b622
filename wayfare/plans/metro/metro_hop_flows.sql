WITH flows AS (
    SELECT a.station_id AS from_id, b.station_id AS to_id, date_trunc('hour', a.pass_ts) AS hour_ts,
           a.station_id[1:2]::INT AS metro_line, count(*) AS riders
    FROM trip_station_passes a JOIN trip_station_passes b ON a.trip_id = b.trip_id AND b.pos = a.pos + 1
    WHERE a.station_id[1:2] = b.station_id[1:2]
    GROUP BY ALL
)
SELECT *, riders = max(riders) OVER (PARTITION BY metro_line, hour_ts) AS is_peak_hop
FROM flows
