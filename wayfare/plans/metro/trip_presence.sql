WITH passes AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, pass_ts) AS riding_ts
    FROM trip_station_passes JOIN metro_trips USING (trip_id)
), points AS (
    SELECT trip_id, card_id, station_id, station_key, pos, riding_ts AS bucket_ts, direction AS rider_state
    FROM passes
    UNION ALL
    SELECT trip_id, card_id, station_id, station_key, -1,
           unnest(range(time_bucket(INTERVAL 5 MINUTE, in_ts), riding_ts, INTERVAL 5 MINUTE)), direction + 2
    FROM passes
    WHERE pos = 0
)
SELECT trip_id, (row_number() OVER (PARTITION BY trip_id ORDER BY pos, bucket_ts))::INT AS point_no,
       card_id, bucket_ts, station_id, station_key, rider_state
FROM points
