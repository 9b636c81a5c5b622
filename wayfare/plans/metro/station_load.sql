SELECT station_id, bucket_ts, station_key,
       count(*) FILTER (rider_state = 0) AS riding_up, count(*) FILTER (rider_state = 1) AS riding_down,
       count(*) FILTER (rider_state = 2) AS waiting_up, count(*) FILTER (rider_state = 3) AS waiting_down
FROM trip_presence
GROUP BY ALL
