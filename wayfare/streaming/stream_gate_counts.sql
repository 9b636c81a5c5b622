SELECT station_key, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_ts,
       count(*) FILTER (fare = 0) AS entry_taps, count(*) FILTER (fare > 0) AS exit_taps
FROM (SELECT DISTINCT * EXCLUDE (seq) FROM metro_gate_taps) SEMI JOIN read_stations USING (station_key)
GROUP BY ALL
