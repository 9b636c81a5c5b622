SELECT taxi_id, row_number() OVER (PARTITION BY taxi_id ORDER BY ts, seq) AS point_no,
       ts, free_flag, lon, lat, speed, heading
FROM taxi_pings
WHERE taxi_id IS NOT NULL AND ts IS NOT NULL
