SELECT seq, taxi_id, ts, coalesce(free_flag, 0) AS free_flag, speed,
       trunc((lon::FLOAT - 120::FLOAT) * 10000::FLOAT)::INT // 300 AS cell_x,
       trunc((lat::FLOAT - 30::FLOAT) * 10000::FLOAT)::INT // 300 AS cell_y,
       time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_ts
FROM taxi_pings
WHERE taxi_id IS NOT NULL AND ts IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90
  AND isfinite(lon) AND isfinite(lat) AND isfinite(speed)
