SELECT cell_x, cell_y, bucket_ts - to_minutes(earlier) AS start_ts, count(*) AS samples,
       count(*) FILTER (speed < 10) AS slow_samples, avg(speed) AS mean_speed
FROM taxi_ping_cells, (VALUES (0), (5), (10)) periods(earlier)
WHERE free_flag = 0 AND speed BETWEEN 0 AND 250
GROUP BY ALL
