SELECT cell_x, cell_y, bucket_ts,
       120 + (300 * cell_x + 150) / 10000 AS cell_lon, 30 + (300 * cell_y + 150) / 10000 AS cell_lat,
       count(DISTINCT taxi_id) AS taxis, sum(free_flag)::BIGINT AS free_segments, sum(pickup)::BIGINT AS pickups,
       sum(dropoff)::BIGINT AS dropoffs, avg(speed) AS speed,
       count(*) FILTER (move_dir = 0) AS dir0, count(*) FILTER (move_dir = 1) AS dir1,
       count(*) FILTER (move_dir = 2) AS dir2, count(*) FILTER (move_dir = 3) AS dir3,
       count(*) FILTER (move_dir = 4) AS dir4, count(*) FILTER (move_dir = 5) AS dir5,
       count(*) FILTER (move_dir = 6) AS dir6, count(*) FILTER (move_dir = 7) AS dir7,
       count(*) FILTER (move_dir = 8) AS dir8
FROM taxi_segments
GROUP BY cell_x, cell_y, bucket_ts
