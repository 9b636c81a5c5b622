WITH compared AS (
    SELECT *, lag({'bucket_ts': bucket_ts, 'flag': free_flag, 'x': cell_x, 'y': cell_y})
                  OVER (PARTITION BY taxi_id ORDER BY ts, seq) AS p
    FROM taxi_ping_cells JOIN taxi_ping_flags USING (seq)
), cut AS (
    SELECT *, minute(bucket_ts) <> minute(p.bucket_ts) AS rolls_over,
           active AND (rolls_over OR [cell_x, cell_y, free_flag] <> [p.x, p.y, p.flag]) AS closes,
           sum(closes::INT) OVER (PARTITION BY taxi_id ORDER BY ts, seq) AS closed
    FROM compared
), speeds AS (
    SELECT taxi_id, closed + 1 AS closed, avg(speed) AS mean_speed
    FROM cut
    WHERE p IS NULL OR (active AND speed <= 250)
    GROUP BY taxi_id, cut.closed
)
SELECT seq AS segment_id, taxi_id, p.bucket_ts, p.flag AS free_flag, pickup, dropoff, p.x AS cell_x, p.y AS cell_y,
       CASE WHEN rolls_over THEN 8
            WHEN cell_y > p.y THEN 2 + sign(cell_x - p.x)
            WHEN cell_y < p.y THEN 6 - sign(cell_x - p.x)
            ELSE if(cell_x > p.x, 4, 0) END::INT AS move_dir,
       mean_speed AS speed
FROM cut LEFT JOIN speeds USING (taxi_id, closed)
WHERE closes
