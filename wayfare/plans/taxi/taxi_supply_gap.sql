WITH demand AS (
    SELECT date_trunc('hour', bucket_ts) AS hour_ts, cell_x, cell_y, count(*) AS pickups
    FROM taxi_segments
    WHERE pickup = 1
    GROUP BY ALL
), supplied AS (
    SELECT *, (SELECT count(DISTINCT taxi_id) FROM taxi_segments s
               WHERE s.free_flag = 1 AND date_trunc('hour', s.bucket_ts) = d.hour_ts
                 AND abs(s.cell_x - d.cell_x) <= 1 AND abs(s.cell_y - d.cell_y) <= 1) AS vacant_taxis
    FROM demand d
)
SELECT *, pickups / greatest(vacant_taxis, 1) AS pressure,
       (row_number() OVER (PARTITION BY hour_ts ORDER BY pressure DESC, pickups DESC, cell_x, cell_y))::INT AS gap_rank
FROM supplied
