WITH offered AS (
    SELECT 0 AS delivery, seq, taxi_id, ts, coalesce(free_flag, 0) AS free_flag, lon, lat, speed FROM taxi_pings
    UNION ALL
    SELECT 1, seq, taxi_id, ts, free_flag, lon, lat, speed FROM ingest_pings WHERE status = 'ok'
), together AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY delivery, offered.seq) AS seq)
    FROM offered
    QUALIFY delivery = 0
         OR row_number() OVER (PARTITION BY taxi_id, ts, free_flag, lon, lat, speed ORDER BY delivery, offered.seq) = 1
), earlier AS (
    SELECT cell_x, cell_y, bucket_ts, count(*) AS segments FROM taxi_segments GROUP BY ALL
), recomputed AS (
    WITH taxi_pings AS (SELECT * FROM together) SELECT * FROM ({{taxi_cell_stats}})
)
SELECT recomputed.*, coalesce(segments, 0) AS segments_before
FROM recomputed LEFT JOIN earlier USING (cell_x, cell_y, bucket_ts)
