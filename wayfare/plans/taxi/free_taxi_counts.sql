WITH heard AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, ts), ts + INTERVAL 1 HOUR, INTERVAL 5 MINUTE)) AS mark_ts
    FROM taxi_ping_cells
), present AS (
    SELECT *
    FROM heard
    WHERE ts <= mark_ts
    QUALIFY row_number() OVER (PARTITION BY taxi_id, mark_ts ORDER BY ts DESC, seq DESC) = 1
)
SELECT mark_ts, cell_x, cell_y, count(*) AS taxis, count(*) FILTER (free_flag = 1) AS free_taxis,
       count(*) FILTER (free_flag = 0) AS occupied_taxis
FROM present
GROUP BY ALL
