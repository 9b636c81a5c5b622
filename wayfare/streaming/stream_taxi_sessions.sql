WITH heard AS (
    SELECT seq, taxi_id, ts, seq IN (SELECT seq FROM taxi_ping_cells) AS usable,
           ts < lag(ts) OVER (PARTITION BY taxi_id ORDER BY ts, seq) + INTERVAL 1 HOUR AS continues
    FROM taxi_pings
    WHERE taxi_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY taxi_id ORDER BY ts, seq) AS session_no FROM heard
)
SELECT taxi_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pings,
       count(*) FILTER (NOT usable) AS unusable_pings
FROM numbered
GROUP BY taxi_id, session_no
