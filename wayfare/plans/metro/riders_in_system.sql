WITH marks AS (
    SELECT in_ts, unnest(range(time_bucket(INTERVAL 5 MINUTE, in_ts), out_ts, INTERVAL 5 MINUTE)) AS mark_ts
    FROM metro_trips
    WHERE out_ts <= in_ts + INTERVAL 24 HOUR
)
SELECT mark_ts, count(*) AS riders, count(*) FILTER (in_ts <= mark_ts - INTERVAL 1 HOUR) AS long_riders
FROM marks
WHERE in_ts <= mark_ts
GROUP BY ALL
