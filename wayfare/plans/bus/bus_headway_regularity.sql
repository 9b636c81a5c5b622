WITH gaps AS (
    SELECT line_id, direction, stop_name, visit_ts::DATE AS service_date,
           date_diff('second', lag(visit_ts) OVER stop_day, visit_ts) AS gap
    FROM bus_stop_visits
    WINDOW stop_day AS (PARTITION BY line_id, direction, stop_name, visit_ts::DATE ORDER BY visit_ts)
)
SELECT line_id, direction, stop_name, service_date, count(*) AS headways, avg(gap) AS mean_headway_seconds,
       max(gap) AS max_headway_seconds, count(*) FILTER (gap < 60) AS bunched,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_seconds
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
