WITH dated AS (
    SELECT *, start_ts + to_seconds(run_seconds) AS end_ts,
           unnest(generate_series(start_ts::DATE, end_ts::DATE, INTERVAL 1 DAY)) AS midnight
    FROM bus_runs
), spells AS (
    SELECT line_id, vehicle_id, midnight::DATE AS service_date,
           greatest(start_ts, midnight) AS from_ts, least(end_ts, midnight + INTERVAL 1 DAY) AS until_ts
    FROM dated
), counted AS (
    SELECT *, (SELECT count(DISTINCT vehicle_id) FROM spells other
               WHERE other.line_id = own.line_id AND own.from_ts BETWEEN other.from_ts AND other.until_ts) AS buses
    FROM spells own
)
SELECT line_id, service_date, max(buses) AS peak_buses, first(from_ts ORDER BY buses DESC, from_ts) AS peak_ts,
       sum(date_diff('second', from_ts, until_ts)) / 3600 AS bus_hours
FROM counted
GROUP BY ALL
