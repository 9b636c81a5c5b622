WITH RECURSIVE rides AS (
    SELECT date_trunc('hour', depart_ts) AS hour_ts, from_stop, to_stop,
           date_diff('second', hour_ts, depart_ts) AS departs, departs + link_seconds AS arrives
    FROM bus_link_times WHERE arrives < 3600
), journeys AS (
    SELECT hour_ts, from_stop AS stop_name, to_stop, arrives FROM rides
    UNION
    SELECT j.hour_ts, j.stop_name, r.to_stop, r.arrives
    FROM journeys j JOIN rides r ON r.hour_ts = j.hour_ts AND r.from_stop = j.to_stop AND r.departs >= j.arrives
)
SELECT hour_ts, stop_name, count(earliest) AS reachable_stops, avg(earliest) AS mean_seconds
FROM (
    SELECT hour_ts, stop_name, to_stop, min(arrives) FILTER (to_stop <> stop_name) AS earliest
    FROM journeys GROUP BY ALL
)
GROUP BY ALL
