WITH termini AS (SELECT line_id, direction, max(stop_no) AS terminus_no FROM read_route_stops GROUP BY ALL)
SELECT first(seq ORDER BY ts, seq) AS run_id, line_id, vehicle_id, direction, min(ts) AS start_ts,
       date_diff('second', min(ts), max(ts)) AS run_seconds, count(DISTINCT stop_name) AS stops_seen,
       first(stop_no ORDER BY ts, seq) <= 1 AND last(stop_no ORDER BY ts, seq) = terminus_no AS is_complete
FROM placed_bus_events JOIN termini USING (line_id, direction)
GROUP BY line_id, vehicle_id, run_no, direction, terminus_no
