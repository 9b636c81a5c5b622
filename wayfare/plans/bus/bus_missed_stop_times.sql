WITH gaps AS (
    SELECT seq, line_id, vehicle_id, direction, ts, stop_no AS from_no, lead(stop_no) OVER run AS to_no,
           date_diff('second', ts, lead(ts) OVER run) AS gap
    FROM placed_bus_events
    WINDOW run AS (PARTITION BY line_id, vehicle_id, run_no ORDER BY ts, seq)
), missed AS (
    SELECT *, unnest(range(from_no + 1, to_no))::INT AS stop_no FROM gaps WHERE from_no >= 1
), stop_names AS (
    SELECT line_id, direction, stop_no, min(stop_name) AS stop_name FROM read_route_stops GROUP BY ALL
)
SELECT seq AS after_seq, stop_no, line_id, vehicle_id, direction, stop_name,
       ts + to_seconds(gap * (stop_no - from_no) // (to_no - from_no)) AS estimated_ts
FROM missed LEFT JOIN stop_names USING (line_id, direction, stop_no)
