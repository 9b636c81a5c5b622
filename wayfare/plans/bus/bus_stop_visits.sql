-- One row per stay of a bus at a stop; only a stay with a departure after an arrival has a dwell.
SELECT line_id, vehicle_id, visit_no, direction, stop_name, min(ts) AS visit_ts,
       if(string_agg(if(is_arrival, 'a', 'd'), '' ORDER BY ts, seq) LIKE '%ad%',
          date_diff('second', min(ts) FILTER (is_arrival), max(ts) FILTER (NOT is_arrival)), NULL) AS dwell
FROM placed_bus_events
GROUP BY ALL
