SELECT coalesce(e.line_id, '') AS line_id,
       CASE WHEN v.seq IS NULL THEN 'invalid'
            WHEN a.seq IS NULL THEN 'unknown_stop'
            WHEN NOT a.is_arrival THEN 'departure'
            WHEN d.seq IS NULL OR d.stop_no = 0 OR d.stop_name = '' THEN 'no_departure'
            WHEN d.direction <> a.direction THEN 'other_direction'
            WHEN a.stop_no <> d.stop_no + 1 THEN 'not_next_stop'
            ELSE 'link' END AS outcome,
       count(*) AS event_count
FROM bus_events e
LEFT JOIN valid_bus_events v ON v.seq = e.seq
LEFT JOIN placed_bus_events a ON a.seq = e.seq
LEFT JOIN placed_bus_events d ON d.seq = a.departure_seq
GROUP BY ALL
