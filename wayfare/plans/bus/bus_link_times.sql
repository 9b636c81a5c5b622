SELECT a.seq AS link_id, a.line_id, a.vehicle_id, a.direction, d.stop_no AS from_no, d.stop_name AS from_stop,
       a.stop_name AS to_stop, d.ts AS depart_ts, date_diff('second', d.ts, a.ts) AS link_seconds,
       row_number() OVER (PARTITION BY a.line_id ORDER BY a.direction, d.stop_no, d.ts, a.seq) AS line_pos
FROM placed_bus_events a JOIN placed_bus_events d ON d.seq = a.departure_seq
WHERE a.is_arrival AND d.direction = a.direction AND d.stop_name <> '' AND d.stop_no <> 0
  AND a.stop_no = d.stop_no + 1
