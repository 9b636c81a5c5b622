-- The events whose fields pass their tests, wherever they were reported.
SELECT seq, line_id, vehicle_id, stop_name, ts, event_word = '进站' AS is_arrival,
       if(direction_word = '上行', 1, 2) AS direction
FROM bus_events
WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND regexp_full_match(line_id, '[0-9]+')
  AND event_word IN ('进站', '出站') AND direction_word IN ('上行', '下行')
