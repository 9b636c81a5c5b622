SELECT e.seq AS entry_seq, e.card_id, e.ts AS entry_ts, e.station AS metro_station, b.seq AS bus_seq,
       b.station AS bus_name, date_diff('second', b.ts, e.ts) AS gap_seconds
FROM card_taps e JOIN card_taps b ON b.card_id = e.card_id AND b.ts BETWEEN e.ts - INTERVAL 1800 SECOND AND e.ts
WHERE e.travel_mode = '地铁' AND e.fare = 0 AND e.station IS NOT NULL
  AND b.travel_mode = '公交' AND b.station IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY b.ts DESC, b.seq DESC) = 1
