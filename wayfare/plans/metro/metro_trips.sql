SELECT seq AS trip_id, card_id, lag(ts) OVER card AS in_ts, ts AS out_ts,
       trim(lag(station) OVER card, ' ') AS origin, trim(station, ' ') AS dest
FROM metro_gate_taps
WINDOW card AS (PARTITION BY card_id ORDER BY ts, seq)
QUALIFY fare > 0 AND lag(fare) OVER card = 0
