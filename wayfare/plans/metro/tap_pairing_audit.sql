WITH neighbours AS (
    SELECT seq, lag(fare) OVER card AS fare_before, lead(fare) OVER card AS fare_after
    FROM metro_gate_taps
    WINDOW card AS (PARTITION BY card_id ORDER BY ts, seq)
)
SELECT replace(replace(station, ' ', ''), '号线', '') AS station_key,
       CASE WHEN card_id IS NULL OR ts IS NULL OR fare IS NULL THEN 'incomplete'
            WHEN fare < 0 THEN 'refund'
            WHEN fare > 0 THEN if(fare_before = 0, 'paired_exit', 'orphan_exit')
            WHEN fare_after > 0 THEN 'paired_entry'
            WHEN fare_after = 0 THEN 'replaced_entry'
            ELSE 'open_entry' END AS outcome,
       count(*) AS taps
FROM card_taps LEFT JOIN neighbours USING (seq)
WHERE travel_mode = '地铁' AND station IS NOT NULL
GROUP BY ALL
