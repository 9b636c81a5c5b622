WITH legs AS (
    SELECT card_id, trip_id AS leg_id, in_ts AS starts, out_ts AS ends, 'M' AS kind FROM metro_trips
    UNION ALL
    SELECT card_id, min(seq), ts, ts, 'B'
    FROM card_taps
    WHERE travel_mode = '公交' AND card_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY card_id, ts
), paused AS (
    SELECT *, date_diff('second', max(ends) OVER (PARTITION BY card_id ORDER BY starts, leg_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), starts) AS pause
    FROM legs
), numbered AS (
    SELECT *, sum(if(pause <= 1800, 0, 1)) OVER (PARTITION BY card_id ORDER BY starts, leg_id) AS journey_no
    FROM paused
)
SELECT first(leg_id ORDER BY starts, leg_id) AS journey_id, card_id, min(starts) AS start_ts, max(ends) AS end_ts,
       count(*) FILTER (kind = 'M') AS metro_legs, count(*) FILTER (kind = 'B') AS bus_legs,
       string_agg(kind, '' ORDER BY starts, leg_id) AS leg_pattern
FROM numbered
GROUP BY card_id, journey_no
