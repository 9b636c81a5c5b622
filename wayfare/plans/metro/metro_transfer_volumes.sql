WITH rides AS (
    SELECT a.trip_id, a.pos, a.station_id AS to_id, a.direction AS to_direction,
           lag(b.pos) OVER trip AS alighted_pos, lag(b.station_id) OVER trip AS from_id,
           lag(b.direction) OVER trip AS from_direction, lag(b.pass_ts) OVER trip AS alighted_ts
    FROM trip_station_passes a JOIN trip_station_passes b ON a.trip_id = b.trip_id AND b.pos = a.pos + 1
    WHERE a.station_id[1:2] = b.station_id[1:2]
    WINDOW trip AS (PARTITION BY a.trip_id ORDER BY a.pos)
)
SELECT from_id, from_direction, to_id, to_direction, date_trunc('hour', alighted_ts) AS hour_ts,
       count(*) AS transfers, count(DISTINCT card_id) AS cards
FROM rides JOIN metro_trips USING (trip_id)
WHERE pos > alighted_pos
GROUP BY ALL
