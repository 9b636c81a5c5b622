WITH flows AS (
    SELECT a.station_id AS from_id, b.station_id AS to_id, time_bucket(INTERVAL 30 MINUTE, a.pass_ts) AS slot_ts,
           count(*) AS riders
    FROM trip_station_passes a JOIN trip_station_passes b ON a.trip_id = b.trip_id AND b.pos = a.pos + 1
    WHERE a.station_id[1:2] = b.station_id[1:2]
    GROUP BY ALL
), directed AS (
    SELECT *, ((to_id <= from_id) <> (list_sort([from_id, to_id]) = ['0401', '0426']))::INT AS direction,
           CASE WHEN isodow(slot_ts) < 5 THEN 1 WHEN isodow(slot_ts) = 5 THEN 5 ELSE 6 END AS day_class,
           printf('%02d%02d', greatest(hour(slot_ts), 5), minute(slot_ts)) AS service_slot
    FROM flows
), sectioned AS (
    SELECT *, (SELECT arg_max(section_code, row_no) FROM metro_sections s
               WHERE metro_line = from_id[1:2]::INT AND s.direction = directed.direction
                 AND from_id::INT BETWEEN id_from AND id_to) AS section_code
    FROM directed
)
SELECT from_id, to_id, slot_ts, riders, headway_minutes, riders * headway_minutes / 30 AS riders_per_train
FROM sectioned LEFT JOIN read_headways USING (day_class, service_slot, section_code)
