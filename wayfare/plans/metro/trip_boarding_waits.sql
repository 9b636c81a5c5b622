WITH started AS (
    SELECT trip_id, day_class, string_split(station_ids, ',') AS ids, ids[1][1:2] = ids[2][1:2] AS boards,
           printf('%02d%02d', greatest(hour(in_ts), 5), if(minute(in_ts) < 30, 0, 30)) AS service_slot,
           CASE WHEN NOT boards OR ids[1:2] = ['0426', '0401'] THEN 0
                WHEN ids[1:2] = ['0401', '0426'] THEN 1
                ELSE if(ids[2] > ids[1], 0, 1) END AS direction
    FROM routed_trips JOIN read_paths USING (origin_key, dest_key)
    WHERE ltrim(origin_key, '0123456789') <> ltrim(dest_key, '0123456789') AND nodes >= 2
      AND list_has_all((SELECT list(station_id) FROM read_stations), string_split(station_ids, ','))
), sectioned AS (
    SELECT *, (SELECT arg_max(section_code, row_no) FROM metro_sections s
               WHERE boards AND s.metro_line = ids[1][1:2]::INT AND s.direction = started.direction
                 AND ids[1]::INT BETWEEN id_from AND id_to) AS section_code
    FROM started
)
SELECT trip_id, day_class, service_slot, direction, section_code, headway_minutes,
       if(boards, ceil(headway_minutes / 2), 0)::INT AS wait_minutes
FROM sectioned LEFT JOIN read_headways USING (day_class, service_slot, section_code)
WHERE NOT boards OR headway_minutes IS NOT NULL
