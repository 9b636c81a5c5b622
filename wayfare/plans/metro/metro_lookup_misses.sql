WITH trips AS (
    SELECT *, string_split(station_ids, ',') AS ids,
           [id FOR id IN ids IF NOT list_contains(known_ids, id)] AS unknown_ids
    FROM metro_trips JOIN trip_routes USING (trip_id) LEFT JOIN read_paths USING (origin_key, dest_key),
         (SELECT coalesce(list(station_id), []) AS known_ids FROM read_stations)
    WHERE ltrim(origin_key, '0123456789') <> ltrim(dest_key, '0123456789')
), unboarded AS (
    SELECT *, CASE WHEN ids[1:2] = ['0426', '0401'] THEN 0 WHEN ids[1:2] = ['0401', '0426'] THEN 1
                   ELSE if(ids[2] > ids[1], 0, 1) END AS direction,
           CASE WHEN isodow(in_ts) < 5 THEN 1 WHEN isodow(in_ts) = 5 THEN 5 ELSE 6 END AS day_class,
           printf('%02d%02d', greatest(hour(in_ts), 5), if(minute(in_ts) < 30, 0, 30)) AS service_slot
    FROM trips ANTI JOIN trip_boarding_waits USING (trip_id)
    WHERE status = 'ok' AND nodes >= 2 AND len(unknown_ids) = 0
), sectioned AS (
    SELECT *, (SELECT arg_max(section_code, row_no) FROM metro_sections s
               WHERE s.metro_line = ids[1][1:2]::INT AND s.direction = unboarded.direction
                 AND ids[1]::INT BETWEEN id_from AND id_to) AS section_code
    FROM unboarded
), misses AS (
    SELECT trip_id, 'unknown_station' AS kind, item
    FROM (SELECT trip_id, unnest([origin_key, dest_key]) AS item FROM trips)
    WHERE item NOT IN (SELECT station_key FROM read_stations)
    UNION
    SELECT trip_id, 'no_path', origin_key || '-' || dest_key FROM trips WHERE status = 'no_path'
    UNION
    SELECT trip_id, 'unknown_id', unnest(unknown_ids) FROM trips WHERE status = 'ok'
    UNION
    SELECT trip_id, 'no_section', ids[1] || ',' || direction FROM sectioned WHERE section_code IS NULL
    UNION
    SELECT trip_id, 'no_headway', concat_ws(',', day_class, service_slot, section_code)
    FROM sectioned WHERE section_code IS NOT NULL
    UNION
    SELECT a.trip_id, 'no_run_time', least(a.station_id, b.station_id) || '-' || greatest(a.station_id, b.station_id)
    FROM trip_station_passes a JOIN trip_station_passes b ON b.trip_id = a.trip_id AND b.pos = a.pos + 1
    WHERE a.station_id[1:2] = b.station_id[1:2] AND b.step_minutes = 0
)
SELECT kind, item, count(*) AS trips, min(in_ts) AS first_ts, max(in_ts) AS last_ts
FROM misses JOIN metro_trips USING (trip_id)
GROUP BY ALL
