WITH keyed AS (
    SELECT trip_id, replace(replace(origin, ' ', ''), '号线', '') AS origin_key,
           replace(replace(dest, ' ', ''), '号线', '') AS dest_key
    FROM metro_trips
), judged AS (
    SELECT keyed.*, string_split(station_ids, ',') AS ids,
           CASE WHEN origin_key = dest_key THEN 'same_key'
                WHEN origin_key NOT IN (SELECT station_key FROM read_stations)
                  OR dest_key NOT IN (SELECT station_key FROM read_stations) THEN 'unknown_station'
                WHEN station_ids IS NULL THEN 'no_path'
                ELSE 'ok' END AS status
    FROM keyed LEFT JOIN read_paths USING (origin_key, dest_key)
)
SELECT trip_id, origin_key, dest_key, status,
       if(status = 'ok', ids[1], NULL) AS entry_id,
       if(status = 'ok', if(ids[-2][1:2] <> ids[-1][1:2], ids[-2], ids[-1]), NULL) AS exit_id
FROM judged
