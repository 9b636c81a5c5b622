WITH nodes AS (
    SELECT trip_id, in_ts, direction AS first_direction, wait_minutes,
           unnest(string_split(station_ids, ',')) AS station_id,
           generate_subscripts(string_split(station_ids, ','), 1) - 1 AS pos
    FROM trip_boarding_waits JOIN routed_trips USING (trip_id) JOIN read_paths USING (origin_key, dest_key)
), linked AS (
    SELECT *, lag(bare_name) OVER trip AS from_name, bare_name AS to_name, lead(station_id) OVER trip AS next_id,
           lag(metro_line) OVER trip = metro_line AS rides_in, lead(metro_line) OVER trip = metro_line AS rides_out
    FROM nodes JOIN read_stations USING (station_id)
    WINDOW trip AS (PARTITION BY trip_id ORDER BY pos)
), stepped AS (
    SELECT *,
           last_value(CASE WHEN pos = 0 THEN wait_minutes WHEN rides_in THEN coalesce(run_minutes, 0)
                           WHEN rides_out THEN 3 END IGNORE NULLS) OVER trip AS step_minutes,
           last_value(CASE WHEN pos = 0 THEN first_direction WHEN rides_in OR rides_out IS NOT TRUE THEN NULL
                           WHEN [station_id, next_id] = ['0426', '0401'] THEN 0
                           WHEN [station_id, next_id] = ['0401', '0426'] THEN 1
                           ELSE if(next_id > station_id, 0, 1) END IGNORE NULLS) OVER trip AS direction
    FROM linked LEFT JOIN read_run_times USING (from_name, to_name)
    WINDOW trip AS (PARTITION BY trip_id ORDER BY pos)
)
SELECT trip_id, pos::INT AS pos, station_id, station_key, direction, step_minutes,
       date_trunc('minute', in_ts)
           + to_minutes((sum(step_minutes) OVER (PARTITION BY trip_id ORDER BY pos))::BIGINT) AS pass_ts
FROM stepped
