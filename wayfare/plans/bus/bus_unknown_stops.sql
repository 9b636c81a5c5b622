WITH unlisted AS (
    SELECT line_id, direction, stop_name, count(*) AS event_count, count(DISTINCT vehicle_id) AS vehicles,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM valid_bus_events ANTI JOIN read_route_stops USING (line_id, direction, stop_name)
    WHERE stop_name IS NOT NULL
    GROUP BY ALL
)
SELECT line_id, direction, stop_name,
       CASE WHEN NOT EXISTS (FROM read_route_stops r WHERE r.line_id = u.line_id AND r.direction = u.direction)
                THEN 'no_route'
            WHEN EXISTS (FROM read_route_stops r WHERE r.line_id = u.line_id AND r.stop_name = u.stop_name)
                THEN 'other_direction'
            ELSE 'off_route' END AS reason,
       event_count, vehicles, first_ts, last_ts
FROM unlisted u
