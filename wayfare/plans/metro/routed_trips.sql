-- The trips that have a route, with their duration.
SELECT *, date_diff('second', in_ts, out_ts) AS trip_seconds,
       CASE WHEN isodow(in_ts) < 5 THEN 1 WHEN isodow(in_ts) = 5 THEN 5 ELSE 6 END AS day_class
FROM metro_trips JOIN trip_routes USING (trip_id)
WHERE status = 'ok'
