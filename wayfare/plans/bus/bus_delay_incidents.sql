WITH delayed AS (
    SELECT *, median(link_seconds) OVER street AS usual_seconds
    FROM bus_link_times
    WINDOW street AS (PARTITION BY from_stop, to_stop)
    QUALIFY count(*) OVER street >= 5 AND link_seconds > 2 * usual_seconds
)
SELECT link_id, line_id, from_stop, to_stop, depart_ts, link_seconds, usual_seconds,
       EXISTS (FROM delayed o
               WHERE o.from_stop = d.from_stop AND o.to_stop = d.to_stop
                 AND (o.line_id <> d.line_id OR o.vehicle_id <> d.vehicle_id)
                 AND abs(date_diff('second', o.depart_ts, d.depart_ts)) <= 900) AS is_shared
FROM delayed d
