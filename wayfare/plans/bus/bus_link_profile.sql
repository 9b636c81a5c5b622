SELECT line_id, direction, from_stop, to_stop,
       CASE WHEN isodow(depart_ts) < 5 THEN 1 WHEN isodow(depart_ts) = 5 THEN 5 ELSE 6 END AS day_class,
       hour(depart_ts)::INT AS hour_of_day, from_no, count(*) AS links, avg(link_seconds) AS mean_seconds,
       list_sort(list(link_seconds))[(50 * count(*) + 99) // 100] AS p50_seconds,
       list_sort(list(link_seconds))[(90 * count(*) + 99) // 100] AS p90_seconds
FROM bus_link_times
GROUP BY ALL
