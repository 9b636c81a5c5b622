SELECT line_id, direction, stop_name, count(*) AS visits, count(dwell) AS complete_visits,
       median(dwell) AS median_dwell_seconds, max(dwell) AS max_dwell_seconds
FROM bus_stop_visits
GROUP BY ALL
