SELECT (depart_ts + to_seconds(link_seconds))::DATE AS run_date, line_id, direction, count(*) AS links,
       sum(link_seconds)::BIGINT AS total_seconds,
       count(*) FILTER (depart_ts::DATE < (depart_ts + to_seconds(link_seconds))::DATE) AS carried_links
FROM bus_link_times
GROUP BY ALL
