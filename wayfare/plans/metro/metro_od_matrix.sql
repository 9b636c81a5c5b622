SELECT entry_id, exit_id, day_class, hour(in_ts)::INT AS hour_of_day, count(*) AS trips,
       count(DISTINCT card_id) AS cards, median(trip_seconds) AS median_seconds
FROM routed_trips
GROUP BY ALL
