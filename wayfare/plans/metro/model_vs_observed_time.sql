WITH compared AS (
    SELECT trip_id, entry_id, exit_id, sum(step_minutes) AS model_minutes,
           date_diff('second', arg_max(pass_ts, pos), max(out_ts)) AS excess
    FROM trip_station_passes JOIN routed_trips USING (trip_id)
    GROUP BY ALL
)
SELECT entry_id, exit_id, count(*) AS trips, avg(model_minutes) AS mean_model_minutes,
       median(excess) AS median_excess_seconds,
       count(*) FILTER (excess > 600) AS slow_trips, count(*) FILTER (excess < 0) AS early_trips
FROM compared
GROUP BY ALL
