SELECT shift_id, taxi_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pings,
       coalesce(sum(step_seconds) FILTER (flag_before = 0), 0)::BIGINT AS occupied_seconds,
       coalesce(sum(step_seconds) FILTER (flag_before <> 0), 0)::BIGINT AS vacant_seconds,
       coalesce(sum(km) FILTER (flag_before = 0 AND NOT is_jump), 0) AS occupied_km,
       coalesce(sum(km) FILTER (flag_before <> 0 AND NOT is_jump), 0) AS vacant_km,
       occupied_seconds / nullif(date_diff('second', start_ts, end_ts), 0) AS utilisation
FROM taxi_steps
GROUP BY shift_id, taxi_id
