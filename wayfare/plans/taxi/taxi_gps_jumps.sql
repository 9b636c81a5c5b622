WITH around AS (
    SELECT *, lead(is_jump) OVER track AS jumps_out, gap + lead(gap) OVER track AS bypass_seconds,
           lead(lon) OVER track AS lon_after, lead(lat) OVER track AS lat_after
    FROM taxi_steps
    WINDOW track AS (PARTITION BY taxi_id ORDER BY point_no)
), bypassed AS (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(sin(radians(lat_after - lat_before) / 2) ^ 2
        + cos(radians(lat_after)) * cos(radians(lat_before)) * sin(radians(lon_after - lon_before) / 2) ^ 2)))
        / greatest(bypass_seconds, 1) * 3600 AS bypass_speed
    FROM around
)
SELECT taxi_id, count(step_seconds) AS step_count, count(*) FILTER (is_jump) AS jumps,
       count(*) FILTER (is_jump AND jumps_out AND bypass_speed <= 250) AS spikes,
       max(km) FILTER (is_jump) AS longest_jump_km
FROM bypassed
GROUP BY ALL
