-- Every usable ping with its shift, its run of equal occupancy, and the step that leads to it.
WITH paired AS (
    SELECT c.*, lon, lat, row_number() OVER track AS point_no, lag(c.free_flag) OVER track AS flag_before,
           date_diff('second', lag(c.ts) OVER track, c.ts) AS gap,
           lag(lon) OVER track AS lon_before, lag(lat) OVER track AS lat_before
    FROM taxi_ping_cells c JOIN taxi_pings USING (seq)
    WINDOW track AS (PARTITION BY c.taxi_id ORDER BY c.ts, seq)
), measured AS (
    SELECT *, if(gap < 3600, gap, NULL) AS step_seconds,
           if(gap < 3600, 2 * 6371 * asin(least(1, sqrt(sin(radians(lat - lat_before) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(lat_before)) * sin(radians(lon - lon_before) / 2) ^ 2))), NULL) AS km
    FROM paired
)
SELECT *, km / greatest(gap, 1) * 3600 > 250 AS is_jump,
       last_value(if(gap < 3600, NULL, seq) IGNORE NULLS) OVER track AS shift_id,
       sum(if(gap < 3600 AND (free_flag = 0) = (flag_before = 0), 0, 1)) OVER track AS run_no
FROM measured
WINDOW track AS (PARTITION BY taxi_id ORDER BY point_no)
