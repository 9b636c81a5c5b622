-- Every ride with the cells of its two ends and its pickup's place in the track.
WITH runs AS (
    SELECT taxi_id, run_no, min(point_no) AS first_no, max(point_no) AS last_no,
           coalesce(sum(km) FILTER (flag_before = 0 AND NOT is_jump), 0) AS inner_km
    FROM taxi_steps
    WHERE free_flag = 0
    GROUP BY ALL
)
SELECT a.seq AS ride_id, a.taxi_id, a.shift_id, a.ts AS pickup_ts, a.lon AS pickup_lon, a.lat AS pickup_lat,
       b.ts AS dropoff_ts, b.lon AS dropoff_lon, b.lat AS dropoff_lat,
       date_diff('second', a.ts, b.ts) AS ride_seconds, inner_km + if(b.is_jump, 0, b.km) AS ride_km,
       a.cell_x AS from_x, a.cell_y AS from_y, b.cell_x AS to_x, b.cell_y AS to_y, first_no
FROM runs
JOIN taxi_steps a ON a.taxi_id = runs.taxi_id AND a.point_no = first_no
JOIN taxi_steps b ON b.taxi_id = runs.taxi_id AND b.point_no = last_no + 1
WHERE a.step_seconds IS NOT NULL AND b.step_seconds IS NOT NULL
