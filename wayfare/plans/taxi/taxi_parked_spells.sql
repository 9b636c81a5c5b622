WITH standing AS (
    SELECT *, point_no - row_number() OVER (PARTITION BY shift_id, cell_x, cell_y ORDER BY point_no) AS spell_no
    FROM taxi_steps
    WHERE free_flag = 1 AND speed < 10
)
SELECT arg_min(seq, point_no) AS spell_id, taxi_id, cell_x, cell_y, min(ts) AS start_ts,
       date_diff('second', min(ts), max(ts)) AS spell_seconds, count(*) AS pings,
       avg(lon) AS mean_lon, avg(lat) AS mean_lat
FROM standing
GROUP BY taxi_id, shift_id, cell_x, cell_y, spell_no
HAVING spell_seconds >= 600
