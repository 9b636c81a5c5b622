WITH compared AS (
    SELECT *, row_number() OVER track = 1 AS is_first, lag(free_flag) OVER track AS flag_before,
           coalesce(ts < lag(ts) OVER track + INTERVAL 1 HOUR, false) AS live,
           live AND [cell_x, cell_y] = lag([cell_x, cell_y]) OVER track AND flag_before = 1
               AND speed < 10 AND first_value(speed) OVER track < 10 AS idle
    FROM taxi_ping_cells
    WINDOW track AS (PARTITION BY taxi_id ORDER BY ts, seq)
), moved AS (
    SELECT *, count(*) FILTER (live AND NOT idle) OVER (PARTITION BY taxi_id ORDER BY ts, seq) AS moves FROM compared
)
SELECT seq, live, idle,
       count(*) FILTER (idle OR (is_first AND free_flag = 1 AND speed < 10))
           OVER (PARTITION BY taxi_id, moves ORDER BY ts, seq) AS idle_count,
       live AND NOT (idle AND idle_count >= 720) AS active,
       (active AND free_flag < flag_before)::INT AS pickup, (active AND free_flag > flag_before)::INT AS dropoff
FROM moved
