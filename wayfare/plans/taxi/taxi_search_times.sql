WITH searches AS (
    SELECT *, date_diff('second', dropoff_ts, lead(pickup_ts) OVER shift) AS search_seconds,
           lead([from_x, from_y]) OVER shift = [to_x, to_y] AS stayed
    FROM rides_with_cells
    WINDOW shift AS (PARTITION BY shift_id ORDER BY first_no)
)
SELECT to_x AS cell_x, to_y AS cell_y, hour(dropoff_ts)::INT AS hour_of_day, count(*) AS dropoffs,
       count(search_seconds) AS rehired, count(*) FILTER (stayed) AS rehired_in_cell,
       median(search_seconds) AS median_search_seconds
FROM searches
GROUP BY ALL
