WITH measured AS (
    SELECT * FROM taxi_ping_cells WHERE free_flag = 0 AND speed BETWEEN 0 AND 250
), free_flow AS (
    SELECT cell_x, cell_y, list_sort(list(speed))[(85 * count(*) + 99) // 100] AS free_flow_speed
    FROM measured
    GROUP BY ALL
), hourly AS (
    SELECT cell_x, cell_y, CASE WHEN isodow(ts) < 5 THEN 1 WHEN isodow(ts) = 5 THEN 5 ELSE 6 END AS day_class,
           hour(ts)::INT AS hour_of_day, count(*) AS samples, avg(speed) AS mean_speed
    FROM measured
    GROUP BY ALL
)
SELECT *, free_flow_speed / nullif(mean_speed, 0) AS congestion_index
FROM hourly JOIN free_flow USING (cell_x, cell_y)
