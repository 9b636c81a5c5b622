WITH flows AS (
    SELECT from_x, from_y, to_x, to_y,
           CASE WHEN isodow(pickup_ts) < 5 THEN 1 WHEN isodow(pickup_ts) = 5 THEN 5 ELSE 6 END AS day_class,
           count(*) AS rides, median(ride_seconds) AS median_seconds, avg(ride_km) AS mean_km
    FROM rides_with_cells
    GROUP BY ALL
)
SELECT *, rides / sum(rides) OVER (PARTITION BY from_x, from_y, day_class) AS origin_share
FROM flows
