WITH RECURSIVE gates AS (
    SELECT station_key, count(*) FILTER (fare = 0) AS entries, count(*) FILTER (fare > 0) AS exits
    FROM metro_gate_taps
    GROUP BY ALL
), scaled AS (
    SELECT 0 AS half_sweeps, origin_key, dest_key, o.entries, d.exits, count(*) AS trips,
           count(*)::DOUBLE AS balanced_trips
    FROM routed_trips JOIN gates o ON o.station_key = origin_key JOIN gates d ON d.station_key = dest_key
    GROUP BY origin_key, dest_key, o.entries, d.exits
    UNION ALL
    SELECT half_sweeps + 1, origin_key, dest_key, entries, exits, trips,
           balanced_trips * if(half_sweeps % 2 = 0, exits / sum(balanced_trips) OVER (PARTITION BY dest_key),
                               entries / sum(balanced_trips) OVER (PARTITION BY origin_key))
    FROM scaled
    WHERE half_sweeps < 40
)
SELECT origin_key, dest_key, trips, balanced_trips
FROM scaled
WHERE half_sweeps = 40
