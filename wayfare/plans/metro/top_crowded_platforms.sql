WITH platforms AS (
    SELECT *, unnest([0, 1]) AS direction, unnest([waiting_up, waiting_down]) AS waiting FROM station_load
), daily AS (
    SELECT bucket_ts::DATE AS travel_date, station_id, station_key, direction, max(waiting) AS peak_waiting,
           first(bucket_ts ORDER BY waiting DESC, bucket_ts) AS peak_ts, sum(waiting)::BIGINT AS day_waiting
    FROM platforms
    GROUP BY ALL
)
SELECT travel_date,
       (row_number() OVER (PARTITION BY travel_date
                           ORDER BY peak_waiting DESC, day_waiting DESC, station_id, direction))::INT AS crowd_rank,
       * EXCLUDE (travel_date)
FROM daily
WHERE day_waiting > 0
QUALIFY crowd_rank <= 10
