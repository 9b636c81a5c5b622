WITH hourly AS (
    SELECT station_id, date_trunc('hour', bucket_ts) AS hour_ts, sum(entries)::BIGINT AS counted
    FROM station_throughput
    WHERE entries > 0
    GROUP BY ALL
), grid AS (
    SELECT station_id, travel_date + to_hours(hour_of_day) AS hour_ts
    FROM (SELECT DISTINCT station_id FROM hourly), (SELECT DISTINCT hour_ts::DATE AS travel_date FROM hourly),
         range(24) clock(hour_of_day)
), compared AS (
    SELECT station_id, hour_ts, coalesce(counted, 0) AS entries,
           median(entries) OVER (PARTITION BY station_id, hour(hour_ts), isodow(hour_ts) > 5) AS usual_entries
    FROM grid LEFT JOIN hourly USING (station_id, hour_ts)
)
SELECT *, (entries - usual_entries) / sqrt(usual_entries + 1) AS score
FROM compared
WHERE abs(score) >= 3
