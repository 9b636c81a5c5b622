WITH buckets AS (
    SELECT *, bucket_ts::DATE AS travel_date,
           (sum(total) OVER (PARTITION BY station_id, bucket_ts::DATE))::BIGINT AS day_total
    FROM station_throughput
), periods AS (
    SELECT station_id, travel_date, a.bucket_ts AS peak_start_ts, sum(b.entries)::BIGINT AS peak_entries,
           sum(b.exits)::BIGINT AS peak_exits, a.day_total
    FROM buckets a JOIN buckets b USING (station_id, travel_date)
    WHERE b.bucket_ts >= a.bucket_ts AND b.bucket_ts < a.bucket_ts + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT *, (peak_entries + peak_exits) / day_total AS peak_share
FROM periods
QUALIFY row_number() OVER (PARTITION BY station_id, travel_date
                           ORDER BY peak_entries + peak_exits DESC, peak_start_ts) = 1
