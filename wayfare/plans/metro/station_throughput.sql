WITH passages AS (
    SELECT entry_id AS station_id, in_ts AS ts, origin_key AS tapped, true AS is_entry FROM routed_trips
    UNION ALL
    SELECT exit_id, out_ts, dest_key, false FROM routed_trips
)
SELECT station_id, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_ts,
       max(station_id[1:2]::INT || '号线' || regexp_replace(tapped, '^[0-9]+', '')) AS display_name,
       count(*) FILTER (is_entry) AS entries, count(*) FILTER (NOT is_entry) AS exits, count(*) AS total
FROM passages
GROUP BY ALL
