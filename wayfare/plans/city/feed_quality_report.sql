WITH records AS (
    SELECT 'card_taps' AS feed, seq, ts, [card_id] AS source,
           card_id IS NULL OR ts IS NULL OR station IS NULL OR travel_mode IS NULL OR fare IS NULL AS incomplete,
           seq > min(seq) OVER (PARTITION BY card_id, ts, station, travel_mode, fare) AS resent
    FROM card_taps
    UNION ALL
    SELECT 'bus_events', seq, ts, [line_id, vehicle_id],
           ts IS NULL OR (vehicle_id || line_id || stop_name || event_word || direction_word) IS NULL,
           seq > min(seq) OVER (PARTITION BY vehicle_id, line_id, stop_name, event_word, direction_word, ts)
    FROM bus_events
    UNION ALL
    SELECT 'taxi_pings', seq, ts, [taxi_id],
           ts IS NULL OR (taxi_id || heading) IS NULL OR (free_flag + lon + lat + speed) IS NULL,
           seq > min(seq) OVER (PARTITION BY taxi_id, ts, free_flag, lon, lat, speed, heading)
    FROM taxi_pings
), sourced AS (
    SELECT *, list_count(source) = len(source) AS has_source,
           count(*) OVER (PARTITION BY feed, source) AS source_rows,
           ts < max(ts) OVER (PARTITION BY feed, source ORDER BY seq) AS late
    FROM records
)
SELECT feed, count(seq) AS row_count, count(*) FILTER (incomplete) AS incomplete_rows,
       count(*) FILTER (resent) AS resent_rows, count(DISTINCT source) FILTER (has_source) AS sources,
       coalesce(max(source_rows) FILTER (has_source), 0) AS top_source_rows,
       count(*) FILTER (has_source AND late) AS late_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (VALUES ('card_taps'), ('bus_events'), ('taxi_pings')) feeds(feed) LEFT JOIN sourced USING (feed)
GROUP BY feed
