SELECT 'station_throughput' AS product,
       concat_ws(',', station_id, bucket_ts) || chr(9)
           || concat_ws(',', display_name, entries, exits, total) AS text_line
FROM station_throughput
UNION ALL
SELECT 'station_load',
       concat_ws(',', station_id, station_key, bucket_ts::DATE, bucket_ts::TIME) || chr(9)
           || concat_ws(',', riding_up, riding_down, waiting_up, waiting_down)
FROM station_load
UNION ALL
SELECT 'bus_link_times',
       line_id || chr(9) || concat_ws(',', direction, from_no, from_stop || '-' || to_stop, depart_ts, link_seconds)
FROM bus_link_times
