SELECT trip_id, card_id, count(*)::INT AS points,
       string_agg(concat_ws(',', strftime(bucket_ts, '%Y-%m-%d,%H:%M:%S'), station_id, station_key, rider_state),
                  '->' ORDER BY point_no) AS timeline
FROM trip_presence
GROUP BY ALL
