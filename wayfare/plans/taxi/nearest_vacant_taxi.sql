WITH candidates AS (
    SELECT ride_id, seq, p.taxi_id AS nearest_taxi_id, date_diff('second', ts, pickup_ts) AS age_seconds,
           2 * 6371 * asin(least(1, sqrt(sin(radians(lat - pickup_lat) / 2) ^ 2
               + cos(radians(pickup_lat)) * cos(radians(lat)) * sin(radians(lon - pickup_lon) / 2) ^ 2))) AS nearest_km
    FROM taxi_rides r JOIN taxi_steps p ON ts BETWEEN pickup_ts - INTERVAL 60 SECOND AND pickup_ts
    WHERE p.taxi_id <> r.taxi_id AND free_flag = 1
), nearest AS (
    SELECT *
    FROM candidates
    WHERE nearest_km <= 2
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY nearest_km, age_seconds, seq DESC) = 1
)
SELECT ride_id, nearest_taxi_id, nearest_km, age_seconds
FROM taxi_rides LEFT JOIN nearest USING (ride_id)
