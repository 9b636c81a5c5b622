WITH paid AS (
    SELECT origin_key, dest_key, fare, count(*) OVER (PARTITION BY origin_key, dest_key, fare) AS times_paid
    FROM trip_routes JOIN card_taps ON seq = trip_id
), compared AS (
    SELECT *,
           first_value(fare) OVER (PARTITION BY origin_key, dest_key ORDER BY times_paid DESC, fare DESC) AS usual_fare
    FROM paid
)
SELECT origin_key, dest_key, usual_fare, count(*) AS trips, sum(fare)::DECIMAL(38, 2) AS revenue,
       count(*) FILTER (fare < usual_fare) AS cheaper_trips, count(*) FILTER (fare > usual_fare) AS dearer_trips
FROM compared
GROUP BY ALL
