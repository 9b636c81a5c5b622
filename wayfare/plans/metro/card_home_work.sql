WITH first_trips AS (
    SELECT card_id, in_ts, ltrim(origin_key, '0123456789') AS home_name, ltrim(dest_key, '0123456789') AS work_name
    FROM routed_trips
    WHERE isodow(in_ts) <= 5 AND home_name <> work_name
    QUALIFY row_number() OVER (PARTITION BY card_id, in_ts::DATE ORDER BY in_ts, trip_id) = 1
), pairs AS (
    SELECT card_id, home_name, work_name, (sum(count(*)) OVER (PARTITION BY card_id))::BIGINT AS travel_days,
           count(*) AS commute_days, avg(60 * hour(in_ts) + minute(in_ts)) AS mean_start_minute
    FROM first_trips
    GROUP BY card_id, home_name, work_name
)
SELECT *
FROM pairs
WHERE commute_days >= 3
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY commute_days DESC, home_name, work_name) = 1
