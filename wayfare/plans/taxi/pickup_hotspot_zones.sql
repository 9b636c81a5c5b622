WITH RECURSIVE dense AS (
    SELECT floor(pickup_lon * 500)::INT AS square_x, floor(pickup_lat * 500)::INT AS square_y, count(*) AS pickups
    FROM taxi_rides
    GROUP BY square_x, square_y
    QUALIFY count(*) > avg(count(*)) OVER ()
), reached AS (
    SELECT *, square_x AS x, square_y AS y, pickups AS pickups_there FROM dense
    UNION
    SELECT r.square_x, r.square_y, r.pickups, d.*
    FROM reached r JOIN dense d ON abs(d.square_x - x) <= 1 AND abs(d.square_y - y) <= 1
)
SELECT square_x, square_y, pickups, min([x, y])[1] AS zone_x, min([x, y])[2] AS zone_y,
       count(*) AS zone_squares, sum(pickups_there)::BIGINT AS zone_pickups
FROM reached
GROUP BY ALL
