-- The valid events at a stop of their route, with the bus's latest departure, its visit and its run.
WITH compared AS (
    SELECT *, last_value(if(is_arrival, NULL, seq) IGNORE NULLS) OVER bus AS departure_seq,
           direction = lag(direction) OVER bus AND ts < lag(ts) OVER bus + INTERVAL 1 HOUR AS continues,
           stop_name = lag(stop_name) OVER bus AS stays, stop_no >= lag(stop_no) OVER bus AS advances
    FROM valid_bus_events JOIN read_route_stops USING (line_id, direction, stop_name)
    WINDOW bus AS (PARTITION BY line_id, vehicle_id ORDER BY ts, seq)
)
SELECT *, sum(if(continues AND stays, 0, 1)) OVER bus AS visit_no,
       sum(if(continues AND advances, 0, 1)) OVER bus AS run_no
FROM compared
WINDOW bus AS (PARTITION BY line_id, vehicle_id ORDER BY ts, seq)
