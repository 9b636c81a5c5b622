WITH routes AS (
    SELECT row_no, split_part(raw_line, ',', 1) AS line_id, split_part(raw_line, ':', 1)[-1]::INT AS direction,
           string_split(split_part(rtrim(raw_line, ','), ':', 2), ',') AS stops
    FROM bus_routes
    WHERE regexp_full_match(rtrim(raw_line, ','), '[^,:]+,[12]:[^:]+')
), listed AS (
    SELECT *, unnest(stops) AS stop_name, generate_subscripts(stops, 1) AS place FROM routes
), mentions AS (
    SELECT *, row_number() OVER (PARTITION BY line_id, direction, stop_name ORDER BY row_no, place) = 1 AS is_new
    FROM listed
)
SELECT line_id, direction, stop_name,
       (sum(if(is_new, 1, -1)) OVER (PARTITION BY row_no ORDER BY place))::INT AS stop_no
FROM mentions
QUALIFY is_new
