WITH listed AS (
    SELECT row_no, lpad(split_part(raw_line, ',', 1), 4, '0') AS station_id, split_part(raw_line, ',', 2) AS name
    FROM metro_stations
    WHERE row_no <> 1 AND regexp_full_match(split_part(raw_line, ',', 1), '[0-9]{3,4}') AND name <> ''
)
SELECT station_id, station_id[1:2]::INT AS metro_line, metro_line || name AS station_key,
       regexp_replace(station_key, '^[0-9]+', '') AS bare_name
FROM listed
QUALIFY row_no = max(row_no) OVER (PARTITION BY station_id)
