WITH codes AS (
    SELECT DISTINCT section_code, 1 + dense_rank() OVER (ORDER BY section_code) AS cell_no FROM metro_sections
), cells AS (
    SELECT row_no, split_part(raw_line, ',', 1) AS service_slot, unnest(string_split(raw_line, ',')) AS cell,
           generate_subscripts(string_split(raw_line, ','), 1) AS cell_no
    FROM metro_headways
)
SELECT CASE WHEN row_no <= 38 THEN 1 WHEN row_no <= 76 THEN 5 ELSE 6 END AS day_class,
       service_slot, section_code, arg_max(cell, row_no)::INT AS headway_minutes
FROM cells JOIN codes USING (cell_no)
WHERE regexp_full_match(service_slot, '[0-9]{4}') AND regexp_full_match(cell, '[0-9]{1,4}')
GROUP BY ALL
