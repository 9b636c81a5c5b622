WITH cells AS (
    SELECT row_no, unnest(string_split(raw_line, ',')) AS cell,
           generate_subscripts(string_split(raw_line, ','), 1) AS cell_no
    FROM metro_run_times
    WHERE row_no <> 1
), accepted AS (
    SELECT row_no, cell_no, string_split(cell, '#') AS parts
    FROM cells
    WHERE cell_no > 1 AND regexp_full_match(cell, '[^#]+#[^#]+#[0-9]{1,4}')
), both_ways AS (
    SELECT *, parts[1] AS from_name, parts[2] AS to_name FROM accepted
    UNION ALL
    SELECT *, parts[2], parts[1] FROM accepted
)
SELECT from_name, to_name, last(parts[3] ORDER BY row_no, cell_no)::INT AS run_minutes
FROM both_ways
GROUP BY ALL
