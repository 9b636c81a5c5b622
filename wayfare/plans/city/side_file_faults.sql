WITH bad_lines AS (
    SELECT 'metro_stations' AS side_file, *, 'bad_line' AS fault FROM metro_stations
    WHERE row_no <> 1
      AND NOT (regexp_full_match(split_part(raw_line, ',', 1), '[0-9]{3,4}') AND split_part(raw_line, ',', 2) <> '')
    UNION ALL
    SELECT 'metro_paths', *, 'bad_line' FROM metro_paths
    WHERE NOT regexp_full_match(raw_line, '[^-:]+-[^-:]+:[0-9]{3,4}(,[0-9]{3,4})*,*')
    UNION ALL
    SELECT 'bus_routes', *, 'bad_line' FROM bus_routes
    WHERE NOT regexp_full_match(rtrim(raw_line, ','), '[^,:]+,[12]:[^:]+')
    UNION ALL
    SELECT 'metro_headways', *, 'bad_line' FROM metro_headways
    WHERE NOT regexp_full_match(split_part(raw_line, ',', 1), '[0-9]{4}')
    UNION ALL
    SELECT 'metro_headways', *, 'surplus_line' FROM metro_headways WHERE row_no > 114
), bad_cells AS (
    SELECT 'metro_run_times' AS side_file, row_no, field_no, split_part(raw_line, ',', field_no) AS cell
    FROM (SELECT *, generate_subscripts(string_split(raw_line, ','), 1) AS field_no FROM metro_run_times)
    WHERE row_no <> 1 AND field_no > 1 AND cell <> '' AND NOT regexp_full_match(cell, '[^#]+#[^#]+#[0-9]{1,4}')
    UNION ALL
    SELECT 'metro_headways', row_no, field_no, split_part(raw_line, ',', field_no) AS cell
    FROM metro_headways, (SELECT DISTINCT 1 + dense_rank() OVER (ORDER BY section_code) AS field_no FROM metro_sections)
    WHERE regexp_full_match(split_part(raw_line, ',', 1), '[0-9]{4}') AND NOT regexp_full_match(cell, '[0-9]{1,4}')
)
SELECT side_file, row_no, 0 AS field_no, fault, raw_line AS raw_text FROM bad_lines
UNION ALL
SELECT side_file, row_no, field_no::INT, 'bad_cell', cell FROM bad_cells
