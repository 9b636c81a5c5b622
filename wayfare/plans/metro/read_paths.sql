WITH listed AS (
    SELECT row_no, regexp_split_to_array(rtrim(raw_line, ','), '[-:]') AS parts,
           [lpad(id, 4, '0') FOR id IN string_split(parts[3], ',')] AS ids
    FROM metro_paths
    WHERE regexp_full_match(raw_line, '[^-:]+-[^-:]+:[0-9]{3,4}(,[0-9]{3,4})*,*')
)
SELECT parts[1] AS origin_key, parts[2] AS dest_key, array_to_string(ids, ',') AS station_ids,
       len(ids)::INT AS nodes,
       len([i FOR i IN range(1, len(ids)) IF ids[i][1:2] <> ids[i + 1][1:2]])::INT AS line_changes
FROM listed
QUALIFY row_no = max(row_no) OVER (PARTITION BY parts[1], parts[2])
