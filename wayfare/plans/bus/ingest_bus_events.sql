WITH judged AS (
    SELECT seq, string_split(rtrim(regexp_replace(raw_line, '\r$', ''), ','), ',') AS f,
           try_strptime(f[7], '%Y-%m-%d %H:%M:%S') AS ts,
           CASE WHEN len(f) <> 7 THEN 'bad_fields'
                WHEN f[1] = '' THEN 'no_id'
                WHEN NOT regexp_full_match(f[2], '[0-9]+') THEN 'bad_line'
                WHEN f[5] NOT IN ('进站', '出站') THEN 'bad_event'
                WHEN f[6] NOT IN ('上行', '下行') THEN 'bad_direction'
                WHEN ts::VARCHAR IS DISTINCT FROM f[7] THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM bus_log
)
SELECT seq, status, f[1] AS vehicle_id, f[2] AS line_id, f[3] AS stop_name, f[5] = '进站' AS is_arrival,
       if(f[6] = '上行', 1, 2) AS direction, ts
FROM judged
WHERE status = 'ok'
UNION ALL BY NAME
SELECT seq, status FROM judged WHERE status <> 'ok'
