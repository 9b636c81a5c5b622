WITH judged AS (
    SELECT seq, string_split(rtrim(regexp_replace(raw_line, '\r$', ''), ','), ',') AS f,
           try_strptime(f[8], '%Y-%m-%d %H:%M:%S') AS ts,
           CASE WHEN len(f) < 12 THEN 'bad_fields'
                WHEN f[1] = '' THEN 'no_id'
                WHEN ts::VARCHAR IS DISTINCT FROM f[8] THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM ping_log
), measured AS (
    SELECT *, [if(regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?'), try_cast(x AS DOUBLE), NULL)
               FOR x IN f[9:11]] AS numbers
    FROM judged
    WHERE status = 'ok'
)
SELECT seq, status, f[1] AS taxi_id, ts,
       if(regexp_full_match(f[3], '-?[0-9]{1,9}'), try_cast(f[3] AS INT), 0) AS free_flag,
       numbers[1] AS lon, numbers[2] AS lat, numbers[3] AS speed, f[12] AS heading
FROM measured
UNION ALL BY NAME
SELECT seq, status FROM judged WHERE status <> 'ok'
