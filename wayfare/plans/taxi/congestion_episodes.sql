WITH RECURSIVE jammed AS (
    SELECT row_number() OVER (ORDER BY bucket_ts, cell_x, cell_y) AS spot, bucket_ts, cell_x, cell_y,
           count(*) AS measured
    FROM taxi_ping_cells
    WHERE free_flag = 0 AND speed BETWEEN 0 AND 250
    GROUP BY bucket_ts, cell_x, cell_y
    HAVING 2 * count(*) FILTER (speed < 20) > count(*)
), links AS MATERIALIZED (
    SELECT a.spot, b.spot AS neighbour
    FROM jammed a
    JOIN jammed b ON b.bucket_ts BETWEEN a.bucket_ts - INTERVAL 5 MINUTE AND a.bucket_ts + INTERVAL 5 MINUTE
    WHERE (a.bucket_ts <> b.bucket_ts)::INT + abs(a.cell_x - b.cell_x) + abs(a.cell_y - b.cell_y) = 1
), reached AS (
    SELECT spot AS origin, spot FROM jammed
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (spot) WHERE neighbour > origin
)
SELECT min(bucket_ts) AS start_ts, arg_min(cell_x, spot) AS start_x, arg_min(cell_y, spot) AS start_y,
       max(bucket_ts) AS last_ts, count(*) AS spots, count(DISTINCT [cell_x, cell_y]) AS cells,
       sum(measured)::BIGINT AS samples
FROM jammed JOIN (SELECT spot, min(origin) AS episode FROM reached GROUP BY spot) USING (spot)
GROUP BY episode
