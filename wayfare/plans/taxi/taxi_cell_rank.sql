WITH RECURSIVE moves AS (
    SELECT [from_x, from_y] AS origin, [to_x, to_y] AS dest FROM rides_with_cells WHERE origin <> dest
), cells AS (
    SELECT cell, count(*) FILTER (leaves) AS rides_out, count(*) FILTER (NOT leaves) AS rides_in,
           count(*) OVER () AS n
    FROM (SELECT unnest([origin, dest]) AS cell, unnest([true, false]) AS leaves FROM moves)
    GROUP BY cell
), chances AS MATERIALIZED (
    SELECT a.cell AS origin, b.cell AS dest,
           if(a.rides_out = 0, 1 / a.n, 0.15 / a.n + 0.85 * count(moves.origin) / a.rides_out) AS chance
    FROM cells a CROSS JOIN cells b LEFT JOIN moves ON moves.origin = a.cell AND moves.dest = b.cell
    GROUP BY a.cell, b.cell, a.rides_out, a.n
), walk AS (
    SELECT 0 AS step, cell, 1 / n AS score FROM cells
    UNION ALL
    SELECT step + 1, dest, sum(score * chance) FROM walk JOIN chances ON origin = cell WHERE step < 160 GROUP BY ALL
)
SELECT cell[1] AS cell_x, cell[2] AS cell_y, rides_out, rides_in, score
FROM walk JOIN cells USING (cell)
WHERE step = 160
