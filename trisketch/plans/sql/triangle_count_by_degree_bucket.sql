WITH e AS (
    SELECT DISTINCT graph_id, least(src, dst) AS a, greatest(src, dst) AS b
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
d AS (
    SELECT graph_id, v, count(*) AS degree
    FROM (SELECT graph_id, a AS v FROM e UNION ALL SELECT graph_id, b FROM e)
    GROUP BY graph_id, v
),
o AS (
    SELECT e.graph_id,
           CASE WHEN x.degree <= y.degree THEN a ELSE b END AS low,
           CASE WHEN x.degree <= y.degree THEN b ELSE a END AS high
    FROM e
    JOIN d x ON x.graph_id = e.graph_id AND x.v = a
    JOIN d y ON y.graph_id = e.graph_id AND y.v = b
),
w AS (
    SELECT graph_id, low AS v, count(*) * (count(*) - 1) // 2 AS wedges FROM o GROUP BY graph_id, low
),
t AS (
    SELECT p.graph_id, p.low AS v, count(*) AS triangles
    FROM o p
    JOIN o q ON q.graph_id = p.graph_id AND q.low = p.low
    JOIN o r ON r.graph_id = p.graph_id AND r.low = p.high AND r.high = q.high
    GROUP BY p.graph_id, p.low
)
SELECT d.graph_id,
       CAST(1 AS BIGINT) << CAST(length(bin(degree)) - 1 AS BIGINT) AS min_degree,
       count(*) AS n_vertices,
       CAST(sum(coalesce(wedges, 0)) AS BIGINT) AS wedges,
       CAST(sum(coalesce(triangles, 0)) AS BIGINT) AS triangles
FROM d
LEFT JOIN w ON w.graph_id = d.graph_id AND w.v = d.v
LEFT JOIN t ON t.graph_id = d.graph_id AND t.v = d.v
GROUP BY ALL
