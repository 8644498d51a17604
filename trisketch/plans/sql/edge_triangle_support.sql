-- Triangles containing each canonical edge.
WITH ce AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
), tri AS (
    SELECT a.graph_id, a.src AS v1, a.dst AS v2, b.dst AS v3
    FROM ce a
    JOIN ce b ON b.graph_id = a.graph_id AND b.src = a.dst
    JOIN ce c ON c.graph_id = a.graph_id AND c.src = a.src AND c.dst = b.dst
),
per AS (
    SELECT graph_id, src, dst, count(*) AS n
    FROM (SELECT graph_id, v1 AS src, v2 AS dst FROM tri
          UNION ALL SELECT graph_id, v1, v3 FROM tri
          UNION ALL SELECT graph_id, v2, v3 FROM tri)
    GROUP BY graph_id, src, dst
)
SELECT ce.graph_id, ce.src, ce.dst, coalesce(per.n, 0) AS support
FROM ce LEFT JOIN per USING (graph_id, src, dst)
