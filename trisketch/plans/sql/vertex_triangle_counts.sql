-- Triangles through every vertex of the simple graph.
WITH ce AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
), tri AS (
    SELECT a.graph_id, a.src AS v1, a.dst AS v2, b.dst AS v3
    FROM ce a
    JOIN ce b ON b.graph_id = a.graph_id AND b.src = a.dst
    JOIN ce c ON c.graph_id = a.graph_id AND c.src = a.src AND c.dst = b.dst
), deg AS (
    SELECT graph_id, vertex, count(*) AS degree
    FROM (SELECT graph_id, src AS vertex FROM ce UNION ALL SELECT graph_id, dst FROM ce)
    GROUP BY graph_id, vertex
),
per AS (
    SELECT graph_id, vertex, count(*) AS n
    FROM (SELECT graph_id, v1 AS vertex FROM tri UNION ALL SELECT graph_id, v2 FROM tri UNION ALL SELECT graph_id, v3 FROM tri)
    GROUP BY graph_id, vertex
)
SELECT deg.graph_id, deg.vertex, coalesce(per.n, 0) AS triangles
FROM deg LEFT JOIN per USING (graph_id, vertex)
