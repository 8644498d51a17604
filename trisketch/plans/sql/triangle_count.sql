-- Exact triangles per graph by a three-way join of canonical edges.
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
g AS (SELECT DISTINCT graph_id FROM graph_edges),
t AS (SELECT graph_id, count(*) AS n FROM tri GROUP BY graph_id)
SELECT g.graph_id, coalesce(t.n, 0) AS triangles FROM g LEFT JOIN t USING (graph_id)
