-- 16 x the triangles whose vertices share their draw-0 colour.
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
d AS (SELECT a1, b1 FROM hash_draws WHERE draw_id = 0),
t AS (
    SELECT graph_id, count(*) AS n FROM tri, d
    WHERE (((((v1 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4) = (((((v2 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4) AND (((((v2 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4) = (((((v3 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4)
    GROUP BY graph_id
)
SELECT g.graph_id, 16 * coalesce(t.n, 0) AS estimate
FROM (SELECT DISTINCT graph_id FROM graph_edges) g LEFT JOIN t USING (graph_id)
