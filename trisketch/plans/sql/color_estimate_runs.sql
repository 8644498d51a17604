-- Colour estimate of every graph under each of draws 0-4.
WITH ce AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
), tri AS (
    SELECT a.graph_id, a.src AS v1, a.dst AS v2, b.dst AS v3
    FROM ce a
    JOIN ce b ON b.graph_id = a.graph_id AND b.src = a.dst
    JOIN ce c ON c.graph_id = a.graph_id AND c.src = a.src AND c.dst = b.dst
), runs AS (
    SELECT draw_id AS run, a1, b1 FROM hash_draws WHERE draw_id BETWEEN 0 AND 4
), run_est AS (
    SELECT g.graph_id, d.run, 16 * coalesce(m.n, 0) AS estimate
    FROM (SELECT DISTINCT graph_id FROM graph_edges) g
    CROSS JOIN runs d
    LEFT JOIN (
        SELECT tri.graph_id, d.run, count(*) AS n
        FROM tri, runs d
        WHERE (((((v1 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4) = (((((v2 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4) AND (((((v2 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4) = (((((v3 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4)
        GROUP BY tri.graph_id, d.run
    ) m ON m.graph_id = g.graph_id AND m.run = d.run
)
SELECT graph_id, CAST(run AS INTEGER) AS run, estimate FROM run_est
