-- Run-0 and median-of-five colour estimates for 1, 2, 4, 8 and 16 colours.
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
    SELECT c.colors, h.draw_id AS run, h.a1, h.b1
    FROM hash_draws h, (VALUES (1), (2), (4), (8), (16)) c(colors)
    WHERE h.draw_id BETWEEN 0 AND 4
),
m AS (
    SELECT tri.graph_id, d.colors, d.run, count(*) AS n
    FROM tri, runs d
    WHERE (((((v1 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % d.colors) = (((((v2 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % d.colors) AND (((((v2 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % d.colors) = (((((v3 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % d.colors)
    GROUP BY ALL
),
run_est AS (
    SELECT g.graph_id, d.colors, d.run, d.colors * d.colors * coalesce(m.n, 0) AS estimate
    FROM (SELECT DISTINCT graph_id FROM graph_edges) g
    CROSS JOIN runs d
    LEFT JOIN m ON m.graph_id = g.graph_id AND m.colors = d.colors AND m.run = d.run
)
SELECT graph_id, CAST(colors AS INTEGER) AS colors,
       CAST(max(CASE WHEN run = 0 THEN estimate END) AS BIGINT) AS estimate,
       CAST(list_sort(list(estimate))[3] AS BIGINT) AS median_estimate
FROM run_est GROUP BY graph_id, colors
