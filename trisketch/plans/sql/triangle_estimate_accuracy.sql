-- Run-0, median-of-five and partition estimates against the exact count.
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
),
pe AS (SELECT graph_id, src, dst, (('0x' || substr(md5(concat_ws(',', 42, src, dst)), 1, 8))::BIGINT % 4) AS part FROM ce),
pt AS (
    SELECT a.graph_id, count(*) AS n
    FROM pe a
    JOIN pe b ON b.graph_id = a.graph_id AND b.src = a.dst AND b.part = a.part
    JOIN pe c ON c.graph_id = a.graph_id AND c.src = a.src AND c.dst = b.dst AND c.part = a.part
    GROUP BY a.graph_id
),
ex AS (SELECT graph_id, count(*) AS n FROM tri GROUP BY graph_id),
r AS (
    SELECT graph_id, max(CASE WHEN run = 0 THEN estimate END) AS color_estimate,
           list_sort(list(estimate))[3] AS median_estimate
    FROM run_est GROUP BY graph_id
),
j AS (
    SELECT r.graph_id, coalesce(ex.n, 0) AS triangles, r.color_estimate, r.median_estimate,
           16 * coalesce(pt.n, 0) AS partition_estimate
    FROM r LEFT JOIN ex USING (graph_id) LEFT JOIN pt USING (graph_id)
)
SELECT graph_id, triangles, color_estimate, median_estimate, partition_estimate,
       CASE WHEN triangles <> 0 THEN abs(color_estimate - triangles) / triangles END AS color_rel_error,
       CASE WHEN triangles <> 0 THEN abs(median_estimate - triangles) / triangles END AS median_rel_error,
       CASE WHEN triangles <> 0 THEN abs(partition_estimate - triangles) / triangles END AS partition_rel_error
FROM j
