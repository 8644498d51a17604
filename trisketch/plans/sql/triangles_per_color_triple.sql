-- Triangles whose sorted draw-0 vertex colours equal each triple some edge belongs to.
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
keys AS (
    SELECT DISTINCT graph_id, list_sort([(((((src % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4), (((((dst % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4), i]) AS t
    FROM ce, d, range(0, 4) r(i)
),
owned AS (
    SELECT graph_id, list_sort([(((((v1 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4), (((((v2 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4), (((((v3 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4)]) AS t, count(*) AS n
    FROM tri, d GROUP BY ALL
)
SELECT k.graph_id, CAST(k.t[1] AS INTEGER) AS c1, CAST(k.t[2] AS INTEGER) AS c2, CAST(k.t[3] AS INTEGER) AS c3,
       coalesce(o.n, 0) AS triangles
FROM keys k LEFT JOIN owned o USING (graph_id, t)
