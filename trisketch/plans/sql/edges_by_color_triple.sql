-- Each canonical edge copied to the triples sort(colour(src), colour(dst), i), i = 0..3.
WITH ce AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
d AS (SELECT a1, b1 FROM hash_draws WHERE draw_id = 0),
x AS (
    SELECT graph_id, src, dst, list_sort([(((((src % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4), (((((dst % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4), i]) AS t
    FROM ce, d, range(0, 4) r(i)
)
SELECT graph_id, CAST(t[1] AS INTEGER) AS c1, CAST(t[2] AS INTEGER) AS c2, CAST(t[3] AS INTEGER) AS c3, src, dst FROM x
