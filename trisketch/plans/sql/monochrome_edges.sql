-- Canonical edges whose ends share their draw-0 colour.
WITH ce AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
d AS (SELECT a1, b1 FROM hash_draws WHERE draw_id = 0),
c AS (
    SELECT graph_id, src, dst,
           CAST(((((src % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4 AS INTEGER) AS cs,
           CAST(((((dst % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4 AS INTEGER) AS cd
    FROM ce, d
)
SELECT graph_id, cs AS color, src, dst FROM c WHERE cs = cd
