-- Colour ((a1*v + b1) mod 8191) mod 4 of every vertex under draw 0.
WITH ce AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
d AS (SELECT a1, b1 FROM hash_draws WHERE draw_id = 0),
v AS (SELECT DISTINCT graph_id, vertex FROM (SELECT graph_id, src AS vertex FROM ce UNION ALL SELECT graph_id, dst FROM ce))
SELECT graph_id, vertex, CAST(((((vertex % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4 AS INTEGER) AS color
FROM v, d
