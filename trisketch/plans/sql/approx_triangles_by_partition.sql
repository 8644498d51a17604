-- 16 x the triangles whose three edges share an md5 edge part.
WITH ce AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
pe AS (SELECT graph_id, src, dst, (('0x' || substr(md5(concat_ws(',', 42, src, dst)), 1, 8))::BIGINT % 4) AS part FROM ce),
t AS (
    SELECT a.graph_id, count(*) AS n
    FROM pe a
    JOIN pe b ON b.graph_id = a.graph_id AND b.src = a.dst AND b.part = a.part
    JOIN pe c ON c.graph_id = a.graph_id AND c.src = a.src AND c.dst = b.dst AND c.part = a.part
    GROUP BY a.graph_id
)
SELECT g.graph_id, 16 * coalesce(t.n, 0) AS estimate
FROM (SELECT DISTINCT graph_id FROM graph_edges) g LEFT JOIN t USING (graph_id)
