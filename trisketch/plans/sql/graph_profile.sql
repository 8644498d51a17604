-- Per graph: records, null ends, self-loops, canonical edges, vertices, largest degree.
WITH ce AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
), deg AS (
    SELECT graph_id, vertex, count(*) AS degree
    FROM (SELECT graph_id, src AS vertex FROM ce UNION ALL SELECT graph_id, dst FROM ce)
    GROUP BY graph_id, vertex
),
raw AS (
    SELECT graph_id, count(*) AS n_records,
           count_if(src IS NULL OR dst IS NULL) AS n_null_end,
           count_if(src IS NOT NULL AND src = dst) AS n_self_loops
    FROM graph_edges GROUP BY graph_id
),
nc AS (SELECT graph_id, count(*) AS n_canonical FROM ce GROUP BY graph_id),
nv AS (SELECT graph_id, count(*) AS n_vertices, max(degree) AS max_degree FROM deg GROUP BY graph_id)
SELECT r.graph_id, r.n_records, r.n_null_end, r.n_self_loops,
       coalesce(nc.n_canonical, 0) AS n_canonical,
       coalesce(nv.n_vertices, 0) AS n_vertices,
       coalesce(nv.max_degree, 0) AS max_degree
FROM raw r LEFT JOIN nc USING (graph_id) LEFT JOIN nv USING (graph_id)
