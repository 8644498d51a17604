-- Number of vertices with each degree, per graph.
WITH ce AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
), deg AS (
    SELECT graph_id, vertex, count(*) AS degree
    FROM (SELECT graph_id, src AS vertex FROM ce UNION ALL SELECT graph_id, dst FROM ce)
    GROUP BY graph_id, vertex
)
SELECT graph_id, degree, count(*) AS n_vertices FROM deg GROUP BY graph_id, degree
