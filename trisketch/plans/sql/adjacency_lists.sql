-- Sorted distinct neighbours of every vertex of the simple graph.
WITH ce AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
)
SELECT graph_id, vertex, list_sort(list(other)) AS neighbors
FROM (SELECT graph_id, src AS vertex, dst AS other FROM ce
      UNION ALL SELECT graph_id, dst, src FROM ce)
GROUP BY graph_id, vertex
