-- Ten highest-degree vertices per graph, ties by smaller id.
WITH ce AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
), deg AS (
    SELECT graph_id, vertex, count(*) AS degree
    FROM (SELECT graph_id, src AS vertex FROM ce UNION ALL SELECT graph_id, dst FROM ce)
    GROUP BY graph_id, vertex
),
ranked AS (
    SELECT graph_id, vertex, degree,
           row_number() OVER (PARTITION BY graph_id ORDER BY degree DESC, vertex) AS rank
    FROM deg
)
SELECT graph_id, CAST(rank AS INTEGER) AS rank, vertex, degree FROM ranked WHERE rank <= 10
