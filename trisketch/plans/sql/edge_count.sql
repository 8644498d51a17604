-- Edge records per graph: all rows, and rows with both ends present.
SELECT graph_id,
       count(*) AS n_records,
       count_if(src IS NOT NULL AND dst IS NOT NULL) AS n_edges
FROM graph_edges
GROUP BY graph_id
