-- Distinct unordered pairs without self-loops, written src < dst.
WITH ce AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
)
SELECT graph_id, src, dst FROM ce
