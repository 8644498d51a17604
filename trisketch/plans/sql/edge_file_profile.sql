-- Per file: lines, bad lines, edge lines, self-loops, simple edges, vertices, largest degree.
WITH s AS (
    SELECT file_name, line_no, line,
           trim(split_part(line, ',', 1), ' ' || chr(9) || chr(13) || chr(10)) AS f0,
           CASE WHEN contains(line, ',') THEN trim(split_part(line, ',', 2), ' ' || chr(9) || chr(13) || chr(10)) END AS f1
    FROM edge_lines
),
p AS (
    SELECT file_name, line_no, line,
           CASE WHEN regexp_full_match(f0, '[+-]?[0-9]+') THEN TRY_CAST(f0 AS BIGINT) END AS u,
           CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS v
    FROM s
),
q AS (
    SELECT file_name, line_no, line, u, v,
           CASE WHEN u IS NOT NULL AND v IS NOT NULL THEN NULL
                WHEN trim(line, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'blank'
                WHEN NOT contains(line, ',') THEN 'fields'
                ELSE 'number' END AS reason
    FROM p
), ce AS (
    SELECT DISTINCT file_name, least(u, v) AS src, greatest(u, v) AS dst
    FROM q WHERE reason IS NULL AND u <> v
),
tri AS (
    SELECT a.file_name, a.src AS v1, a.dst AS v2, b.dst AS v3
    FROM ce a
    JOIN ce b ON b.file_name = a.file_name AND b.src = a.dst
    JOIN ce c ON c.file_name = a.file_name AND c.src = a.src AND c.dst = b.dst
),
files AS (SELECT file_name, count_if(reason IS NULL) AS n_edges FROM q GROUP BY file_name),
deg AS (
    SELECT file_name, vertex, count(*) AS degree
    FROM (SELECT file_name, src AS vertex FROM ce UNION ALL SELECT file_name, dst FROM ce)
    GROUP BY ALL
),
st AS (
    SELECT file_name, count(*) AS n_lines, count_if(reason IS NOT NULL) AS n_bad,
           count_if(reason IS NULL) AS n_edges, count_if(reason IS NULL AND u = v) AS n_self_loops
    FROM q GROUP BY file_name
),
nc AS (SELECT file_name, count(*) AS n_canonical FROM ce GROUP BY file_name),
nv AS (SELECT file_name, count(*) AS n_vertices, max(degree) AS max_degree FROM deg GROUP BY file_name)
SELECT st.file_name, n_lines, n_bad, n_edges, n_self_loops,
       coalesce(n_canonical, 0) AS n_canonical, coalesce(n_vertices, 0) AS n_vertices,
       coalesce(max_degree, 0) AS max_degree
FROM st LEFT JOIN nc USING (file_name) LEFT JOIN nv USING (file_name)
