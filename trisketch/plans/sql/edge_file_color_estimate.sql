-- Per file: edge lines and the upper median of five colour estimates (four colours).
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
files AS (SELECT file_name, count_if(reason IS NULL) AS n_edges FROM q GROUP BY file_name), runs AS (SELECT draw_id AS run, a1, b1 FROM hash_draws WHERE draw_id BETWEEN 0 AND 4),
m AS (
    SELECT tri.file_name, d.run, count(*) AS n
    FROM tri, runs d
    WHERE (((((v1 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4) = (((((v2 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4) AND (((((v2 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4) = (((((v3 % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191 % 4)
    GROUP BY ALL
),
run_est AS (
    SELECT f.file_name, d.run, 16 * coalesce(m.n, 0) AS estimate
    FROM files f CROSS JOIN runs d
    LEFT JOIN m ON m.file_name = f.file_name AND m.run = d.run
),
med AS (SELECT file_name, list_sort(list(estimate))[3] AS estimate FROM run_est GROUP BY file_name)
SELECT f.file_name, f.n_edges, CAST(4 AS INTEGER) AS colors, CAST(5 AS INTEGER) AS repetitions,
       CAST(med.estimate AS BIGINT) AS estimate
FROM files f JOIN med USING (file_name)
