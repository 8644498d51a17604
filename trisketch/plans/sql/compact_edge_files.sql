-- Per file: canonical edges with vertices numbered from 0 in the order of their ids.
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
v AS (
    SELECT file_name, id, row_number() OVER (PARTITION BY file_name ORDER BY id) - 1 AS number
    FROM (SELECT file_name, src AS id FROM ce UNION SELECT file_name, dst FROM ce)
)
SELECT ce.file_name, a.number AS src, b.number AS dst, ce.src AS src_id, ce.dst AS dst_id
FROM ce
JOIN v a ON a.file_name = ce.file_name AND a.id = ce.src
JOIN v b ON b.file_name = ce.file_name AND b.id = ce.dst
