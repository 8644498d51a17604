-- Lines that are not edges, with the reason: blank, fields (no comma) or number.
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
)
SELECT file_name, line_no, line, reason FROM q WHERE reason IS NOT NULL
