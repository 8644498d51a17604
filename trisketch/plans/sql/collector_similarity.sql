WITH valid AS (
    SELECT DISTINCT *
    FROM collector_sketches
    WHERE bucket >= 0 AND bucket < width AND row_idx IN (SELECT draw_id FROM hash_draws)
), own AS (
    SELECT width, row_idx, bucket, collector_id, SUM(counter) AS c
    FROM valid GROUP BY ALL
), total AS (
    SELECT width, row_idx, bucket, SUM(c) AS t
    FROM own GROUP BY ALL
), pairs AS (
    SELECT k.collector_id, t.width, t.row_idx, COALESCE(o.c, 0) AS c, t.t - COALESCE(o.c, 0) AS o
    FROM total t
    JOIN (SELECT DISTINCT width, collector_id FROM valid) k USING (width)
    LEFT JOIN own o ON o.width = t.width AND o.row_idx = t.row_idx AND o.bucket = t.bucket AND o.collector_id = k.collector_id
), cosines AS (
    SELECT width, collector_id,
        CASE WHEN SUM(c * c) > 0 AND SUM(o * o) > 0
            THEN SUM(c * o)::DOUBLE / SQRT(SUM(c * c)::DOUBLE * SUM(o * o)::DOUBLE) END AS s
    FROM pairs GROUP BY width, collector_id, row_idx
)
SELECT width, collector_id, COUNT(s)::INT AS depth,
    LIST_SORT(LIST(s) FILTER (s IS NOT NULL))[COUNT(s) // 2 + 1] AS similarity
FROM cosines GROUP BY width, collector_id
