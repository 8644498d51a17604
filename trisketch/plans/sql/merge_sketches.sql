-- Cell-wise sums per width over distinct valid delta rows.
WITH v AS (
    SELECT DISTINCT collector_id, interval_start, width, row_idx, bucket, counter, mass
    FROM collector_sketches
    WHERE bucket >= 0 AND bucket < width AND row_idx IN (SELECT draw_id FROM hash_draws)
)
SELECT width, row_idx, bucket, sum(counter) AS counter, sum(mass) AS mass
FROM v GROUP BY width, row_idx, bucket HAVING sum(mass) <> 0
