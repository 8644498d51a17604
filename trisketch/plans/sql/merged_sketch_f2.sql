-- Per width: element floor(depth/2) of the ascending row values sum(counter^2) / sum(mass)^2.
WITH v AS (
    SELECT DISTINCT collector_id, interval_start, width, row_idx, bucket, counter, mass
    FROM collector_sketches
    WHERE bucket >= 0 AND bucket < width AND row_idx IN (SELECT draw_id FROM hash_draws)
),
m AS (SELECT width, row_idx, bucket, sum(counter) AS counter, sum(mass) AS mass FROM v GROUP BY ALL),
r AS (
    SELECT width, row_idx,
           CAST(sum(CAST(counter AS HUGEINT) * counter) AS DOUBLE) / (CAST(sum(mass) AS DOUBLE) * CAST(sum(mass) AS DOUBLE)) AS x
    FROM m GROUP BY width, row_idx
)
SELECT width, CAST(count(*) AS INTEGER) AS depth, list_sort(list(x))[count(*) // 2 + 1] AS f2_estimate
FROM r GROUP BY width
