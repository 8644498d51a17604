-- Per width and interval: contributing collectors, depth and merged-sketch F2 estimate.
WITH v AS (
    SELECT DISTINCT collector_id, interval_start, width, row_idx, bucket, counter, mass
    FROM collector_sketches
    WHERE bucket >= 0 AND bucket < width AND row_idx IN (SELECT draw_id FROM hash_draws)
),
m AS (SELECT width, interval_start, row_idx, bucket, sum(counter) AS counter, sum(mass) AS mass FROM v GROUP BY ALL),
r AS (
    SELECT width, interval_start, row_idx,
           CAST(sum(CAST(counter AS HUGEINT) * counter) AS DOUBLE) / (CAST(sum(mass) AS DOUBLE) * CAST(sum(mass) AS DOUBLE)) AS x
    FROM m GROUP BY width, interval_start, row_idx
),
e AS (
    SELECT width, interval_start, CAST(count(*) AS INTEGER) AS depth, list_sort(list(x))[count(*) // 2 + 1] AS f2_estimate
    FROM r GROUP BY width, interval_start
),
c AS (SELECT width, interval_start, count(DISTINCT collector_id) AS collectors FROM v GROUP BY ALL)
SELECT e.width, e.interval_start, c.collectors, e.depth, e.f2_estimate FROM e JOIN c USING (width, interval_start)
