-- The 5 x 64 Count Sketch of the in-range items: cells that received an item.
WITH p AS (
    SELECT batch_id, received_at, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM item_stream
),
q AS (
    SELECT batch_id, received_at, line, t,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS item
    FROM p
), f AS (SELECT item, count(*) AS freq FROM q WHERE item BETWEEN 5 AND 200 GROUP BY item), d AS (SELECT draw_id AS j, a1, b1, a2, b2 FROM hash_draws WHERE draw_id BETWEEN 0 AND 4),
fd AS (
    SELECT f.item, f.freq, d.j, ((((((f.item) % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191) % 64 AS bucket,
           CASE WHEN ((((((f.item) % 8191) + 8191) % 8191) * d.a2 + d.b2) % 8191) % 2 = 0 THEN -1 ELSE 1 END AS sign
    FROM f CROSS JOIN d
),
cells AS (SELECT j AS row_idx, bucket, sum(sign * freq) AS counter, sum(freq) AS mass FROM fd GROUP BY j, bucket),
est AS (
    SELECT fd.item, fd.freq, fd.j, fd.sign * coalesce(c.counter, 0) AS e
    FROM fd LEFT JOIN cells c ON c.row_idx = fd.j AND c.bucket = fd.bucket
),
ests AS (
    SELECT item, any_value(freq) AS freq, list_sort(list(e))[3] AS est_median,
           max(CASE WHEN j = 2 THEN e END) AS est_middle_row
    FROM est GROUP BY item
)
SELECT CAST(row_idx AS INTEGER) AS row_idx, CAST(bucket AS INTEGER) AS bucket,
       CAST(counter AS BIGINT) AS counter, CAST(mass AS BIGINT) AS mass
FROM cells
