-- Summary of the admitted prefix: lengths, distinct in range, exact and sketched F2, top-ten error.
WITH p AS (
    SELECT batch_id, received_at, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM item_stream
),
q AS (
    SELECT batch_id, received_at, line, t,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS item
    FROM p
), c AS (SELECT batch_id, item, count(*) AS freq FROM q WHERE item IS NOT NULL GROUP BY batch_id, item),
b AS (SELECT batch_id, sum(freq) AS n FROM c GROUP BY batch_id),
a AS (
    SELECT batch_id FROM (
        SELECT batch_id, coalesce(sum(n) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM b
    ) WHERE before < 10000000
),
ac AS (SELECT c.* FROM c JOIN a USING (batch_id)),
f AS (SELECT item, sum(freq) AS freq FROM ac WHERE item BETWEEN 5 AND 200 GROUP BY item), d AS (SELECT draw_id AS j, a1, b1, a2, b2 FROM hash_draws WHERE draw_id BETWEEN 0 AND 4),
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
), top AS (
    SELECT item, freq, row_number() OVER (ORDER BY freq DESC, item) AS rank FROM f QUALIFY rank <= 10
),
r AS (SELECT row_idx, sum(CAST(counter AS HUGEINT) * counter) AS s FROM cells GROUP BY row_idx),
n AS (SELECT coalesce(sum(freq), 0) AS n_range, count(*) AS n_distinct, sum(CAST(freq AS HUGEINT) * freq) AS s2 FROM f)
SELECT (SELECT CAST(coalesce(sum(freq), 0) AS BIGINT) FROM ac) AS n_items,
       CAST(n.n_range AS BIGINT) AS n_range, n.n_distinct,
       CASE WHEN n.n_range > 0 THEN CAST(n.s2 AS DOUBLE) / (CAST(n.n_range AS DOUBLE) * CAST(n.n_range AS DOUBLE)) END AS f2,
       CASE WHEN n.n_range > 0 THEN CAST((SELECT list_sort(list(s))[3] FROM r) AS DOUBLE) / (CAST(n.n_range AS DOUBLE) * CAST(n.n_range AS DOUBLE)) END AS f2_estimate,
       (SELECT avg(abs(ests.freq - ests.est_median) / ests.freq) FROM top JOIN ests USING (item)) AS avg_rel_error
FROM n
