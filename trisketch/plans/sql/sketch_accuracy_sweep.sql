-- F2 estimate and top-ten error of sketches of depth 1, 3, 5 and width 16, 64, 256, 1024.
WITH p AS (
    SELECT batch_id, received_at, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM item_stream
),
q AS (
    SELECT batch_id, received_at, line, t,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS item
    FROM p
), f AS (SELECT item, count(*) AS freq FROM q WHERE item BETWEEN 5 AND 200 GROUP BY item), top AS (
    SELECT item, freq, row_number() OVER (ORDER BY freq DESC, item) AS rank FROM f QUALIFY rank <= 10
),
d AS (SELECT draw_id AS j, a1, b1, a2, b2 FROM hash_draws WHERE draw_id BETWEEN 0 AND 4),
w AS (SELECT * FROM (VALUES (16), (64), (256), (1024)) t(width)),
dd AS (SELECT * FROM (VALUES (1), (3), (5)) t(depth)),
fd AS (
    SELECT f.item, f.freq, d.j, w.width, ((((((f.item) % 8191) + 8191) % 8191) * d.a1 + d.b1) % 8191) % w.width AS bucket,
           CASE WHEN ((((((f.item) % 8191) + 8191) % 8191) * d.a2 + d.b2) % 8191) % 2 = 0 THEN -1 ELSE 1 END AS sign
    FROM f CROSS JOIN d CROSS JOIN w
),
cells AS (SELECT width, j, bucket, sum(sign * freq) AS counter FROM fd GROUP BY width, j, bucket),
rows AS (SELECT width, j, sum(CAST(counter AS HUGEINT) * counter) AS s FROM cells GROUP BY width, j),
n AS (SELECT sum(freq) AS n FROM f),
f2 AS (
    SELECT dd.depth, rows.width,
           CAST(list_sort(list(rows.s))[dd.depth // 2 + 1] AS DOUBLE) / (CAST(n.n AS DOUBLE) * CAST(n.n AS DOUBLE)) AS f2_estimate
    FROM dd JOIN rows ON rows.j < dd.depth CROSS JOIN n
    GROUP BY dd.depth, rows.width, n.n
),
est AS (
    SELECT dd.depth, fd.width, fd.item, any_value(fd.freq) AS freq,
           list_sort(list(fd.sign * coalesce(c.counter, 0)))[dd.depth // 2 + 1] AS e
    FROM fd JOIN top USING (item) JOIN dd ON fd.j < dd.depth
    LEFT JOIN cells c ON c.width = fd.width AND c.j = fd.j AND c.bucket = fd.bucket
    GROUP BY dd.depth, fd.width, fd.item
),
err AS (SELECT depth, width, avg(abs(freq - e) / freq) AS avg_rel_error FROM est GROUP BY depth, width)
SELECT CAST(f2.depth AS INTEGER) AS depth, CAST(f2.width AS INTEGER) AS width, f2.f2_estimate, err.avg_rel_error
FROM f2 JOIN err USING (depth, width)
