-- Sum of squared in-range frequencies over the squared in-range length.
WITH p AS (
    SELECT batch_id, received_at, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM item_stream
),
q AS (
    SELECT batch_id, received_at, line, t,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS item
    FROM p
), f AS (SELECT item, count(*) AS freq FROM q WHERE item BETWEEN 5 AND 200 GROUP BY item)
SELECT CASE WHEN sum(freq) > 0 THEN CAST(sum(CAST(freq AS HUGEINT) * freq) AS DOUBLE) / (CAST(sum(freq) AS DOUBLE) * CAST(sum(freq) AS DOUBLE)) END AS f2
FROM f
