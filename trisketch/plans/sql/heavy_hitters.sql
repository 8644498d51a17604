-- In-range values with at least 1% of the in-range items.
WITH p AS (
    SELECT batch_id, received_at, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM item_stream
),
q AS (
    SELECT batch_id, received_at, line, t,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS item
    FROM p
), f AS (SELECT item, count(*) AS freq FROM q WHERE item BETWEEN 5 AND 200 GROUP BY item),
n AS (SELECT sum(freq) AS n FROM f)
SELECT item, freq, freq / n.n AS share FROM f, n WHERE freq >= 0.01 * n.n
