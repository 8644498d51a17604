-- Item counts of the batches with fewer than ten million items before them.
WITH p AS (
    SELECT batch_id, received_at, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM item_stream
),
q AS (
    SELECT batch_id, received_at, line, t,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS item
    FROM p
),
c AS (SELECT batch_id, item, count(*) AS freq FROM q WHERE item IS NOT NULL GROUP BY batch_id, item),
b AS (SELECT batch_id, sum(freq) AS n FROM c GROUP BY batch_id),
a AS (
    SELECT batch_id, coalesce(sum(n) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM b
)
SELECT c.batch_id, c.item, c.freq FROM c JOIN a USING (batch_id) WHERE a.before < 10000000
