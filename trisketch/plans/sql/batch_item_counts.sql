-- Occurrences of each item within each receiver batch.
WITH p AS (
    SELECT batch_id, received_at, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM item_stream
),
q AS (
    SELECT batch_id, received_at, line, t,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS item
    FROM p
)
SELECT batch_id, item, count(*) AS freq FROM q WHERE item IS NOT NULL GROUP BY batch_id, item
