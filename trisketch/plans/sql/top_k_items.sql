-- The ten most frequent in-range values, ties by smaller item.
WITH p AS (
    SELECT batch_id, received_at, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM item_stream
),
q AS (
    SELECT batch_id, received_at, line, t,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS item
    FROM p
), f AS (SELECT item, count(*) AS freq FROM q WHERE item BETWEEN 5 AND 200 GROUP BY item), top AS (
    SELECT item, freq, row_number() OVER (ORDER BY freq DESC, item) AS rank FROM f QUALIFY rank <= 10
)
SELECT CAST(rank AS INTEGER) AS rank, item, freq FROM top
