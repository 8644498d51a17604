-- Per receiver batch: rows, items, items in [5, 200] and distinct values among them.
WITH p AS (
    SELECT batch_id, received_at, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM item_stream
),
q AS (
    SELECT batch_id, received_at, line, t,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS item
    FROM p
)
SELECT batch_id, count(*) AS n_rows, count(item) AS n_items,
       count(CASE WHEN item BETWEEN 5 AND 200 THEN 1 END) AS n_range,
       count(DISTINCT CASE WHEN item BETWEEN 5 AND 200 THEN item END) AS n_distinct_range
FROM q GROUP BY batch_id
