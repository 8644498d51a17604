-- The ten in-range items that changed most from each minute to the next.
WITH parsed AS (
  SELECT CAST(floor(batch_id / 600) AS BIGINT) AS minute,
    CASE WHEN regexp_full_match(trim(line, chr(32) || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
      THEN TRY_CAST(trim(line, chr(32) || chr(9) || chr(10) || chr(13)) AS BIGINT) END AS item
  FROM item_stream
), minutes AS (SELECT DISTINCT minute FROM parsed),
freqs AS (
  SELECT minute, item, count(*) AS freq FROM parsed WHERE item BETWEEN 5 AND 200 GROUP BY ALL
), pairs AS (
  SELECT m.minute, v.item,
    coalesce((SELECT freq FROM freqs f WHERE f.minute = m.minute - 1 AND f.item = v.item), 0) AS previous_freq,
    coalesce((SELECT freq FROM freqs f WHERE f.minute = m.minute AND f.item = v.item), 0) AS freq
  FROM minutes m CROSS JOIN (SELECT DISTINCT item FROM freqs) v
  WHERE m.minute - 1 IN (SELECT minute FROM minutes)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY minute ORDER BY abs(freq - previous_freq) DESC, item) AS rank
  FROM pairs WHERE freq <> previous_freq
)
SELECT minute, CAST(rank AS INTEGER) AS rank, item, previous_freq, freq FROM ranked WHERE rank <= 10
