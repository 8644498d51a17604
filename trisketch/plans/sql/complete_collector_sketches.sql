-- Collector deltas, with missing and damaged ones rebuilt from the logged items.
WITH sent AS (
  SELECT DISTINCT s.*, coalesce(bucket >= 0 AND bucket < width AND row_idx IN (SELECT draw_id FROM hash_draws), false) AS valid
  FROM collector_sketches s
), logged AS (
  SELECT collector_id, time_bucket(INTERVAL 5 MINUTE, received_at) AS interval_start, item
  FROM collector_items WHERE item IS NOT NULL AND received_at IS NOT NULL
), owed AS (
  SELECT DISTINCT l.collector_id, l.interval_start, s.width FROM logged l JOIN sent s USING (collector_id) WHERE s.valid
), lost AS (
  SELECT o.* FROM owed o LEFT JOIN sent s USING (collector_id, interval_start, width)
  GROUP BY ALL HAVING count(s.valid) = 0 OR NOT bool_and(s.valid)
), cells AS (
  SELECT l.collector_id, l.interval_start, o.width, r.row_idx, ((d.a1 * l.item + d.b1) % 8191) % o.width AS bucket,
    CASE WHEN ((d.a2 * l.item + d.b2) % 8191) % 2 = 0 THEN -1 ELSE 1 END AS sign
  FROM logged l JOIN lost o USING (collector_id, interval_start)
  JOIN (SELECT DISTINCT collector_id, width, row_idx FROM sent WHERE valid) r ON r.collector_id = o.collector_id AND r.width = o.width
  JOIN hash_draws d ON d.draw_id = r.row_idx
)
SELECT collector_id, interval_start, width, row_idx, bucket, CAST(sum(sign) AS BIGINT) AS counter, count(*) AS mass, true AS rebuilt
FROM cells GROUP BY ALL
UNION ALL
SELECT collector_id, interval_start, width, row_idx, bucket, counter, mass, false
FROM sent ANTI JOIN lost USING (collector_id, interval_start, width) WHERE valid
