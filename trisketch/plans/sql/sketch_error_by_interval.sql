-- Mean relative error of the merged sketch on the ten most frequent logged items.
WITH valid AS (
  SELECT DISTINCT s.* FROM collector_sketches s WHERE bucket >= 0 AND bucket < width AND row_idx IN (SELECT draw_id FROM hash_draws)
), sketches AS (SELECT DISTINCT width, interval_start FROM valid),
cells AS (SELECT width, interval_start, row_idx, bucket, sum(counter) AS counter FROM valid GROUP BY ALL),
freqs AS (
  SELECT v.width, v.interval_start, i.item, count(*) AS freq
  FROM (SELECT DISTINCT width, interval_start, collector_id FROM valid) v
  JOIN collector_items i ON i.collector_id = v.collector_id
    AND i.received_at >= v.interval_start AND i.received_at < v.interval_start + INTERVAL 5 MINUTE
  WHERE i.item BETWEEN 5 AND 200 GROUP BY ALL
), top AS (
  SELECT * FROM freqs QUALIFY row_number() OVER (PARTITION BY width, interval_start ORDER BY freq DESC, item) <= 10
), asked AS (
  SELECT t.*, r.row_idx, ((d.a1 * t.item + d.b1) % 8191) % t.width AS bucket,
    CASE WHEN ((d.a2 * t.item + d.b2) % 8191) % 2 = 0 THEN -1 ELSE 1 END AS sign
  FROM top t JOIN (SELECT DISTINCT width, interval_start, row_idx FROM valid) r USING (width, interval_start)
  JOIN hash_draws d ON d.draw_id = r.row_idx
), est AS (
  SELECT a.width, a.interval_start, a.item, a.freq,
    list_sort(list(a.sign * coalesce(c.counter, 0)))[CAST(floor(count(*) / 2) AS INTEGER) + 1] AS est
  FROM asked a LEFT JOIN cells c USING (width, interval_start, row_idx, bucket) GROUP BY ALL
)
SELECT s.width, s.interval_start, CAST(count(e.item) AS INTEGER) AS k_used, avg(abs(e.freq - e.est) / e.freq) AS avg_rel_error
FROM sketches s LEFT JOIN est e USING (width, interval_start) GROUP BY ALL
