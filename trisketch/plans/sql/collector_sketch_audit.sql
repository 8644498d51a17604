-- Per collector: widths, intervals, rows, repeated rows and corrupt distinct rows.
WITH d AS (SELECT DISTINCT * FROM collector_sketches)
SELECT a.collector_id, w.widths, a.n_intervals, a.n_rows, a.n_rows - b.n_distinct AS n_repeated_rows, b.n_corrupt
FROM (SELECT collector_id, count(DISTINCT interval_start) AS n_intervals, count(*) AS n_rows FROM collector_sketches GROUP BY collector_id) a
JOIN (SELECT collector_id, count(*) AS n_distinct, count_if(bucket < 0 OR bucket >= width) AS n_corrupt FROM d GROUP BY collector_id) b USING (collector_id)
JOIN (SELECT collector_id, list_sort(list(DISTINCT width)) AS widths FROM collector_sketches GROUP BY collector_id) w USING (collector_id)
