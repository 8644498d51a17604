"""Statistics of the ``item_stream`` table, read as a stream.

``item_stream`` holds received text lines (``batch_id, received_at, line``).
Every job reads it with Structured Streaming from the start to the end of
what is available, parses lines into 64-bit items (rows without an item are
set aside), and stores per-micro-batch tables in the session's shared folder:
in a fresh folder, or with ``run`` in the folder of that name, where a later
call goes on from the checkpoint and counts no row twice.  Exact statistics are then computed from the stored counts; bounded
ones (counts, sketches, distinct estimates, frequent items) keep their state
inside the streaming query.

Standard parameters: value range [5, 200], sketch depth 5 and width 64 with
draws 0-4 of ``hash_draws``, top 10, a length cut-off of ten million items,
and heavy hitters at 1% of the in-range items.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import load_draws, random_draws
from trisketch.operators import frequency as fq
from trisketch.operators import sketch as sk
from trisketch.plans.output import job_dir, write_table
from trisketch.sources.item_lines import item_stream_source, parse_item_lines, text_item_source
from trisketch.sources.tables import read_table, table_path
from trisketch.streaming.ingest import ingest_items, read_output
from trisketch.streaming.state import frequent_by_period, frequent_items_result, frequent_items_stream, period_summaries_stream, snapshot_aggregate

LEFT, RIGHT = 5, 200
DEPTH, WIDTH = 5, 64
TOP_K = 10
THRESHOLD = 10_000_000
HEAVY_SHARE = 0.01
#: Input files that one micro-batch reads at most.
FILES_PER_BATCH = 64
#: A receiver batch lasts 100 ms.
BATCHES_PER_MINUTE = 600
SWEEP_DEPTHS = (1, 3, 5)
SWEEP_WIDTHS = (16, 64, 256, 1024)


def check_stream_parameters(depth: int, width: int, left: int, right: int, k: int) -> None:
    """Reject a bad sketch shape, range or K before any data is read."""
    sk.check_shape(depth, width)
    fq.check_range(left, right)
    if k < 1:
        raise ValueError("K must be at least 1")


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_stream_source(spark, table_path(data_dir, "item_stream"), FILES_PER_BATCH)


def _ingest(spark: SparkSession, data_dir: str, name: str, outputs, threshold: int | None = None, range_filter=None, run: str | None = None) -> str:
    out = job_dir(spark, name, run)
    ingest_items(spark, _source(spark, data_dir), f"{out}/tables", f"{out}/checkpoint", outputs, threshold, range_filter=range_filter)
    return f"{out}/tables"


def _counts(spark: SparkSession, data_dir: str, name: str, run: str | None = None, range_filter=None) -> DataFrame:
    """Per-micro-batch counts ``batch_id, item, freq, epoch_id`` of the whole stream."""
    return read_output(spark, _ingest(spark, data_dir, name, ("counts",), range_filter=range_filter, run=run), "counts")


def _range_freqs(spark: SparkSession, data_dir: str, name: str, run: str | None = None) -> DataFrame:
    """``item, freq`` in [5, 200]; no other item is counted or stored."""
    return fq.item_frequencies(_counts(spark, data_dir, name, run, (LEFT, RIGHT)), weight="freq")


def _draws(spark: SparkSession, data_dir: str, depth: int = DEPTH):
    return load_draws(spark, read_table(spark, data_dir, "hash_draws"), depth)


def read_item_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Typed items ``batch_id, received_at, item``; rows without an item go to
    the quarantine table written alongside."""
    tables = _ingest(spark, data_dir, "read_item_stream", ("items", "quarantine"), run=run)
    return read_output(spark, tables, "items").drop("epoch_id")


def item_line_quarantine(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Rows without an item: ``batch_id, received_at, line, reason``."""
    tables = _ingest(spark, data_dir, "item_line_quarantine", ("quarantine",), run=run)
    return read_output(spark, tables, "quarantine").drop("epoch_id")


def batch_item_counts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """``batch_id, item, freq``: item counts per receiver batch, stored per
    micro-batch (a replay overwrites its folder) and summed over them."""
    counts = _counts(spark, data_dir, "batch_item_counts", run)
    return counts.groupBy("batch_id", "item").agg(F.sum("freq").alias("freq"))


def _admitted(spark: SparkSession, data_dir: str, name: str, threshold: int, run: str | None = None) -> DataFrame:
    """Ingest up to the cut-off and store the admitted per-batch counts as a
    table, which every later statistic reads instead of re-deriving it."""
    tables = _ingest(spark, data_dir, name, ("counts", "batch_rows", "quarantine"), threshold=threshold, run=run)
    counts = read_output(spark, tables, "counts").groupBy("batch_id", "item").agg(F.sum("freq").alias("freq"))
    return write_table(fq.stream_prefix(counts, threshold), job_dir(spark, "admitted"))


def stream_prefix(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Item counts of the receiver batches admitted before the ten-million
    item cut-off (a batch is taken whole); reading stops once the cut-off is
    reached or the source ends."""
    return _admitted(spark, data_dir, "stream_prefix", THRESHOLD, run)


def stream_length(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """``n_items``: running number of items, a one-group streaming count."""
    out = job_dir(spark, "stream_length", run)
    items = parse_item_lines(_source(spark, data_dir)).where(F.col("item").isNotNull())
    agg = items.agg(F.count(F.lit(1)).alias("n_items"))
    return snapshot_aggregate(spark, agg, f"{out}/result", f"{out}/checkpoint", "n_items BIGINT")


def filter_range(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """``batch_id, item`` of every row whose item lies in [5, 200]."""
    tables = _ingest(spark, data_dir, "filter_range", ("items",), range_filter=(LEFT, RIGHT), run=run)
    return read_output(spark, tables, "items").select("batch_id", "item")


def item_frequencies(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """``item, freq`` for every distinct item."""
    return fq.item_frequencies(_counts(spark, data_dir, "item_frequencies", run), weight="freq")


def range_frequencies(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """``item, freq`` for every distinct item in [5, 200]."""
    return _range_freqs(spark, data_dir, "range_frequencies", run)


def range_item_count(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """``n_range``: items in [5, 200], a one-group streaming count."""
    out = job_dir(spark, "range_item_count", run)
    items = parse_item_lines(_source(spark, data_dir)).where(fq.in_range(LEFT, RIGHT))
    agg = items.agg(F.count(F.lit(1)).alias("n_range"))
    return snapshot_aggregate(spark, agg, f"{out}/result", f"{out}/checkpoint", "n_range BIGINT")


def range_distinct_count(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """``n_distinct``: exact number of distinct values in [5, 200]."""
    return fq.distinct_count(_range_freqs(spark, data_dir, "range_distinct_count", run))


def batch_statistics(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Per receiver batch: rows, items, items in range, distinct in range."""
    tables = _ingest(spark, data_dir, "batch_statistics", ("counts", "batch_rows"), range_filter=(LEFT, RIGHT), run=run)
    rows = read_output(spark, tables, "batch_rows").groupBy("batch_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_items").alias("n_items")
    )
    ranged = (
        read_output(spark, tables, "counts")
        .groupBy("batch_id", "item")
        .agg(F.sum("freq").alias("freq"))
        .groupBy("batch_id")
        .agg(F.sum("freq").alias("n_range"), F.count(F.lit(1)).alias("n_distinct_range"))
    )
    return rows.join(ranged, "batch_id", "left").select(
        "batch_id",
        "n_rows",
        "n_items",
        F.coalesce("n_range", F.lit(0)).alias("n_range"),
        F.coalesce("n_distinct_range", F.lit(0)).alias("n_distinct_range"),
    )


def count_sketch(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The 5 × 64 Count Sketch of the in-range items, kept as streaming state
    of at most 320 cells and written as a table."""
    draws = _draws(spark, data_dir)
    out = job_dir(spark, "count_sketch", run)
    items = parse_item_lines(_source(spark, data_dir)).where(fq.in_range(LEFT, RIGHT)).select("item")
    agg = sk.count_sketch(items, draws, WIDTH)
    sketch = snapshot_aggregate(
        spark, agg, f"{out}/state", f"{out}/checkpoint", "row_idx INT, bucket INT, counter BIGINT, mass BIGINT"
    )
    return write_table(sketch, f"{job_dir(spark, 'count_sketch')}/sketch")


def exact_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """``f2``: Σ freq² / n_range² over in-range values (NULL when none)."""
    return fq.exact_f2(_range_freqs(spark, data_dir, "exact_f2"))


def top_k_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, item, freq`` of the ten most frequent in-range values."""
    return fq.top_k_items(_range_freqs(spark, data_dir, "top_k_items"), TOP_K)


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-range values holding at least 1% of the in-range items."""
    return fq.heavy_hitters(_range_freqs(spark, data_dir, "heavy_hitters"), HEAVY_SHARE)


def _sketched(spark: SparkSession, data_dir: str, name: str, depth: int = DEPTH, width: int = WIDTH):
    """Exact in-range frequencies and their sketch, built from the stored
    counts (the sketch is linear, so weighting by count equals adding items
    one by one)."""
    draws = _draws(spark, data_dir, depth)
    freqs = _range_freqs(spark, data_dir, name)
    sketch = sk.count_sketch(freqs, draws, width, weight="freq")
    return draws, freqs, sketch


def estimate_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """``f2_estimate``: upper median over sketch rows of Σ counter², over n_range²."""
    _, freqs, sketch = _sketched(spark, data_dir, "estimate_f2")
    est = sk.estimate_f2(sketch)
    return freqs.agg(F.count(F.lit(1)).alias("n")).select(est.select("f2_estimate").scalar().alias("f2_estimate"))


def estimate_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item, freq, est_median, est_middle_row`` for every in-range value."""
    draws, freqs, sketch = _sketched(spark, data_dir, "estimate_frequencies")
    cells = sk.sketch_cells(sketch, DEPTH, WIDTH)
    return sk.estimate_frequencies(freqs, cells, draws, WIDTH)


def top_k_relative_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean relative error of the sketch over the top ten, for both ways of
    combining rows: ``k_used, avg_rel_error_median, avg_rel_error_middle_row``."""
    draws, freqs, sketch = _sketched(spark, data_dir, "top_k_relative_error")
    cells = sk.sketch_cells(sketch, DEPTH, WIDTH)
    top = sk.estimate_frequencies(fq.top_k_items(freqs, TOP_K), cells, draws, WIDTH)
    return top.agg(
        F.count(F.lit(1)).cast("int").alias("k_used"),
        F.avg(sk.relative_error(F.col("freq"), F.col("est_median"))).alias("avg_rel_error_median"),
        F.avg(sk.relative_error(F.col("freq"), F.col("est_middle_row"))).alias("avg_rel_error_middle_row"),
    )


def sketch_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-range values whose sketch estimate is at least 1% of n_range."""
    draws, freqs, sketch = _sketched(spark, data_dir, "sketch_heavy_hitters")
    cells = sk.sketch_cells(sketch, DEPTH, WIDTH)
    n = freqs.agg(F.sum("freq")).scalar()
    est = sk.estimate_frequencies(freqs, cells, draws, WIDTH)
    return est.where(F.col("est_median") >= F.lit(HEAVY_SHARE) * n).select("item", F.col("est_median").alias("est_freq"))


def sketch_top_k_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, item, est_freq``: the ten in-range values with the highest
    sketch estimate."""
    draws, freqs, sketch = _sketched(spark, data_dir, "sketch_top_k_items")
    cells = sk.sketch_cells(sketch, DEPTH, WIDTH)
    est = sk.estimate_frequencies(freqs, cells, draws, WIDTH).select("item", F.col("est_median").alias("est_freq"))
    return fq.top_k_items(est, TOP_K, value="est_freq")


def sketch_accuracy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """F2 estimate and top-ten mean relative error for depths 1, 3, 5 and
    widths 16, 64, 256, 1024.  The first ``D`` rows of a depth-5 sketch are
    the depth-``D`` sketch, so one pass builds all twelve shapes."""
    depth = max(SWEEP_DEPTHS)
    draws = _draws(spark, data_dir, depth)
    freqs = _range_freqs(spark, data_dir, "sketch_accuracy_sweep")
    sketches = sk.multi_width_sketches(freqs, draws, SWEEP_WIDTHS, weight="freq").persist()
    try:
        top = fq.top_k_items(freqs, TOP_K)
        parts = []
        for w in SWEEP_WIDTHS:
            one = sketches.where(F.col("width") == w).drop("width")
            cells = sk.sketch_cells(one, depth, w)
            for d in SWEEP_DEPTHS:
                f2 = sk.estimate_f2(one.where(F.col("row_idx") < d)).select("f2_estimate")
                est = sk.estimate_frequencies(top, cells[:d], draws[:d], w)
                err = est.agg(F.avg(sk.relative_error(F.col("freq"), F.col("est_median"))).alias("avg_rel_error"))
                parts.append(
                    err.select(
                        F.lit(d).cast("int").alias("depth"),
                        F.lit(w).cast("int").alias("width"),
                        f2.scalar().alias("f2_estimate"),
                        "avg_rel_error",
                    )
                )
        result = parts[0]
        for p in parts[1:]:
            result = result.unionByName(p)
        return write_table(result, f"{job_dir(spark, 'sketch_accuracy_sweep')}/result")
    finally:
        sketches.unpersist()


def approx_frequent_items(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """``item, est_freq`` of the frequent in-range values, from a streaming
    Misra-Gries summary of 1,000 counters: every value with at least 2% of
    the in-range items is reported, none below 0.5%, each estimate within
    0.1% of n_range."""
    out = job_dir(spark, "approx_frequent_items", run)
    items = parse_item_lines(_source(spark, data_dir)).where(fq.in_range(LEFT, RIGHT)).select("item")
    frequent_items_stream(spark, items, f"{out}/state", f"{out}/checkpoint")
    return frequent_items_result(spark, f"{out}/state")


def frequent_items_by_period(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """``period, item, est_freq``: values of any size with at least 1% of the items
    of a five-minute period, none below 0.5%, each estimate within 0.1% of the
    period's items, from a summary of 1,000 values per period."""
    out = job_dir(spark, "frequent_items_by_period", run)
    period = F.floor(F.col("batch_id") / (5 * BATCHES_PER_MINUTE)).alias("period")
    items = parse_item_lines(_source(spark, data_dir)).where(F.col("item").isNotNull()).select(period, "item")
    period_summaries_stream(spark, items, f"{out}/state", f"{out}/checkpoint")
    return frequent_by_period(spark, f"{out}/state")


def approx_range_distinct_count(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """``n_distinct_estimate``: HyperLogLog estimate (1% relative standard
    deviation) of the distinct in-range values, as fixed-size streaming state."""
    out = job_dir(spark, "approx_range_distinct_count", run)
    items = parse_item_lines(_source(spark, data_dir)).where(fq.in_range(LEFT, RIGHT))
    agg = items.agg(F.approx_count_distinct("item", rsd=0.01).cast("bigint").alias("n_distinct_estimate"))
    return snapshot_aggregate(spark, agg, f"{out}/result", f"{out}/checkpoint", "n_distinct_estimate BIGINT")


def top_frequency_changes(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Trending items: ``minute, rank, item, previous_freq, freq`` of the ten
    values in [5, 200] that changed most from each minute to the next.  Late rows
    count in the minute of their receiver batch."""
    out = job_dir(spark, "top_frequency_changes", run)
    by_minute = _source(spark, data_dir).withColumn("batch_id", F.floor(F.col("batch_id") / BATCHES_PER_MINUTE))
    ingest_items(spark, by_minute, f"{out}/tables", f"{out}/checkpoint", ("counts", "batch_rows"), range_filter=(LEFT, RIGHT))
    counts, rows = (read_output(spark, f"{out}/tables", name).withColumnRenamed("batch_id", "period") for name in ("counts", "batch_rows"))
    return fq.top_changes(counts, rows, TOP_K).withColumnRenamed("period", "minute")


def stream_statistics(counts: DataFrame, draws, width: int, left: int, right: int, k: int, n_items: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Summary row and top-K table of admitted per-batch counts; ``n_items`` is
    the number of all items where ``counts`` holds only those in range.

    Summary: ``n_items, n_range, n_distinct, f2, f2_estimate,
    avg_rel_error``; top table: ``rank, item, freq, est_freq``."""
    freqs = fq.range_frequencies(counts, left, right, weight="freq")
    sketch = sk.count_sketch(freqs, draws, width, weight="freq")
    cells = sk.sketch_cells(sketch, len(draws), width)
    top = sk.estimate_frequencies(fq.top_k_items(freqs, k), cells, draws, width)
    if n_items is None:
        n_items = fq.item_count(counts, "freq").scalar()
    ranged = freqs.agg(F.coalesce(F.sum("freq"), F.lit(0)).cast("bigint").alias("n_range"), F.count(F.lit(1)).alias("n_distinct"))
    summary = ranged.select(
        n_items.alias("n_items"),
        "n_range",
        "n_distinct",
        fq.exact_f2(freqs).select("f2").scalar().alias("f2"),
        sk.estimate_f2(sketch).select("f2_estimate").scalar().alias("f2_estimate"),
        top.agg(F.avg(sk.relative_error(F.col("freq"), F.col("est_median")))).scalar().alias("avg_rel_error"),
    )
    table = top.select("rank", "item", "freq", F.col("est_median").alias("est_freq"))
    return summary, table


def _ingested_statistics(spark: SparkSession, tables: str, threshold: int | None, draws, width: int, left: int, right: int, k: int):
    """Summary and top-K table of ingested counts in range, up to ``threshold``
    items.  The frequencies are stored once, and all statistics start from them."""
    totals = read_output(spark, tables, "batch_rows").groupBy("batch_id").agg(F.sum("n_items").alias("n_items"))
    counts = read_output(spark, tables, "counts")
    if threshold is not None:
        admitted = write_table(fq.admitted_batches(totals, threshold), job_dir(spark, "admitted"))
        totals, counts = (df.join(admitted, "batch_id", "left_semi") for df in (totals, counts))
    freqs = write_table(fq.range_frequencies(counts, left, right, weight="freq"), job_dir(spark, "range_frequencies"))
    return stream_statistics(freqs, draws, width, left, right, k, fq.item_count(totals, "n_items").scalar())


def _report(spark: SparkSession, data_dir: str, name: str, run: str | None = None):
    check_stream_parameters(DEPTH, WIDTH, LEFT, RIGHT, TOP_K)
    draws = _draws(spark, data_dir)
    tables = _ingest(spark, data_dir, name, ("counts", "batch_rows", "quarantine"), THRESHOLD, (LEFT, RIGHT), run)
    return _ingested_statistics(spark, tables, THRESHOLD, draws, WIDTH, LEFT, RIGHT, TOP_K)


def stream_statistics_report(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Summary of the admitted prefix of the stream, written as a table."""
    summary, _ = _report(spark, data_dir, "stream_statistics_report", run)
    return write_table(summary, f"{job_dir(spark, 'stream_statistics_report')}/summary")


def stream_top_k_report(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Top ten in-range items of the admitted prefix with sketch estimates,
    written as a table."""
    _, table = _report(spark, data_dir, "stream_top_k_report", run)
    return write_table(table, f"{job_dir(spark, 'stream_top_k_report')}/top_items")


def stream_statistics_job(
    spark: SparkSession,
    stream: DataFrame,
    hash_draws: DataFrame,
    out_dir: str,
    depth: int = DEPTH,
    width: int = WIDTH,
    left: int = LEFT,
    right: int = RIGHT,
    k: int = TOP_K,
    threshold: int = THRESHOLD,
    available_now: bool = True,
    processing_time: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The whole stream report over any source of ``batch_id, received_at,
    line`` rows: check parameters, ingest until ``threshold`` items or the end
    of the source (rows without an item are quarantined), admit whole
    receiver batches, and write the summary and top-K tables under
    ``out_dir``.  Running it again with the same ``out_dir`` resumes from its
    checkpoint without counting a micro-batch twice."""
    check_stream_parameters(depth, width, left, right, k)
    draws = load_draws(spark, hash_draws, depth)
    tables = f"{out_dir}/tables"
    ingest_items(
        spark, stream, tables, f"{out_dir}/checkpoint", ("counts", "batch_rows", "quarantine"), threshold,
        available_now=available_now, processing_time=processing_time, range_filter=(left, right),
    )
    summary, top = _ingested_statistics(spark, tables, threshold, draws, width, left, right, k)
    report = f"{out_dir}/reports/{uuid.uuid4().hex}"
    return write_table(summary, f"{report}/summary"), write_table(top, f"{report}/top_items")


def text_stream_statistics(
    spark: SparkSession, folder: str, out_dir: str, seed: int, depth: int = DEPTH, width: int = WIDTH,
    left: int = LEFT, right: int = RIGHT, k: int = TOP_K,
) -> DataFrame:
    """Stream statistics over the text files in ``folder``, one integer a line,
    with sketch coefficients drawn from ``seed``.

    Reads the files that arrived since the last call with the same ``out_dir``,
    so each line counts once, and reports on all lines so far: ``n_items, n_range,
    n_distinct, f2, draws, f2_estimate, avg_rel_error``.  Lines without an item go
    to ``tables/quarantine`` and the top ``k`` items, with exact and estimated
    frequency, to ``top_items`` beside the stored report."""
    check_stream_parameters(depth, width, left, right, k)
    draws = load_draws(spark, random_draws(spark, depth, seed), depth)
    tables = f"{out_dir}/tables"
    source = text_item_source(spark, folder, FILES_PER_BATCH)
    ingest_items(spark, source, tables, f"{out_dir}/checkpoint", ("counts", "batch_rows", "quarantine"), range_filter=(left, right))
    summary, top = _ingested_statistics(spark, tables, None, draws, width, left, right, k)
    report = f"{out_dir}/reports/{uuid.uuid4().hex}"
    write_table(top, f"{report}/top_items")
    drawn = F.array(*[F.struct(*[F.lit(getattr(d, c)).cast("bigint").alias(c) for c in ("a1", "b1", "a2", "b2")]) for d in draws])
    columns = ["n_items", "n_range", "n_distinct", "f2", drawn.alias("draws"), "f2_estimate", "avg_rel_error"]
    return write_table(summary.select(*columns), f"{report}/summary")


def socket_stream_statistics_job(
    spark: SparkSession, host: str, port: int, hash_draws: DataFrame, out_dir: str, depth: int = DEPTH, width: int = WIDTH,
    left: int = LEFT, right: int = RIGHT, k: int = TOP_K, threshold: int = THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Stream statistics over integers arriving on a TCP socket in 100 ms
    micro-batches, stopping after ``threshold`` items.  Each micro-batch is
    one receiver batch (its id fills ``batch_id``).  A socket cannot replay
    lines, so a restart continues with what arrives next."""
    from trisketch.sources.item_lines import socket_item_source

    return stream_statistics_job(
        spark, socket_item_source(spark, host, port), hash_draws, out_dir, depth, width, left, right, k, threshold,
        available_now=False, processing_time="100 milliseconds",
    )


def socket_stream_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The socket report's computation with the stored ``item_stream`` table
    replayed as its source: parameters and summary in one row."""
    out = job_dir(spark, "socket_stream_statistics")
    summary, _ = stream_statistics_job(spark, _source(spark, data_dir), read_table(spark, data_dir, "hash_draws"), out)
    params = [
        F.lit(DEPTH).cast("int").alias("d"),
        F.lit(WIDTH).cast("int").alias("w"),
        F.lit(LEFT).cast("bigint").alias("left"),
        F.lit(RIGHT).cast("bigint").alias("right"),
        F.lit(TOP_K).cast("int").alias("k"),
    ]
    return summary.select(*params, "*")
