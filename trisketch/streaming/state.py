"""Streaming aggregates whose state stays bounded however long the stream runs.

* Counts and sketches are plain streaming aggregations with a fixed number of
  groups (one, or ``D × W`` sketch cells); in complete mode each micro-batch
  writes the whole (small) result, and the last one is the answer.
* Approximate distinct counts use HyperLogLog registers (fixed size).
* Frequent items use a Misra-Gries summary of at most ``counters`` entries,
  merged with each micro-batch's exact counts as a small table operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.streaming.ingest import EPOCH
from trisketch.streaming.runner import run_until_done


#: States are kept in two folders, by the micro-batch's number modulo 2.
SLOT = "slot"


def write_state(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write a micro-batch's whole state over that of the one before last.
    Readers select by ``epoch_id``, as an empty state replaces nothing."""
    (
        df.withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
        .withColumn(SLOT, F.lit(epoch_id % 2))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SLOT)
        .parquet(path)
    )


def latest_epoch(table: DataFrame) -> DataFrame:
    """Rows of the last micro-batch written to a complete-mode table."""
    last = table.agg(F.max(EPOCH)).scalar()
    return table.where(F.col(EPOCH) == last).drop(EPOCH, SLOT)


def snapshot_aggregate(spark: SparkSession, aggregate: DataFrame, out_dir: str, checkpoint: str, schema: str) -> DataFrame:
    """Run a bounded streaming aggregate to the end of its source and return
    its final result.  Each micro-batch writes the complete result, so a
    replayed one rewrites the same rows."""
    spark.createDataFrame([], f"{schema}, {EPOCH} BIGINT, {SLOT} INT").write.mode("ignore").partitionBy(SLOT).parquet(out_dir)
    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(lambda df, epoch_id: write_state(df, out_dir, epoch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query)
    return latest_epoch(spark.read.schema(f"{schema}, {EPOCH} BIGINT, {SLOT} INT").parquet(out_dir))


def misra_gries_threshold(support: float, noise: float, counters: int) -> float:
    """Report threshold (share of items) for a Misra-Gries summary.

    Estimates undercount by at most ``n / (counters + 1)``, so reporting
    entries whose estimate is at least ``τ·n`` with
    ``noise <= τ <= support - 1 / (counters + 1)`` returns every item with
    share ``>= support`` and none below ``noise``."""
    slack = 1.0 / (counters + 1)
    if not 0 < noise <= support - slack:
        raise ValueError(f"{counters} counters cannot separate shares {noise} and {support}")
    return (noise + support - slack) / 2.0


def frequent_items_stream(
    spark: SparkSession,
    items: DataFrame,
    out_dir: str,
    checkpoint: str,
    counters: int = 1000,
) -> None:
    """Maintain a Misra-Gries summary of the ``item`` column of a stream.

    For every micro-batch: count its items (a distributed aggregate), add the
    previous summary (at most ``counters`` rows), subtract the
    ``(counters+1)``-th largest count from all and keep the positive ones.
    Summaries and the running item total are written per micro-batch, each
    computed from the previous batch's, so a replayed batch recomputes the
    same summary."""
    if counters < 1:
        raise ValueError("counters must be at least 1")
    summary_dir, total_dir = f"{out_dir}/summary", f"{out_dir}/total"
    spark.createDataFrame([], f"item BIGINT, cnt BIGINT, {EPOCH} BIGINT, {SLOT} INT").write.mode("ignore").partitionBy(SLOT).parquet(summary_dir)
    spark.createDataFrame([], f"n BIGINT, {EPOCH} BIGINT, {SLOT} INT").write.mode("ignore").partitionBy(SLOT).parquet(total_dir)

    def process(batch: DataFrame, epoch_id: int) -> None:
        totals = spark.read.schema(f"n BIGINT, {EPOCH} BIGINT, {SLOT} INT").parquet(total_dir).where(F.col(EPOCH) < epoch_id)
        prev = totals.orderBy(F.col(EPOCH).desc()).limit(1).collect()
        prev_epoch, prev_n = (int(prev[0][EPOCH]), int(prev[0]["n"])) if prev else (None, 0)
        state = spark.read.schema(f"item BIGINT, cnt BIGINT, {EPOCH} BIGINT, {SLOT} INT").parquet(summary_dir)
        state = state.where(F.col(EPOCH) == F.lit(prev_epoch)) if prev_epoch is not None else state.limit(0)
        batch_counts = batch.groupBy("item").agg(F.count(F.lit(1)).alias("cnt")).persist()
        try:
            n_batch = batch_counts.agg(F.sum("cnt")).first()[0] or 0
            merged = state.select("item", "cnt").unionByName(batch_counts).groupBy("item").agg(F.sum("cnt").alias("cnt"))
            cut = merged.orderBy(F.col("cnt").desc()).offset(counters).limit(1).collect()
            if cut:
                c = int(cut[0]["cnt"])
                merged = merged.where(F.col("cnt") > c).select("item", (F.col("cnt") - c).alias("cnt"))
            write_state(merged, summary_dir, epoch_id)
            write_state(spark.createDataFrame([(prev_n + int(n_batch),)], "n BIGINT"), total_dir, epoch_id)
        finally:
            batch_counts.unpersist()

    query = (
        items.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_until_done(query)


def frequent_items_result(spark: SparkSession, out_dir: str, support: float = 0.02, noise: float = 0.005, counters: int = 1000) -> DataFrame:
    """``item, est_freq`` from the latest summary: entries at or above the
    Misra-Gries report threshold."""
    tau = misra_gries_threshold(support, noise, counters)
    totals = spark.read.schema(f"n BIGINT, {EPOCH} BIGINT, {SLOT} INT").parquet(f"{out_dir}/total")
    summary = spark.read.schema(f"item BIGINT, cnt BIGINT, {EPOCH} BIGINT, {SLOT} INT").parquet(f"{out_dir}/summary")
    last = totals.agg(F.max(EPOCH)).scalar()
    n = totals.where(F.col(EPOCH) == last).agg(F.max("n")).scalar()
    return summary.where((F.col(EPOCH) == last) & (F.col("cnt") >= F.lit(tau) * n)).select(
        "item", F.col("cnt").alias("est_freq")
    )


#: Summaries of periods; a row without an item holds the period's number of items.
SUMMARIES = f"period BIGINT, item BIGINT, cnt BIGINT, {EPOCH} BIGINT, {SLOT} INT"


def trimmed_summaries(counts: DataFrame, counters: int) -> DataFrame:
    """Misra-Gries summaries of ``period, item, cnt``: rows are added up, then each
    period's ``counters + 1``-th largest count is taken off all its counts, and
    those above zero stay.  Only that many rows of a period are ranked in one task."""
    summed = counts.groupBy("period", "item").agg(F.sum("cnt").alias("cnt"))
    rank = F.row_number().over(Window.partitionBy("period").orderBy(F.desc("cnt"), "item"))
    largest = summed.where(F.col("item").isNotNull()).withColumn("rank", rank).where(F.col("rank") <= counters + 1)
    cut = F.coalesce(F.max(F.when(F.col("rank") > counters, F.col("cnt"))).over(Window.partitionBy("period")), F.lit(0))
    kept = largest.select("period", "item", (F.col("cnt") - cut).alias("cnt")).where(F.col("cnt") > 0)
    return kept.unionByName(summed.where(F.col("item").isNull()))


def period_summaries_stream(spark: SparkSession, items: DataFrame, out_dir: str, checkpoint: str, counters: int = 1000) -> None:
    """Maintain a summary of at most ``counters`` values for each period of a stream
    of ``period, item``, however many distinct values arrive.  Each micro-batch is
    added to the summaries of the batch before, so a replayed one counts once."""
    spark.createDataFrame([], SUMMARIES).write.mode("ignore").partitionBy(SLOT).parquet(out_dir)

    def process(batch: DataFrame, epoch_id: int) -> None:
        before = latest_epoch(spark.read.schema(SUMMARIES).parquet(out_dir).where(F.col(EPOCH) < epoch_id))
        counts = batch.groupBy("period", "item").agg(F.count(F.lit(1)).alias("cnt")).persist()
        try:
            totals = counts.groupBy("period").agg(F.sum("cnt").alias("cnt")).withColumn("item", F.lit(None).cast("bigint"))
            write_state(trimmed_summaries(before.unionByName(counts).unionByName(totals), counters), out_dir, epoch_id)
        finally:
            counts.unpersist()

    run_until_done(items.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def frequent_by_period(spark: SparkSession, out_dir: str, support: float = 0.01, noise: float = 0.005, counters: int = 1000, group: Column | None = None) -> DataFrame:
    """``period, item, est_freq`` from the latest summaries: every value with a
    share of ``support`` or more, none below ``noise``.

    ``group`` gives each period a longer one; the summaries of its periods are then
    added, without reading items again."""
    tau = misra_gries_threshold(support, noise, counters)
    summaries = latest_epoch(spark.read.schema(SUMMARIES).parquet(out_dir))
    if group is not None:
        summaries = trimmed_summaries(summaries.withColumn("period", group.cast("bigint")), counters)
    totals = summaries.where(F.col("item").isNull()).select("period", F.col("cnt").alias("n"))
    found = summaries.where(F.col("item").isNotNull()).join(totals, "period").where(F.col("cnt") >= tau * F.col("n"))
    return found.select("period", "item", F.col("cnt").alias("est_freq"))
