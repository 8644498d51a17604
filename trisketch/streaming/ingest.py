"""Replay-safe ingestion of an item stream into per-micro-batch tables.

Each micro-batch is parsed once and written to folders keyed by Spark's
micro-batch id (``epoch_id``) with dynamic partition overwrite: a batch that
is replayed after a failure replaces its own folders and nothing else, and
the checkpoint makes a restart resume after the last committed batch.  The
tables written are any of

``items``       ``batch_id, received_at, item``   every row that carries an item
``quarantine``  ``batch_id, received_at, line, reason``   every other row
``counts``      ``batch_id, item, freq``   per-batch item counts (map-side combined)
``batch_rows``  ``batch_id, n_rows, n_items``   rows and items per receiver batch

Receiver batches (``batch_id``) and micro-batches differ: a late row of batch
``b`` lands in a later micro-batch, but keeps its ``batch_id``, so readers sum
over micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trisketch.operators.frequency import admitted_batches
from trisketch.sources.item_lines import parse_item_lines
from trisketch.streaming.runner import run_until_done

EPOCH = "epoch_id"

SCHEMAS = {
    "items": "batch_id BIGINT, received_at TIMESTAMP, item BIGINT, epoch_id BIGINT",
    "quarantine": "batch_id BIGINT, received_at TIMESTAMP, line STRING, reason STRING, epoch_id BIGINT",
    "counts": "batch_id BIGINT, item BIGINT, freq BIGINT, epoch_id BIGINT",
    "batch_rows": "batch_id BIGINT, n_rows BIGINT, n_items BIGINT, epoch_id BIGINT",
}

OUTPUTS = tuple(SCHEMAS)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Replace the ``epoch_id`` folder of table ``path`` with ``df``."""
    (
        df.withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """An ingested table, with its fixed schema (empty if nothing arrived)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{out_dir}/{name}")


def _create_empty(spark: SparkSession, out_dir: str, name: str) -> None:
    spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").partitionBy(EPOCH).parquet(f"{out_dir}/{name}")


@dataclass
class IngestProgress:
    """Items seen by each micro-batch, kept for the length cut-off.  A replayed
    micro-batch replaces its own number, so none counts twice."""

    threshold: int | None = None
    items_by_epoch: dict[int, int] = field(default_factory=dict)

    @property
    def items(self) -> int:
        return sum(self.items_by_epoch.values())

    def reached(self) -> bool:
        return self.threshold is not None and self.items >= self.threshold


def ingest_items(
    spark: SparkSession,
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    outputs=OUTPUTS,
    threshold: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    range_filter: tuple[int, int] | None = None,
) -> IngestProgress:
    """Parse ``stream`` (``batch_id, received_at, line``) and write the
    requested tables under ``out_dir``; block until the source is exhausted
    (``available_now``) or ``threshold`` items have been seen, counting items
    before any range filter.  ``range_filter`` keeps only items in
    ``[left, right]`` in the ``items`` and ``counts`` tables, before anything is
    shuffled; ``batch_rows`` still counts all.

    Once the threshold is reached, the receiver batch that crosses it is the
    last one to be admitted; more rows can only move that point forward in
    time, never back.  The query then goes on from its checkpoint with just
    the rows up to that batch, so late rows of admitted batches are all read
    and the rest of the source is pruned.  A live source (not
    ``available_now``) has no end and stops at once.  Resuming with the same
    ``checkpoint`` and ``out_dir`` continues where a stopped or failed run
    ended."""
    outputs = tuple(outputs)
    if threshold is not None and "batch_rows" not in outputs:
        outputs = outputs + ("batch_rows",)
    unknown = set(outputs) - set(OUTPUTS)
    if unknown:
        raise ValueError(f"unknown outputs {sorted(unknown)}")
    for name in outputs:
        _create_empty(spark, out_dir, name)
    progress = IngestProgress(threshold=threshold)
    if threshold is not None and "batch_rows" in outputs:
        done = read_output(spark, out_dir, "batch_rows").groupBy(EPOCH).agg(F.sum("n_items").alias("n"))
        progress.items_by_epoch = {r[EPOCH]: r["n"] for r in done.collect()}

    def last_admitted() -> int:
        totals = read_output(spark, out_dir, "batch_rows").groupBy("batch_id").agg(F.sum("n_items").alias("n_items"))
        return admitted_batches(totals, threshold).agg(F.max("batch_id")).first()[0]

    def process(batch: DataFrame, epoch_id: int) -> None:
        lines = batch.select(
            F.coalesce(F.col("batch_id"), F.lit(epoch_id).cast("bigint")).alias("batch_id"), "received_at", "line"
        )
        if progress.reached():
            lines = lines.where(F.col("batch_id") <= last_admitted())
        parsed = parse_item_lines(lines)
        reused = len(outputs) > 1
        if reused:
            # the text of a row with an item is not needed again
            parsed = parsed.withColumn("line", F.when(F.col("item").isNull(), F.col("line"))).persist()
        try:
            has_item = F.col("item").isNotNull()
            items = parsed.where(has_item if range_filter is None else F.col("item").between(*range_filter))
            if "items" in outputs:
                write_epoch(items.select("batch_id", "received_at", "item"), f"{out_dir}/items", epoch_id)
            if "quarantine" in outputs:
                write_epoch(parsed.where(~has_item).select("batch_id", "received_at", "line", "reason"), f"{out_dir}/quarantine", epoch_id)
            if "counts" in outputs:
                counts = items.groupBy("batch_id", "item").agg(F.count(F.lit(1)).alias("freq"))
                write_epoch(counts, f"{out_dir}/counts", epoch_id)
            if "batch_rows" in outputs:
                rows = parsed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(has_item).alias("n_items"))
                write_epoch(rows, f"{out_dir}/batch_rows", epoch_id)
                if threshold is not None:
                    n = read_output(spark, out_dir, "batch_rows").where(F.col(EPOCH) == epoch_id).agg(F.sum("n_items")).first()[0]
                    progress.items_by_epoch[epoch_id] = int(n or 0)
        finally:
            if reused:
                parsed.unpersist()

    def start(rows: DataFrame) -> StreamingQuery:
        writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    if not progress.reached():
        run_until_done(start(stream), progress.reached)
    if progress.reached() and available_now:
        run_until_done(start(stream.where(F.col("batch_id") <= last_admitted())))
    return progress
