"""Merging and auditing the ``collector_sketches`` table.

Remote collectors send Count Sketch deltas per five-minute interval; the
``hash_draws`` table holds the coefficients of each sketch row.  These jobs
merge the deltas into one sketch per width (repeats counted once, corrupt
cells set aside), estimate the second frequency moment from the merged
sketches, overall and per interval, and audit what each collector sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators import collectors as co
from trisketch.operators import sketch as sk
from trisketch.plans.output import job_dir, write_table
from trisketch.plans.streams import LEFT, RIGHT, TOP_K
from trisketch.sources.tables import read_table


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.classify_deltas(read_table(spark, data_dir, "collector_sketches"), read_table(spark, data_dir, "hash_draws"))


def merge_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged sketch per width (``width, row_idx, bucket, counter,
    mass``), written as a table; invalid rows go to a quarantine table."""
    out = job_dir(spark, "merge_sketches")
    classified = write_table(_classified(spark, data_dir), f"{out}/classified")
    write_table(classified.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    merged = co.merged_sketch(classified.where(F.col("reason").isNull()), ("width",))
    return write_table(merged, f"{out}/sketch")


def merged_sketch_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """``width, depth, f2_estimate`` of the merged sketch of each width."""
    valid = _classified(spark, data_dir).where(F.col("reason").isNull())
    return sk.estimate_f2(co.merged_sketch(valid, ("width",)), ("width",))


def collector_f2_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """F2 estimate of all collectors merged per width and interval, with the
    number of collectors that contributed."""
    valid = _classified(spark, data_dir).where(F.col("reason").isNull())
    keys = ("width", "interval_start")
    f2 = sk.estimate_f2(co.merged_sketch(valid, keys), keys)
    senders = valid.select(*keys, "collector_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("collectors"))
    return f2.join(senders, list(keys)).select("width", "interval_start", "collectors", "depth", "f2_estimate")


def collector_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spots collectors with unusual traffic: how closely each one's sketch
    resembles the merged sketch of all others of its width."""
    return co.collector_similarity(_classified(spark, data_dir).where(F.col("reason").isNull()))


def sketch_error_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy over time: mean relative error of the merged sketch on the ten most
    frequent items in [5, 200] that its collectors logged, per width and interval."""
    valid = write_table(_classified(spark, data_dir).where(F.col("reason").isNull()), job_dir(spark, "sketch_error_by_interval"))
    items, draws = (read_table(spark, data_dir, name) for name in ("collector_items", "hash_draws"))
    return co.sketch_errors(valid, items, draws, LEFT, RIGHT, TOP_K)


def complete_collector_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collectors' deltas without gaps: sound ones as they were sent, missing and
    damaged ones built anew from the items that the collectors logged.

    Stored beside the ``completed`` table are the ``quarantine`` of invalid rows and
    the list of ``rebuilt`` deltas, each as missing or damaged."""
    out = job_dir(spark, "complete_collector_sketches")
    items, draws = (read_table(spark, data_dir, name) for name in ("collector_items", "hash_draws"))
    classified = write_table(_classified(spark, data_dir), f"{out}/classified")
    write_table(classified.where("reason is not null"), f"{out}/quarantine")
    counted = write_table(co.items_by_interval(items), f"{out}/items")
    lost = write_table(co.lost_deltas(classified, counted), f"{out}/rebuilt")
    return write_table(co.completed_deltas(classified, lost, counted, draws), f"{out}/completed")


def collector_sketch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector: widths used, intervals covered, rows, repeated rows and
    corrupt cells."""
    return co.collector_audit(read_table(spark, data_dir, "collector_sketches"))
