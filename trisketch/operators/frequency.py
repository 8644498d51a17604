"""Exact frequency statistics of an item stream.

The inputs are either raw items (``item``) or pre-aggregated counts
(``item`` plus a weight column such as ``freq``), so the same operator serves
a stream, a stored table of per-batch counts, or a merge of both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.medians import exact_square, ratio


def check_range(left: int, right: int) -> None:
    if left > right:
        raise ValueError(f"empty value range [{left}, {right}]")


def in_range(left: int, right: int, col: str = "item") -> Column:
    """``left <= item <= right``, both ends inclusive."""
    return F.col(col).between(F.lit(left), F.lit(right))


def filter_range(items: DataFrame, left: int, right: int) -> DataFrame:
    """Rows whose item lies in ``[left, right]``."""
    check_range(left, right)
    return items.where(in_range(left, right))


def _weight(weight: str | None) -> Column:
    return F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")


def item_frequencies(items: DataFrame, weight: str | None = None) -> DataFrame:
    """``item, freq`` for every distinct item (map-side combined)."""
    return items.groupBy("item").agg(F.sum(_weight(weight)).alias("freq"))


def range_frequencies(items: DataFrame, left: int, right: int, weight: str | None = None) -> DataFrame:
    """``item, freq`` for every distinct item in ``[left, right]``."""
    return item_frequencies(filter_range(items, left, right), weight)


def item_count(items: DataFrame, weight: str | None = None, name: str = "n_items") -> DataFrame:
    """One row: the number of items (0 for none)."""
    return items.agg(F.coalesce(F.sum(_weight(weight)), F.lit(0)).cast("bigint").alias(name))


def distinct_count(freqs: DataFrame, name: str = "n_distinct") -> DataFrame:
    """One row: the number of distinct items of a frequency table."""
    return freqs.agg(F.count(F.lit(1)).alias(name))


def exact_f2(freqs: DataFrame) -> DataFrame:
    """One row: ``f2 = Σ freq² / (Σ freq)²``, exact sums, NULL for no items."""
    sums = freqs.agg(F.sum(exact_square(F.col("freq"))).alias("s2"), F.sum("freq").alias("n"))
    return sums.select(ratio(F.col("s2"), exact_square(F.col("n"))).alias("f2"))


def top_k_items(freqs: DataFrame, k: int, value: str = "freq") -> DataFrame:
    """``rank, item, <value>`` for the ``k`` largest values, ties by smaller
    item.  ``orderBy().limit()`` keeps only ``k`` rows per partition before
    the final merge, so this is cheap at any size."""
    if k < 1:
        raise ValueError("k must be at least 1")
    top = freqs.orderBy(F.col(value).desc(), F.col("item").asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col("item").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item", value)


def heavy_hitters(freqs: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all items: ``item, freq, share``.
    The total is a scalar subquery, computed once and used as a constant."""
    n = freqs.agg(F.sum("freq")).scalar()
    return freqs.where(F.col("freq") >= F.lit(share) * n).select("item", "freq", (F.col("freq") / n).alias("share"))


def batch_totals(counts: DataFrame) -> DataFrame:
    """``batch_id, n_items`` from per-batch counts ``batch_id, item, freq``."""
    return counts.groupBy("batch_id").agg(F.sum("freq").alias("n_items"))


def admitted_batches(totals: DataFrame, threshold: int, block: int = 4096) -> DataFrame:
    """Batches admitted by a length cut-off: ``batch_id`` is admitted when
    fewer than ``threshold`` items lie in batches with a smaller id, so a
    batch is taken whole even when it crosses the cut-off.

    The running total is a two-level prefix sum: totals of blocks of
    ``block`` consecutive batch ids (a small table, summed in order), plus a
    running sum inside each block, so no task ever orders all batches."""
    if threshold < 1:
        raise ValueError("the threshold must be at least 1")
    with_block = totals.withColumn("blk", F.floor(F.col("batch_id") / F.lit(block)))
    blocks = with_block.groupBy("blk").agg(F.sum("n_items").alias("blk_items"))
    before_block = blocks.select(
        "blk",
        F.coalesce(F.sum("blk_items").over(Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before_blk"),
    )
    inside = with_block.select(
        "blk",
        "batch_id",
        F.coalesce(
            F.sum("n_items").over(Window.partitionBy("blk").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("before_in"),
    )
    return inside.join(before_block, "blk").where(F.col("before_blk") + F.col("before_in") < F.lit(threshold)).select("batch_id")


def stream_prefix(counts: DataFrame, threshold: int) -> DataFrame:
    """``batch_id, item, freq`` of the admitted batches only."""
    admitted = admitted_batches(batch_totals(counts), threshold)
    return counts.join(admitted, "batch_id", "left_semi")


def top_changes(counts: DataFrame, periods: DataFrame, k: int) -> DataFrame:
    """The ``k`` items whose frequency changed most from each period to the
    next: ``period, rank, item, previous_freq, freq``, ties by smaller item.

    ``counts`` (``period, item, freq``) may split an item's count over several
    rows; an item absent from a period counts 0 there.  ``periods`` names those
    that were observed: a change needs two neighbouring ones."""
    if k < 1:
        raise ValueError("k must be at least 1")
    none = F.lit(0).cast("bigint")
    now = F.struct("period", F.col("freq").alias("freq"), none.alias("previous_freq"))
    then = F.struct((F.col("period") + 1).alias("period"), none.alias("freq"), F.col("freq").alias("previous_freq"))
    both = counts.select("item", F.inline(F.array(now, then))).groupBy("period", "item").agg(F.sum("previous_freq").alias("previous_freq"), F.sum("freq").alias("freq"))
    observed = periods.select("period").distinct()
    compared = observed.join(observed.select((F.col("period") + 1).alias("period")), "period", "left_semi")
    order = Window.partitionBy("period").orderBy(F.abs(F.col("freq") - F.col("previous_freq")).desc(), "item")
    changed = both.where(F.col("freq") != F.col("previous_freq")).join(compared, "period", "left_semi")
    ranked = changed.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("period", "rank", "item", "previous_freq", "freq")
