"""Count Sketch: a mergeable, bounded-size summary of item frequencies.

A sketch of depth ``D`` and width ``W`` has one row of ``W`` signed counters
per hash draw.  Item ``x`` with weight ``c`` adds ``sign_j(x) * c`` to cell
``bucket_j(x)`` of row ``j``; ``mass`` keeps the unsigned weight per cell, so
any one row's masses sum to the number of items summarised.  The sketch is
linear: the sketch of a union is the cell-wise sum of the sketches, which is
how partial sketches of partitions, micro-batches or remote collectors merge.

Tables are sparse: ``row_idx, bucket, counter, mass``; a missing cell is 0.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PRIME, HashDraw, check_prime, column_hash, draws_literal, sketch_bucket, sketch_sign
from trisketch.functions.medians import exact_square, upper_median

CELL = ["row_idx", "bucket"]


def check_shape(depth: int, width: int, p: int = DEFAULT_PRIME) -> None:
    check_prime(p)
    if depth < 1 or not 1 <= width <= p:
        raise ValueError(f"sketch shape {depth} x {width} needs depth >= 1 and 1 <= width <= {p}")


def count_sketch(items: DataFrame, draws: Sequence[HashDraw], width: int, weight: str | None = None, p: int = DEFAULT_PRIME) -> DataFrame:
    """Sketch ``items`` (column ``item``, optional weight column):
    ``row_idx, bucket, counter, mass`` for every cell that received weight.

    Each input row becomes ``D`` cell updates in the same stage; the partial
    aggregate folds them into at most ``D × W`` rows per partition before the
    shuffle, so the shuffle is tiny however large the input."""
    check_shape(len(draws), width, p)
    wt = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    rows = items.select(F.col("item"), wt.alias("wt"), F.inline(draws_literal(draws)))
    bucket = column_hash(F.col("item"), F.col("a1"), F.col("b1"), width, p).cast("int")
    sign = F.when(column_hash(F.col("item"), F.col("a2"), F.col("b2"), 2, p) == 0, F.lit(-1)).otherwise(F.lit(1)).cast("bigint")
    return rows.groupBy(F.col("idx").alias("row_idx"), bucket.alias("bucket")).agg(
        F.sum(sign * F.col("wt")).alias("counter"), F.sum("wt").alias("mass")
    )


def multi_width_sketches(items: DataFrame, draws: Sequence[HashDraw], widths: Sequence[int], weight: str | None = None, p: int = DEFAULT_PRIME) -> DataFrame:
    """Sketches of several widths in one pass: ``width, row_idx, bucket,
    counter, mass``."""
    for w in widths:
        check_shape(len(draws), w, p)
    wt = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    shapes = F.array(*[F.lit(w).cast("int") for w in widths])
    rows = items.select(F.col("item"), wt.alias("wt"), F.inline(draws_literal(draws))).select(
        "*", F.explode(shapes).alias("width")
    )
    bucket = column_hash(F.col("item"), F.col("a1"), F.col("b1"), F.col("width").cast("bigint"), p).cast("int")
    sign = F.when(column_hash(F.col("item"), F.col("a2"), F.col("b2"), 2, p) == 0, F.lit(-1)).otherwise(F.lit(1)).cast("bigint")
    return rows.groupBy("width", F.col("idx").alias("row_idx"), bucket.alias("bucket")).agg(
        F.sum(sign * F.col("wt")).alias("counter"), F.sum("wt").alias("mass")
    )


def merge_sketches(*sketches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cell-wise sum of sketches that share coefficients and width.  ``keys``
    (such as ``width``) keep sketches of different shapes apart."""
    if not sketches:
        raise ValueError("nothing to merge")
    union = sketches[0]
    for s in sketches[1:]:
        union = union.unionByName(s)
    return (
        union.groupBy(*keys, *CELL)
        .agg(F.sum("counter").alias("counter"), F.sum("mass").alias("mass"))
        .where(F.col("mass") != 0)
    )


def row_moments(sketch: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per sketch row: ``keys…, row_idx, f_row = Σ counter²`` (exact) and
    ``n_row = Σ mass``."""
    return sketch.groupBy(*keys, "row_idx").agg(
        F.sum(exact_square(F.col("counter"))).alias("f_row"), F.sum("mass").alias("n_row")
    )


def estimate_f2(sketch: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Normalised second moment: ``keys…, depth, f2_estimate`` where the
    estimate is the upper median over rows of ``Σ counter² / (Σ mass)²``.
    Every row of a sketch summarises the same items, so ``Σ mass`` is the
    summarised length in each."""
    per_row = row_moments(sketch, keys).select(
        *keys, "row_idx", (F.col("f_row").cast("double") / exact_square(F.col("n_row")).cast("double")).alias("r")
    )
    return per_row.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("depth"), upper_median(F.collect_list("r")).alias("f2_estimate")
    )


def sketch_cells(sketch: DataFrame, depth: int, width: int) -> list[dict[int, int]]:
    """The counters of a sketch as ``depth`` maps ``bucket -> counter``.

    A sketch has at most ``depth × width`` cells by construction, so this is
    a bounded transfer to the driver, checked before use; the maps then enter
    point-query plans as literal arrays and every lookup is a plain expression."""
    cells = sketch.where(F.col("row_idx").between(0, depth - 1)).select("row_idx", "bucket", "counter").collect()
    if len(cells) > depth * width:
        raise ValueError("sketch has more cells than its shape allows")
    maps: list[dict[int, int]] = [dict() for _ in range(depth)]
    for r in cells:
        maps[int(r["row_idx"])][int(r["bucket"])] = int(r["counter"])
    return maps


def _lookup(cells: dict[int, int], key: Column, width: int) -> Column:
    """The counter of bucket ``key``: one array access at any width."""
    counters = ", ".join(f"{cells.get(b, 0)}L" for b in range(width))
    return F.get(F.expr(f"array({counters})"), key)


def row_estimates(item: Column, cells: list[dict[int, int]], draws: Sequence[HashDraw], width: int, p: int = DEFAULT_PRIME) -> Column:
    """``ARRAY`` of the per-row estimates ``sign_j(x) × counter_j[bucket_j(x)]``."""
    return F.array(*[sketch_sign(item, d, p) * _lookup(cells[j], sketch_bucket(item, d, width, p), width) for j, d in enumerate(draws)])


def estimate_frequencies(items: DataFrame, cells: list[dict[int, int]], draws: Sequence[HashDraw], width: int, p: int = DEFAULT_PRIME) -> DataFrame:
    """Add ``est_median`` (upper median of the row estimates) and
    ``est_middle_row`` (row ``D div 2`` alone) to each row of ``items``.
    A narrow projection: no shuffle, and usable on a stream."""
    est = row_estimates(F.col("item"), cells, draws, width, p)
    return items.select("*", est.alias("_est")).select(
        *items.columns,
        upper_median(F.col("_est")).alias("est_median"),
        F.col("_est")[len(draws) // 2].alias("est_middle_row"),
    )


def relative_error(freq: Column, est: Column) -> Column:
    """``|freq - est| / freq``."""
    return F.abs(freq - est) / freq
