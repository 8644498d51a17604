"""Triangle estimates from sampled wedges, with a confidence interval.

A wedge is a vertex with two neighbours that rank above it by (degree, id); it is
closed if these are joined, and each triangle closes exactly one.  So the triangle
count is the number of wedges times the share that is closed, and a sample of
wedges estimates that share.  Vertices are drawn in proportion to their wedges: all
wedges of a graph are numbered, vertex after vertex, and a drawn number names one.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.operators.graph import GRAPH, graph_ids
from trisketch.operators.triangles import forward_lists, orient_edges
from trisketch.plans.output import write_table

#: Equal stretches that the numbers of a graph's wedges are cut into, to find a
#: number's vertex by a join, and groups of vertices that are numbered on their own.
STRETCHES = 1024


def numbered_wedges(forward: DataFrame, by: Sequence[str] = GRAPH) -> DataFrame:
    """Adds to ``by…, u, n`` (neighbours above ``u``) the number ``start`` of its
    first wedge and the graph's ``total``.  Each wedge has two numbers, one for
    either order of its ends.  No task numbers all vertices of a graph."""
    own = F.col("n") * (F.col("n") - 1)
    grouped = forward.where(F.col("n") > 1).select(*by, "u", "n", own.alias("own"), F.pmod(F.xxhash64("u"), F.lit(STRETCHES)).alias("part"))
    before = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = grouped.groupBy(*by, "part").agg(F.sum("own").alias("own_part")).select(
        *by, "part", F.coalesce(F.sum("own_part").over(before), F.lit(0)).alias("first"), F.sum("own_part").over(Window.partitionBy(*by)).alias("total")
    )
    inside = Window.partitionBy(*by, "part").orderBy("u").rowsBetween(Window.unboundedPreceding, -1)
    placed = grouped.withColumn("inside", F.coalesce(F.sum("own").over(inside), F.lit(0)))
    return placed.join(parts, [*by, "part"]).select(*by, "u", "n", "own", (F.col("first") + F.col("inside")).alias("start"), "total")


def drawn_wedges(numbered: DataFrame, totals: DataFrame, draws: int, seed: int, by: Sequence[str] = GRAPH) -> DataFrame:
    """``by…, u, n, at``: for each of ``draws`` random numbers per graph the vertex
    whose wedges hold it, and its place among them.

    The draws come from one short row per graph, so Spark takes them for a small
    table; the hint keeps it from sending all of them to every machine."""
    width = F.ceil(F.col("total") / STRETCHES)
    number = F.pmod(F.xxhash64(F.lit(seed), *by, "draw"), "total")
    drawn = totals.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))).select(*by, number.alias("number"), F.floor(number / width).alias("stretch"))
    first, last = F.floor(F.col("start") / width), F.floor((F.col("start") + F.col("own") - 1) / width)
    held = numbered.withColumn("stretch", F.explode(F.sequence(first, last)))
    hit = (F.col("number") >= F.col("start")) & (F.col("number") < F.col("start") + F.col("own"))
    return drawn.hint("merge").join(held, [*by, "stretch"]).where(hit).select(*by, "u", "n", (F.col("number") - F.col("start")).alias("at"))


def sampled_triangles(edges: DataFrame, canon: DataFrame, draws: int, seed: int, out: str, by: Sequence[str] = GRAPH, z: float = 1.96) -> DataFrame:
    """``by…, wedges, sampled, closed, estimate, low, high`` for every graph of
    ``edges``: ``draws`` wedges drawn with replacement, and Wilson's interval for
    ``z`` standard deviations.  The same seed and graph give the same sample in any
    order of rows.  A graph without wedges has zeros."""
    by = list(by)
    canon = write_table(canon, f"{out}/edges")
    ends = forward_lists(orient_edges(canon, by), by).select(*by, "u", F.col("out_r")["id"].alias("ends"))
    forward = write_table(ends, f"{out}/forward")
    numbered = write_table(numbered_wedges(forward.select(*by, "u", F.size("ends").cast("bigint").alias("n")), by), f"{out}/wedges")

    totals = numbered.select(*by, "total").distinct()
    chosen = drawn_wedges(numbered, totals, draws, seed, by)

    one = F.expr("at div (n - 1)")
    other = F.expr("at % (n - 1)")
    pair = chosen.select(*by, "u", one.alias("i"), F.when(other >= one, other + 1).otherwise(other).alias("j")).join(forward, [*by, "u"])
    v, w = (F.get("ends", F.col(c).cast("int")) for c in ("i", "j"))
    closed = pair.select(*by, F.least(v, w).alias("src"), F.greatest(v, w).alias("dst")).join(canon, [*by, "src", "dst"], "left_semi")
    counts = closed.groupBy(*by).agg(F.count(F.lit(1)).alias("closed"))

    wedges, share = F.col("total") / 2, F.coalesce("closed", F.lit(0)) / draws
    middle, spread = share + z * z / (2 * draws), z * F.sqrt(share * (1 - share) / draws + z * z / (4 * draws * draws))
    scale = wedges / (1 + z * z / draws)
    found = totals.join(counts, by, "left").select(
        *by, wedges.cast("bigint").alias("wedges"), F.lit(draws).cast("bigint").alias("sampled"), F.coalesce("closed", F.lit(0)).alias("closed"),
        (wedges * share).alias("estimate"), (scale * (middle - spread)).alias("low"), (scale * (middle + spread)).alias("high"),
    )
    return graph_ids(edges, by).join(found, by, "left").na.fill(0, ["wedges", "sampled", "closed", "estimate", "low", "high"])
