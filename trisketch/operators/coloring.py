"""Colour-based triangle estimates and the exact count by colour triples.

Colouring a graph's vertices with ``C`` hashed colours keeps only the
monochromatic edges (about ``1/C`` of them); the triangles left, times ``C²``,
estimate the total.  The estimate of one draw is noisy, so several draws run
side by side in one plan and the upper median is taken.

Every draw of every colour count becomes a label column on the edges, so the
whole family of sub-graphs is counted in a single pass of the exact counter
keyed by ``(graph, colors, run, color)``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PRIME, HashDraw, check_prime, column_hash, vertex_color
from trisketch.functions.medians import upper_median
from trisketch.operators.graph import GRAPH
from trisketch.operators.triangles import closing_sets, count_triangles


def _check_colors(colors: int, p: int) -> None:
    check_prime(p)
    if not 1 <= colors <= p:
        raise ValueError(f"the number of colours must lie in [1, {p}]")


def vertex_colors(canon: DataFrame, draw: HashDraw, colors: int, by: Sequence[str] = GRAPH, p: int = DEFAULT_PRIME) -> DataFrame:
    """Colour of every vertex that ends a canonical edge: ``by…, vertex, color``."""
    _check_colors(colors, p)
    vertices = canon.select(*by, F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    return vertices.select(*by, "vertex", vertex_color(F.col("vertex"), draw, colors, p).alias("color"))


def monochrome_edges(canon: DataFrame, draw: HashDraw, colors: int, by: Sequence[str] = GRAPH, p: int = DEFAULT_PRIME) -> DataFrame:
    """Canonical edges whose ends share a colour: ``by…, color, src, dst``.

    A narrow filter: no shuffle, and it runs before any join."""
    _check_colors(colors, p)
    cs = vertex_color(F.col("src"), draw, colors, p)
    cd = vertex_color(F.col("dst"), draw, colors, p)
    return canon.where(cs == cd).select(*by, cs.alias("color"), "src", "dst")


def run_table(runs: Sequence[tuple[int, int, HashDraw]]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(c).cast("int").alias("colors"),
                F.lit(r).cast("int").alias("run"),
                F.lit(d.a1).cast("bigint").alias("a1"),
                F.lit(d.b1).cast("bigint").alias("b1"),
            )
            for c, r, d in runs
        ]
    )


def monochrome_runs(canon: DataFrame, runs: Sequence[tuple[int, int, HashDraw]], by: Sequence[str] = GRAPH, p: int = DEFAULT_PRIME) -> DataFrame:
    """Monochromatic edges of many colourings at once.

    ``runs`` lists ``(colors, run, draw)``; the result is
    ``by…, colors, run, color, src, dst``.  Each edge is expanded to one row
    per colouring and filtered in the same stage, so only about
    ``Σ 1/colors`` copies of the edges ever reach a shuffle.
    """
    for c, _, _ in runs:
        _check_colors(c, p)
    expanded = canon.select(*by, "src", "dst", F.inline(run_table(runs)))
    cs = column_hash(F.col("src"), F.col("a1"), F.col("b1"), F.col("colors"), p).cast("int")
    cd = column_hash(F.col("dst"), F.col("a1"), F.col("b1"), F.col("colors"), p).cast("int")
    return expanded.where(cs == cd).select(*by, "colors", "run", cs.alias("color"), "src", "dst")


def triangles_per_color(canon: DataFrame, draw: HashDraw, colors: int, by: Sequence[str] = GRAPH, p: int = DEFAULT_PRIME) -> DataFrame:
    """Triangles inside each colour class: ``by…, color, triangles`` for every
    colour holding a monochromatic edge (0 allowed)."""
    return count_triangles(monochrome_edges(canon, draw, colors, by, p), [*by, "color"])


def color_run_estimates(
    canon: DataFrame,
    graphs: DataFrame,
    runs: Sequence[tuple[int, int, HashDraw]],
    by: Sequence[str] = GRAPH,
    p: int = DEFAULT_PRIME,
) -> DataFrame:
    """``colors² × monochromatic triangles`` for every graph and colouring.

    ``graphs`` lists the graphs to report (``by`` columns); a graph or run
    without a monochromatic triangle gets 0, so it still counts in a median.
    Result: ``by…, colors, run, estimate``.
    """
    per_class = count_triangles(monochrome_runs(canon, runs, by, p), [*by, "colors", "run", "color"])
    sums = per_class.groupBy(*by, "colors", "run").agg(F.sum("triangles").alias("t"))
    grid = graphs.select(*by, F.inline(run_table(runs))).drop("a1", "b1")
    return grid.join(sums, [*by, "colors", "run"], "left").select(
        *by,
        "colors",
        "run",
        (F.coalesce(F.col("t"), F.lit(0)) * F.col("colors") * F.col("colors")).cast("bigint").alias("estimate"),
    )


def approx_triangles_by_color(canon: DataFrame, graphs: DataFrame, draw: HashDraw, colors: int = 4, by: Sequence[str] = GRAPH, p: int = DEFAULT_PRIME) -> DataFrame:
    """One colouring's estimate per graph: ``by…, estimate``."""
    return color_run_estimates(canon, graphs, [(colors, 0, draw)], by, p).select(*by, "estimate")


def median_estimates(run_estimates: DataFrame, by: Sequence[str] = GRAPH, extra: Sequence[str] = ()) -> DataFrame:
    """Upper median of the run estimates: ``by…, extra…, runs, estimate``.

    At most one value per run is gathered per group, so the array is bounded
    by the number of runs."""
    return run_estimates.groupBy(*by, *extra).agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        upper_median(F.collect_list("estimate")).alias("estimate"),
    )


def edges_by_color_triple(canon: DataFrame, draw: HashDraw, colors: int = 4, by: Sequence[str] = GRAPH, p: int = DEFAULT_PRIME) -> DataFrame:
    """Replicate every canonical edge to the ``colors`` colour-triple
    sub-graphs that may own its triangles: ``by…, c1, c2, c3, src, dst`` with
    ``(c1, c2, c3) = sort(color(src), color(dst), i)`` for ``i < colors``."""
    _check_colors(colors, p)
    cs = vertex_color(F.col("src"), draw, colors, p)
    cd = vertex_color(F.col("dst"), draw, colors, p)
    copies = canon.select(*by, "src", "dst", F.explode(F.sequence(F.lit(0), F.lit(colors - 1))).alias("i"))
    t = F.array_sort(F.array(cs, cd, F.col("i")))
    return copies.select(*by, "src", "dst", t.alias("t")).select(
        *by, F.col("t")[0].alias("c1"), F.col("t")[1].alias("c2"), F.col("t")[2].alias("c3"), "src", "dst"
    )


def triangles_per_color_triple(canon: DataFrame, draw: HashDraw, colors: int = 4, by: Sequence[str] = GRAPH, p: int = DEFAULT_PRIME) -> DataFrame:
    """Triangles owned by each colour triple: ``by…, c1, c2, c3, triangles``.

    A triangle belongs to the triple of its sorted vertex colours, so each is
    counted once.  Instead of materialising the ``colors`` copies of every
    edge, each oriented edge ``u -> v`` splits its closing vertices ``w`` by
    colour: those with colour ``i`` are triangles of triple
    ``sort(color(u), color(v), i)``, exactly the triple the replicated edge
    would be sent to.  Every triple that some edge belongs to gets a row.
    """
    _check_colors(colors, p)
    keys = list(by)
    # a NULL after the closing vertices keeps a row for edges without any
    thirds = F.explode(F.concat("common", F.array(F.lit(None).cast("bigint"))))
    rows = closing_sets(canon, keys).select(*keys, "u", "v", thirds.alias("w"))
    cu, cv, cw = (vertex_color(F.col(x), draw, colors, p) for x in ("u", "v", "w"))
    counted = rows.groupBy(*keys, cu.alias("cu"), cv.alias("cv"), F.when(F.col("w").isNotNull(), cw).alias("cw")).agg(F.count(F.lit(1)).alias("n"))
    none = F.transform(F.sequence(F.lit(0), F.lit(colors - 1)), lambda i: F.struct(i.alias("i"), F.lit(0).cast("bigint").alias("triangles")))
    some = F.array(F.struct(F.col("cw").alias("i"), F.col("n").alias("triangles")))
    per_i = counted.select(*keys, "cu", "cv", F.inline(F.when(F.col("cw").isNull(), none).otherwise(some)))
    t = F.array_sort(F.array("cu", "cv", "i"))
    return per_i.groupBy(*keys, t[0].alias("c1"), t[1].alias("c2"), t[2].alias("c3")).agg(F.sum("triangles").alias("triangles"))
