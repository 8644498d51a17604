"""All triangle results of a report in one counting pass.

Exact counts, colour estimates (any number of colour counts and draws) and
edge-partition estimates all count triangles inside sub-graphs of the same
canonical edges.  Two plans, both a single pass:

* Without the exact count, the whole graph is oriented once, the oriented
  edges of every sparsified sub-graph are labelled, and all are counted
  together, keyed by the labels: one orientation, one forward-list build and
  one intersection join for the whole report.
* With the exact count, every triangle is found anyway, and whether it is
  monochromatic under a colouring, or lies inside one edge part, depends only
  on its three vertices.  The estimates are then counted on the exact pass's
  triangles, which costs a few hash evaluations per triangle instead of
  further passes over the edges.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PARTITION_SEED, DEFAULT_PRIME, HashDraw, column_hash, edge_part, mod_hash
from trisketch.functions.parsing import evaluate_once
from trisketch.operators.coloring import run_table
from trisketch.operators.graph import GRAPH
from trisketch.operators.triangles import closing_sets, closing_sets_oriented, count_triangles, orient_edges_by_hubs, vertex_blocks


def labelled_edges(
    canon: DataFrame,
    runs: Sequence[tuple[int, int, HashDraw]] = (),
    parts: int | None = None,
    seed: int = DEFAULT_PARTITION_SEED,
    by: Sequence[str] = GRAPH,
    p: int = DEFAULT_PRIME,
) -> DataFrame:
    """``by…, term, label, u, v, d_u, rank_v``: the oriented edges of every
    sub-graph an estimate needs.  The whole graph is oriented once and each
    sub-graph keeps that orientation, so no sub-graph repeats the degree count
    and its lookups.  Run number ``term`` contributes its monochromatic edges
    labelled by colour; ``parts``, the last term, splits the edges into that
    many labelled parts.  Two small numbers name a sub-graph, as they travel
    with every edge."""
    by = list(by)
    oriented = orient_edges_by_hubs(canon, by)
    pieces = []
    if runs:
        for c, _, _ in runs:
            if not 1 <= c <= p:
                raise ValueError(f"the number of colours must lie in [1, {p}]")
        expanded = oriented.select("*", F.posexplode(run_table(runs)).alias("term", "draw"))
        cu, cv = (column_hash(F.col(x), F.col("draw.a1"), F.col("draw.b1"), F.col("draw.colors"), p).cast("int") for x in ("u", "v"))
        pieces.append(expanded.where(cu == cv).select(*by, "term", cu.alias("label"), "u", "v", "d_u", "rank_v"))
    if parts is not None:
        part = edge_part(F.least("u", "v"), F.greatest("u", "v"), parts, seed)
        # a plain literal would drop out of some shuffles' keys and not of others, so
        # that the same edges would be shuffled again and again
        labelled = evaluate_once(oriented, term=F.lit(len(runs)), label=part)
        pieces.append(labelled.select(*by, "term", "label", "u", "v", "d_u", "rank_v"))
    if not pieces:
        raise ValueError("no triangle method chosen")
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    # labels are never NULL (both ends are present); coalesce says so to the
    # optimizer, which then adds no NULL filter that would differ per branch
    return out.select(*by, *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in ("term", "label")], "u", "v", "d_u", "rank_v")


def triangle_estimates(
    canon: DataFrame,
    graphs: DataFrame,
    runs: Sequence[tuple[int, int, HashDraw]] = (),
    parts: int | None = None,
    exact: bool = False,
    seed: int = DEFAULT_PARTITION_SEED,
    by: Sequence[str] = GRAPH,
    p: int = DEFAULT_PRIME,
) -> DataFrame:
    """``by…, method, run, colors, estimate`` for every graph of ``graphs``
    and every requested method and run, 0 where a sub-graph holds no
    triangle.  Estimates are scaled by ``colors²`` (parts² for partitions);
    the exact count is unscaled."""
    by = list(by)
    grid_rows = [("colors", r, c) for c, r, _ in runs]
    if parts is not None:
        grid_rows.append(("partitions", 0, parts))
    if exact:
        grid_rows.append(("exact", 0, 1))
    grid = F.array(*[F.struct(F.lit(m).alias("method"), F.lit(r).cast("int").alias("run"), F.lit(c).cast("int").alias("colors")) for m, r, c in grid_rows])
    if exact:
        sums, on = _counts_on_exact_pass(canon, runs, parts, seed, by, p), ["method", "run", "colors"]
    else:
        fewest = min([c * c for c, _, _ in runs] + ([] if parts is None else [parts]))
        sets = closing_sets_oriented(labelled_edges(canon, runs, parts, seed, by, p), [*by, "term", "label"], blocks=vertex_blocks(canon, by, fewest))
        # joined by the number: a filter on looked-up names would reach one use of
        # the forward lists only, and these would be computed twice
        sums, on = sets.groupBy(*by, "term").agg(F.sum(F.size("common")).alias("t")), ["term"]
    expected = graphs.select(*by, F.posexplode(grid).alias("term", "of")).select(*by, "term", "of.*")
    scale = F.when(F.col("method") == "exact", F.lit(1)).otherwise(F.col("colors") * F.col("colors"))
    return expected.join(sums, [*by, *on], "left").select(
        *by, "method", "run", "colors", (F.coalesce(F.col("t"), F.lit(0)) * scale).cast("bigint").alias("estimate")
    )


def _counts_on_exact_pass(canon: DataFrame, runs, parts, seed: int, by: list, p: int) -> DataFrame:
    """``by…, method, run, colors, t`` from one exact pass.  Every triangle
    ``(u, v, w)`` of the exact pass is one row; it counts once for the exact
    total, for each colouring under which its three vertices share a colour,
    and for the partition when its three edges share a part.  The tests are
    plain arithmetic on the three ids, summed per graph in one aggregate.
    The exact total alone needs no row per triangle."""
    if not runs and parts is None:
        return count_triangles(canon, by).select(
            *by, F.lit("exact").alias("method"), F.lit(0).alias("run"), F.lit(1).alias("colors"), F.col("triangles").alias("t")
        )
    tri = closing_sets(canon, by).select(*by, "u", "v", F.explode("common").alias("w"))
    terms = [("exact", 0, 1, F.lit(1))]
    for c, r, d in runs:
        cu, cv, cw = (mod_hash(F.col(x), d.a1, d.b1, c, p) for x in ("u", "v", "w"))
        terms.append(("colors", r, c, F.when((cu == cv) & (cv == cw), 1).otherwise(0)))
    if parts is not None:
        def part(a: str, b: str):
            return edge_part(F.least(a, b), F.greatest(a, b), parts, seed)

        puv = part("u", "v")
        terms.append(("partitions", 0, parts, F.when((part("u", "w") == puv) & (part("v", "w") == puv), 1).otherwise(0)))
    # one sum per term, then one row per term: far fewer rows to aggregate
    # than expanding every edge into a row per term
    sums = tri.groupBy(*by).agg(*[F.sum(n.cast("bigint")).alias(f"_t{i}") for i, (_, _, _, n) in enumerate(terms)])
    per_term = F.array(
        *[
            F.struct(F.lit(m).alias("method"), F.lit(r).alias("run"), F.lit(c).alias("colors"), F.col(f"_t{i}").alias("t"))
            for i, (m, r, c, _) in enumerate(terms)
        ]
    )
    labelled = sums.select(*by, F.inline(per_term))
    return labelled.select(*by, "method", F.col("run").cast("int").alias("run"), F.col("colors").cast("int").alias("colors"), "t")
