"""Exact triangle counting, listing and per-vertex / per-edge attribution.

Plan (one Spark job, no driver-side data):

1. Rank the vertices of a group: hubs by their degree, above all others, which
   rank by id.  Orient each edge from its lower-ranked end ``u`` to its
   higher-ranked end ``v``.  This changes no count, but a vertex's forward list
   ``N+(u)`` then stays short even when it is a hub, so no row grows with the hub.
2. Deal out the edges by ``u``, remove repeats there, and build ``N+(u)`` sorted by
   rank.  Edges are shuffled only this once, so callers need not remove repeats.
3. For every oriented edge ``u -> v`` the triangles it closes as the lowest
   edge are ``N+(u) ∩ N+(v)``.  Only the part of ``N+(u)`` ranked above ``v``
   can be in ``N+(v)``.  The vertices of a graph are dealt out over blocks, one for
   a small graph, and ``N+(u)`` travels once to each block of its members, not once
   for each member.  There it is taken apart: the edge rows and ``N+(v)`` meet
   in order, the list first.

Skew: a hub may hold a large share of all edges.  The hubs' degrees are looked up
from a broadcast table (at most ``max_hot`` rows), so the edges are not shuffled for
it; and the edge rows pointing at a high-degree vertex are split over up to
``ceil(degree / split_rows)`` blocks, with that vertex's (short) forward list copied
to each of them.

Each triangle ``{u, v, w}`` is found exactly once, at its lowest-ranked edge.
Everything is keyed by ``keys`` (graph columns plus any sub-graph label such
as a colour, a run or a part), so many graphs and sub-graphs are counted in
one pass and never mixed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.parsing import evaluate_once
from trisketch.operators.graph import GRAPH, vertex_degrees


@dataclass(frozen=True)
class SkewLimits:
    """When a vertex counts as hot, and how its work is split.

    ``hot_degree``: vertices with more edges have their degree broadcast, if
    that is also more than a ``max_hot``-th of the edge ends at such vertices;
    so there are fewer than ``max_hot`` of them.  ``hub_degree``: vertices with
    more edges rank by their degree where all others rank by id.  ``split_rows``: the
    edges pointing at one vertex are split into groups of about this many
    rows, at most ``max_splits`` groups per vertex.  ``block_edges``: the vertices of a
    graph are dealt out over blocks of about this many edges, or of a
    ``block_share``-th of all edges if that is less."""

    hot_degree: int = 1 << 15
    hub_degree: int = 1 << 6
    max_hot: int = 1 << 18
    split_rows: int = 1 << 15
    max_splits: int = 1 << 14
    block_edges: int = 1 << 20
    block_share: int = 64


DEFAULT_LIMITS = SkewLimits()

#: So many blocks that hardly any two vertices share one.
VERTEX_BLOCKS = 1 << 30

#: One edge in this many, chosen by a hash of its ends, tells which vertices are hubs.
DEGREE_SHARE = 16


def _hot_vertices(deg: DataFrame, least: int, limits: SkewLimits) -> DataFrame:
    """Vertices with a degree above ``least`` and above a ``max_hot``-th of the
    degrees of all such vertices together: fewer than ``max_hot`` rows."""
    high = deg.where(F.col("degree") > least)
    ends = F.broadcast(high.agg(F.sum("degree").alias("_ends")))
    return high.join(ends, F.col("degree") * limits.max_hot > F.col("_ends")).drop("_ends")


def _with_degree(edges: DataFrame, deg: DataFrame, hot: DataFrame, keys: list, end: str, other: str, name: str) -> DataFrame:
    """Add the degree of vertex ``end`` as ``name``.

    Hot vertices get it from the broadcast table, map-side.  All other rows
    are joined to the degree table by ``(keys, end)``; the hot rows take part
    in that join with a number that spreads them by their other end and matches
    nothing, so no task receives all edges of a hub."""
    hot_d = F.broadcast(hot.select(*keys, F.col("vertex").alias(end), F.col("degree").alias("_hot")))
    tagged = edges.join(hot_d, [*keys, end], "left")
    spread = F.when(F.col("_hot").isNotNull(), F.xxhash64(F.col(other))).otherwise(F.lit(0).cast("bigint"))
    table = deg.select(*keys, F.col("vertex").alias(end), F.lit(0).cast("bigint").alias("_spread"), F.col("degree").alias("_cold"))
    joined = tagged.withColumn("_spread", spread).join(table, [*keys, end, "_spread"], "left")
    return joined.select(*edges.columns, F.coalesce(F.col("_hot"), F.col("_cold")).alias(name))


def orient_edges(canon: DataFrame, keys: Sequence[str] = GRAPH, limits: SkewLimits = DEFAULT_LIMITS) -> DataFrame:
    """Orient canonical edges by rank ``(degree, id)``.

    Returns ``keys…, u, v, d_u, rank_v`` where ``u`` ranks below ``v``,
    ``d_u`` is ``u``'s degree and ``rank_v`` is ``v``'s rank as a sortable
    struct ``(d, id)``.
    """
    keys = list(keys)
    # every key is stated non-NULL up front, so the degree side and the join
    # side carry the same filters and share one computation of ``canon``
    present = F.col("src").isNotNull() & F.col("dst").isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    canon = canon.where(present)
    deg = vertex_degrees(canon, keys).where(F.col("vertex").isNotNull())
    hot = _hot_vertices(deg, limits.hot_degree, limits)
    return _oriented(_with_degree(_with_degree(canon, deg, hot, keys, "src", "dst", "d_src"), deg, hot, keys, "dst", "src", "d_dst"), keys)


def _hubs(deg: DataFrame, limits: SkewLimits) -> DataFrame:
    """Vertices with more than ``hub_degree`` edges, or, if these are more than
    ``max_hot``, those with at least a power of two that leaves no more."""
    # the join on the vertex infers this filter; stated here, all uses of the
    # degrees share one computation
    high = deg.where(F.col("vertex").isNotNull() & (F.col("degree") > limits.hub_degree))
    band = F.expr("shiftleft(CAST(1 AS BIGINT), length(bin(degree)) - 1)")
    bands = high.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n"))  # 63 rows at most
    too_many = bands.withColumn("n", F.sum("n").over(Window.orderBy(F.desc("band")))).where(F.col("n") > limits.max_hot)
    least = too_many.agg(F.coalesce(F.max("band") * 2, F.lit(0)).alias("_least"))
    return high.join(F.broadcast(least), F.col("degree") >= F.col("_least")).drop("_least")


def orient_edges_by_hubs(pairs: DataFrame, keys: Sequence[str] = GRAPH, limits: SkewLimits = DEFAULT_LIMITS) -> DataFrame:
    """As :func:`orient_edges`, but only the degrees of the best connected
    vertices, at most ``max_hot``, are looked up, without a shuffle of the edges;
    all others count as degree 0 and rank by id.  ``pairs`` may repeat.

    A hub's degree is only as exact as its place in the ranking needs: ``DEGREE_SHARE``
    times the edges it has in a fixed share of all edges.  Triangle counts are exact
    with any ranking.  Forward lists hold at most a few times ``hub_degree``
    vertices or, as with the full ranking, about ``sqrt(2m)``, unless a graph has more
    than ``max_hot`` hubs."""
    keys = list(keys)
    share = pairs.where(F.pmod(F.xxhash64("src", "dst"), F.lit(DEGREE_SHARE)) == 0).select(*keys, "src", "dst").distinct()
    hubs = _hubs(vertex_degrees(share, keys).withColumn("degree", F.col("degree") * DEGREE_SHARE), limits)
    for end, name in (("src", "d_src"), ("dst", "d_dst")):
        known = F.broadcast(hubs.select(*keys, F.col("vertex").alias(end), F.col("degree").alias(name)))
        pairs = pairs.join(known, [*keys, end], "left")
    return _oriented(pairs.fillna(0, ["d_src", "d_dst"]), keys)


def _oriented(ranked: DataFrame, keys: list) -> DataFrame:
    """``keys…, u, v, d_u, rank_v`` of edges with the degrees of both ends."""
    src_low = (F.col("d_src") < F.col("d_dst")) | ((F.col("d_src") == F.col("d_dst")) & (F.col("src") < F.col("dst")))
    oriented = ranked.select(
        *keys,
        F.when(src_low, F.col("src")).otherwise(F.col("dst")).alias("u"),
        F.when(src_low, F.col("dst")).otherwise(F.col("src")).alias("v"),
        F.when(src_low, F.col("d_src")).otherwise(F.col("d_dst")).alias("d_u"),
        F.when(src_low, F.struct(F.col("d_dst").alias("d"), F.col("dst").alias("id")))
        .otherwise(F.struct(F.col("d_src").alias("d"), F.col("src").alias("id")))
        .alias("rank_v"),
    )
    # stated explicitly so that the joins on u and v infer no extra filter
    # and both uses of the forward lists share one computation
    return oriented.where(F.col("u").isNotNull() & F.col("v").isNotNull())


def forward_lists(oriented: DataFrame, keys: Sequence[str] = GRAPH) -> DataFrame:
    """``keys…, u, d_u, out_r``: ``u``'s degree and its distinct higher-ranked
    neighbours as ``(d, id)`` structs in rank order."""
    # repeats go where the lists are built, so that edges are shuffled once
    edges = oriented.select(*keys, "u", "d_u", F.col("rank_v")["d"].alias("d"), F.col("rank_v")["id"].alias("id"))
    edges = edges.repartition(*keys, "u").distinct()
    return edges.groupBy(*keys, "u", "d_u").agg(F.sort_array(F.collect_list(F.struct("d", "id"))).alias("out_r"))


def _splits(degree: Column, limits: SkewLimits) -> Column:
    return F.greatest(F.lit(1), F.least(F.lit(limits.max_splits), F.ceil(degree / F.lit(limits.split_rows)))).cast("int")


def closing_sets(pairs: DataFrame, keys: Sequence[str] = GRAPH, limits: SkewLimits = DEFAULT_LIMITS, blocks: DataFrame | None = None) -> DataFrame:
    """One row per canonical edge, oriented: ``keys…, u, v, common``.

    ``pairs`` holds the edges as ``keys…, src, dst`` with ``src < dst``; repeats
    add nothing.  ``common`` lists the third vertices ``w`` of the triangles for which
    ``u -> v`` is the lowest edge, so ``Σ size(common)`` is the triangle count
    and every triangle ``{u, v, w}`` appears in exactly one row.  Rows aimed
    at a high-degree ``v`` are salted by ``u`` and meet one of several
    copies of ``N+(v)``.  ``blocks`` are the :func:`vertex_blocks` of the graphs, if known.
    """
    blocks = vertex_blocks(pairs, keys, limits=limits) if blocks is None else blocks
    return closing_sets_oriented(orient_edges_by_hubs(pairs, keys, limits), keys, limits, blocks)


def closing_sets_oriented(oriented: DataFrame, keys: Sequence[str] = GRAPH, limits: SkewLimits = DEFAULT_LIMITS, blocks: DataFrame | None = None) -> DataFrame:
    """:func:`closing_sets` of edges already oriented by :func:`orient_edges`
    (``keys…, u, v, d_u, rank_v``).  Any fixed ranking counts correctly, so
    sub-graphs may keep the orientation of the whole graph: their forward
    lists are subsets of the whole graph's, and as short."""
    return meeting_lists(oriented, keys, limits, blocks).where("is_edge").select(*keys, "u", "v", "common")


def vertex_blocks(edges: DataFrame, keys: Sequence[str] = GRAPH, parts: int = 1, limits: SkewLimits = DEFAULT_LIMITS) -> DataFrame:
    """``keys…, blocks``: over how many blocks the vertices of a graph are dealt out, if
    over more than one.  With ``parts``, this is for sub-graphs that each have about one in
    so many of its edges.  At most ``block_share`` rows, and one for each ``block_edges`` edges."""
    sizes = edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    block = F.greatest(F.lit(1), F.least(F.lit(limits.block_edges), F.sum("_n") / limits.block_share))
    several = sizes.join(F.broadcast(sizes.agg((block * parts).alias("_block"))), F.col("_n") > F.col("_block"))
    return several.select(*keys, F.ceil(F.col("_n") / F.col("_block")).alias("blocks"))


def dealt_lists(oriented: DataFrame, keys: Sequence[str] = GRAPH, limits: SkewLimits = DEFAULT_LIMITS, blocks: DataFrame | None = None) -> DataFrame:
    """Forward lists as they travel: ``keys…, block, u, d_u, skipped, out, places``.

    A list goes once to each block that holds ``u`` or one of its members, without the
    ``skipped`` members before the first one there.  ``places`` are those of the members
    there, with -1 for ``u`` itself and -2 for a further copy; NULL stands for ``u`` and
    all members.  ``blocks`` are the :func:`vertex_blocks` of the graphs, by any of
    ``keys``; without them each vertex is a block of its own."""
    keys = list(keys)
    lists = forward_lists(oriented, keys)
    if blocks is None:
        lists = lists.withColumn("blocks", F.lit(VERTEX_BLOCKS))
    else:
        lists = lists.join(F.broadcast(blocks), [k for k in keys if k in blocks.columns], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))

    # a block and a place (from -2 on) in one number, as numbers are sorted fastest
    def meeting(vertex: Column, split: Column, place: Column) -> Column:
        return F.shiftleft(F.pmod(F.xxhash64(vertex, split), F.col("blocks")), 32) + place + 2

    def block_of(number: Column) -> Column:
        return F.shiftright(number, 32).cast("int")

    def place_of(number: Column) -> Column:
        return number.bitwiseAND(0xFFFFFFFF).cast("int") - 2

    def split_of(degree: Column) -> Column:
        return F.when(degree > limits.split_rows, F.pmod(F.xxhash64("u"), _splits(degree, limits)).cast("int")).otherwise(0)

    u, whole, splits = F.col("u"), F.lit(0), _splits(F.col("d_u"), limits)
    copies = F.array_distinct(F.transform(F.sequence(F.lit(1), splits - 1), lambda i: meeting(u, i, F.lit(-2))))
    own = F.array(meeting(u, whole, F.lit(-1)))
    own = F.when(splits > 1, F.concat(own, F.array_except(copies, F.array(meeting(u, whole, F.lit(-2)))))).otherwise(own)
    members = F.transform("out_r", lambda r, i: meeting(r["id"], split_of(r["d"]), i))
    met = evaluate_once(lists, all=F.col("out_r")["id"], met=F.sort_array(F.concat(own, members))).select(*keys, "u", "d_u", "all", "met")
    starts = F.filter(F.sequence(F.lit(0), F.size("met") - 1), lambda i: (i == 0) | (block_of(F.get("met", i)) != block_of(F.get("met", i - 1))))
    met = met.withColumn("starts", starts).select("*", F.posexplode("starts").alias("nth", "start"))
    length = F.coalesce(F.get("starts", F.col("nth") + 1), F.size("met")) - F.col("start")
    first = F.get("met", F.col("start"))
    skipped = F.greatest(place_of(first), F.lit(0))
    places = F.when(length <= F.size("all"), F.transform(F.slice("met", F.col("start") + 1, length), place_of))
    return met.select(*keys, block_of(first).alias("block"), "u", "d_u", skipped.alias("skipped"), F.slice("all", skipped + 1, F.size("all")).alias("out"), places.alias("places"))


def meeting_lists(oriented: DataFrame, keys: Sequence[str] = GRAPH, limits: SkewLimits = DEFAULT_LIMITS, blocks: DataFrame | None = None) -> DataFrame:
    """The rows behind :func:`closing_sets_oriented`: ``keys…, u, v, is_edge, d_u, n, common``.

    Of an edge, ``n`` is the number of ``u``'s neighbours ranked above ``v``: the wedges
    at ``u`` for which ``u -> v`` is the lower edge.  Each vertex ``v`` with a forward list
    has a row of its own too, which is no edge, with the length of that list as ``n``.
    ``blocks`` are as for :func:`dealt_lists`."""
    keys = list(keys)
    sent = dealt_lists(oriented, keys, limits, blocks).repartition(*keys, "block")
    place = F.explode(F.coalesce("places", F.sequence(F.lit(-1), F.size("out") - 1)))
    rows = sent.select(*keys, "block", "u", "d_u", "skipped", "out", place.alias("place"))
    is_edge, at = F.col("place") >= 0, F.col("place") - F.col("skipped")
    rows = rows.select(
        *keys,
        "block",
        F.when(is_edge, F.col("u")).alias("u"),
        F.when(is_edge, F.get("out", at)).otherwise(F.col("u")).alias("v"),
        "place",
        is_edge.alias("is_edge"),
        "d_u",
        F.when(is_edge, F.slice("out", at + 2, F.size("out"))).otherwise(F.col("out")).alias("list"),
    )
    so_far = Window.partitionBy(*keys, "block", "v").orderBy("is_edge").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("out_v", F.first(F.when(~F.col("is_edge"), F.col("list")), ignorenulls=True).over(so_far)).where(F.col("place") > -2)
    empty = F.array().cast("array<bigint>")
    common = F.when(F.col("is_edge") & F.col("out_v").isNotNull(), F.array_intersect("list", "out_v")).otherwise(empty)
    return rows.select(*keys, "u", "v", "is_edge", "d_u", F.size("list").cast("bigint").alias("n"), common.alias("common"))


def count_triangles(canon: DataFrame, keys: Sequence[str] = GRAPH, limits: SkewLimits = DEFAULT_LIMITS, blocks: DataFrame | None = None) -> DataFrame:
    """Exact triangles per group: ``keys…, triangles``, one row per group that
    has a canonical edge (0 allowed)."""
    return closing_sets(canon, keys, limits, blocks).groupBy(*keys).agg(F.sum(F.size("common")).cast("bigint").alias("triangles"))


def list_triangles(canon: DataFrame, keys: Sequence[str] = GRAPH, limits: SkewLimits = DEFAULT_LIMITS) -> DataFrame:
    """Every triangle once: ``keys…, v1, v2, v3`` with ``v1 < v2 < v3``."""
    thirds = closing_sets(canon, keys, limits).select(*keys, "u", "v", F.explode("common").alias("w"))
    rows = thirds.select(*keys, F.array_sort(F.array("u", "v", "w")).alias("t"))
    return rows.select(*keys, F.col("t")[0].alias("v1"), F.col("t")[1].alias("v2"), F.col("t")[2].alias("v3"))


def vertex_triangle_counts(pairs: DataFrame, keys: Sequence[str] = GRAPH, limits: SkewLimits = DEFAULT_LIMITS) -> DataFrame:
    """Triangles through every vertex, 0 allowed, and its edges:
    ``keys…, vertex, triangles, degree``.

    Each closing row credits ``v`` with ``|common|`` and an edge; edges to higher-ranked
    neighbours come with the vertex's own row.  Rows of a vertex ``v`` are in one
    place, so their partial sums are few.  Only triangles credit ``u`` and each ``w``.
    """
    keys = list(keys)
    rows = meeting_lists(orient_edges_by_hubs(pairs, keys, limits), keys, limits, vertex_blocks(pairs, keys, limits=limits))
    closed, none = F.size("common").cast("bigint"), F.lit(0).cast("bigint")

    def credit(vertex: Column, triangles: Column, edges: Column) -> Column:
        return F.struct(vertex.alias("vertex"), triangles.alias("n"), edges.alias("edges"))

    own = F.array(credit(F.col("v"), closed, F.when(F.col("is_edge"), 1).otherwise(F.col("n"))))
    others = F.concat(F.array(credit(F.col("u"), closed, none)), F.transform("common", lambda w: credit(w, F.lit(1).cast("bigint"), none)))
    credits = rows.select(*keys, F.inline(F.when(closed > 0, F.concat(own, others)).otherwise(own)))
    return credits.groupBy(*keys, "vertex").agg(F.sum("n").alias("triangles"), F.sum("edges").alias("degree"))


def edge_triangle_support(canon: DataFrame, keys: Sequence[str] = GRAPH, limits: SkewLimits = DEFAULT_LIMITS) -> DataFrame:
    """Triangles containing each canonical edge: ``keys…, src, dst, support``.

    A closing row gives ``|common|`` to its own edge and 1 to each edge
    ``{u, w}`` and ``{v, w}``; edges without triangles keep their own row with 0.
    """
    keys = list(keys)

    def credit(a: Column, b: Column, n: Column) -> Column:
        return F.struct(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"), n.cast("bigint").alias("n"))

    u, v = F.col("u"), F.col("v")
    own = F.array(credit(u, v, F.size("common")))
    sides = F.flatten(F.transform("common", lambda w: F.array(credit(u, w, F.lit(1)), credit(v, w, F.lit(1)))))
    credits = closing_sets(canon, keys, limits).select(*keys, F.inline(F.concat(own, sides)))
    return credits.groupBy(*keys, "src", "dst").agg(F.sum("n").alias("support"))
