"""Graph preparation: from raw edge records to the simple undirected graph.

Edge tables may hold many graphs at once; every operator takes ``by``, the
columns that name a graph (``("graph_id",)`` for edge tables, ``("file_name",)``
for edge-list files), and never mixes graphs.  Raw records may repeat, come in
both directions, loop on one vertex or miss an end; triangle counting sees
only the canonical edges: distinct unordered pairs written ``src < dst``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAPH = ("graph_id",)


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def edge_count(edges: DataFrame, by: Sequence[str] = GRAPH) -> DataFrame:
    """Records per graph: ``n_records`` (all rows) and ``n_edges`` (rows with
    both ends present; repeats, both directions and self-loops count)."""
    return edges.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("src").isNotNull() & F.col("dst").isNotNull()).alias("n_edges"),
    )


def graph_ids(edges: DataFrame, by: Sequence[str] = GRAPH) -> DataFrame:
    """One row per graph that has any record, with or without edges."""
    return edges.select(*by).distinct()


def edge_pairs(edges: DataFrame, by: Sequence[str] = GRAPH) -> DataFrame:
    """``by…, src, dst`` with ``src < dst`` for every record that joins two vertices,
    repeats included.

    Records with a NULL end, a NULL graph key or a self-loop are dropped
    before any shuffle (which also tells the optimizer that no key is NULL,
    so the sub-plans built on these pairs stay identical and are computed
    once)."""
    keep = F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    for k in by:
        keep = keep & F.col(k).isNotNull()
    pairs = edges.where(keep).select(*by, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    # restated on the ordered ends so that every join on them infers nothing new
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def canonical_edges(edges: DataFrame, by: Sequence[str] = GRAPH) -> DataFrame:
    """The simple undirected graph: distinct ``(src, dst)`` with ``src < dst``.

    Pairs are dealt out before repeats are removed.  Edge files compress well, so
    one input split can hold tens of millions of records, and removing repeats
    there would keep all of its pairs in one task's memory.
    """
    return edge_pairs(edges, by).repartition(*by, "src", "dst").distinct()


def edge_ends(canon: DataFrame, by: Sequence[str] = GRAPH) -> DataFrame:
    """Both directions of each canonical edge: ``by…, vertex, other``."""
    return canon.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.col("src").alias("vertex"), F.col("dst").alias("other")),
                F.struct(F.col("dst").alias("vertex"), F.col("src").alias("other")),
            )
        ).alias("e"),
    ).select(*by, "e.vertex", "e.other")


def vertex_degrees(canon: DataFrame, by: Sequence[str] = GRAPH) -> DataFrame:
    """Degree of every vertex that ends a canonical edge: ``by…, vertex, degree``.

    A hub only produces one partial count per input partition before the
    shuffle, so a vertex with a third of the edges does not load one task.
    """
    return (
        canon.select(*by, F.explode(F.array("src", "dst")).alias("vertex"))
        .groupBy(*by, "vertex")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def adjacency_lists(canon: DataFrame, by: Sequence[str] = GRAPH) -> DataFrame:
    """Each vertex's distinct neighbours, ascending: ``by…, vertex, neighbors``.

    The output is the adjacency list itself, so a vertex's row is as long as
    its degree; canonical edges are already distinct, so no set is needed.
    """
    return (
        edge_ends(canon, by)
        .groupBy(*by, "vertex")
        .agg(F.array_sort(F.collect_list("other")).alias("neighbors"))
    )


def degree_distribution(degrees: DataFrame, by: Sequence[str] = GRAPH) -> DataFrame:
    """Vertices per degree: ``by…, degree, n_vertices``."""
    return degrees.groupBy(*by, "degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def hub_vertices(degrees: DataFrame, k: int = 10, by: Sequence[str] = GRAPH) -> DataFrame:
    """The ``k`` highest-degree vertices of every graph (ties: smaller id).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each input partition sends at most ``k`` rows per graph and a
    graph with a third of all vertices never lands whole on one task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*by).orderBy(F.col("degree").desc(), F.col("vertex").asc())
    return (
        degrees.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*by, "rank", "vertex", "degree")
    )


def graph_profile(edges: DataFrame, by: Sequence[str] = GRAPH) -> DataFrame:
    """Per graph: ``n_records, n_null_end, n_self_loops, n_canonical,
    n_vertices, max_degree`` (0 when the graph has no canonical edge)."""
    raw = edges.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("src").isNull() | F.col("dst").isNull()).alias("n_null_end"),
        F.count_if(F.col("src").isNotNull() & (F.col("src") == F.col("dst"))).alias("n_self_loops"),
    )
    canon = canonical_edges(edges, by)
    n_canon = canon.groupBy(*by).agg(F.count(F.lit(1)).alias("n_canonical"))
    deg = vertex_degrees(canon, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_vertices"), F.max("degree").alias("max_degree")
    )
    return (
        raw.join(n_canon, list(by), "left")
        .join(deg, list(by), "left")
        .select(
            *by,
            "n_records",
            "n_null_end",
            "n_self_loops",
            F.coalesce("n_canonical", F.lit(0)).alias("n_canonical"),
            F.coalesce("n_vertices", F.lit(0)).alias("n_vertices"),
            F.coalesce("max_degree", F.lit(0)).alias("max_degree"),
        )
    )
