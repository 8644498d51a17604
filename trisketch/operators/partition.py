"""Triangle estimate by random edge partitioning.

Each canonical edge goes to one of ``C`` parts by a seeded hash of its ends,
independent of input order and physical layout; the triangles whose three
edges share a part, times ``C²``, estimate the total.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PARTITION_SEED, edge_part
from trisketch.operators.graph import GRAPH
from trisketch.operators.triangles import count_triangles, vertex_blocks


def partitioned_edges(canon: DataFrame, parts: int = 4, seed: int = DEFAULT_PARTITION_SEED, by: Sequence[str] = GRAPH) -> DataFrame:
    """``by…, part, src, dst``: every canonical edge labelled with its part."""
    return canon.select(*by, edge_part(F.col("src"), F.col("dst"), parts, seed).alias("part"), "src", "dst")


def triangles_per_partition(canon: DataFrame, parts: int = 4, seed: int = DEFAULT_PARTITION_SEED, by: Sequence[str] = GRAPH) -> DataFrame:
    """Triangles lying wholly inside each part: ``by…, part, triangles`` for
    every part holding an edge (0 allowed)."""
    return count_triangles(partitioned_edges(canon, parts, seed, by), [*by, "part"], blocks=vertex_blocks(canon, by, parts))


def approx_triangles_by_partition(canon: DataFrame, graphs: DataFrame, parts: int = 4, seed: int = DEFAULT_PARTITION_SEED, by: Sequence[str] = GRAPH) -> DataFrame:
    """``by…, estimate``: ``parts² × Σ`` per-part triangles, 0 for graphs
    without any (every graph of ``graphs`` gets a row)."""
    sums = triangles_per_partition(canon, parts, seed, by).groupBy(*by).agg(F.sum("triangles").alias("t"))
    return graphs.join(sums, list(by), "left").select(
        *by, (F.coalesce(F.col("t"), F.lit(0)) * F.lit(parts * parts)).cast("bigint").alias("estimate")
    )
