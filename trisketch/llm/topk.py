"""Exact top-k search by inner product, reading sorted lists only.

Vectors are cut into blocks, and within a block each dimension has a list of its
components in order.  For a query, the lists are read from the end that raises
its score, all to the same depth.  Components read so far, with the best and the
worst value that the unread part of each list can hold, bound every vector's
score from above and below.  Reading stops when no vector outside the best k can
still qualify; the scores of those that can are then completed.  The bounds of
many queries are taken at once, as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.llm.common import stored

#: Rows of a block of vectors and of a block of queries.  Each pair of blocks
#: is one unit of work, so these bound a task's memory.
BLOCK_ROWS = 8_192
QUERY_ROWS = 1_024
#: Blocks of vectors at least, to spread a small table over a cluster.
MIN_BLOCKS = 12
#: Share of each list read before the bounds are compared again.
DEPTHS = (0.25, 0.5, 0.75)


def best_in_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector id, score) of each query's k best vectors, without the
    rows that have the query's own id; ties go to the smaller id.  Components
    are whole numbers small enough for sums that float64 holds exactly."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    rows, found = len(ids), []
    lists = np.sort(vectors, axis=0)
    open_queries = np.arange(len(queries))
    rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
    for depth in (*DEPTHS, 1.0):
        read = min(ceil(depth * rows), rows)
        top, bottom = lists[rows - read], lists[read - 1]
        up, down = rising[open_queries], falling[open_queries]
        if read == rows:
            low = high = vectors @ queries[open_queries].T
        else:
            seen_up, seen_down = vectors >= top, vectors <= bottom
            known = np.where(seen_up, vectors, 0) @ up.T + np.where(seen_down, vectors, 0) @ down.T
            high = known + ~seen_up @ (up * top).T + ~seen_down @ (down * bottom).T
            low = known + ~seen_up @ (up * lists[0]).T + ~seen_down @ (down * lists[-1]).T
        same = ids[:, None] == own_ids[open_queries]
        low, high = np.where(same, -np.inf, low), np.where(same, -np.inf, high)
        limit = np.partition(low, rows - k, axis=0)[rows - k] if rows > k else np.full(len(open_queries), -np.inf)
        can = (high >= limit) & (high > -np.inf)
        done = np.full(len(open_queries), True) if read == rows else can.sum(axis=0) <= 4 * k
        for column in np.nonzero(done)[0]:
            q, rest = open_queries[column], np.nonzero(can[:, column])[0]
            scores = vectors[rest] @ queries[q]
            best = np.argsort(-scores, kind="stable")[:k]
            found.append((np.full(len(best), q), ids[rest[best]], scores[best]))
        open_queries = open_queries[~done]
        if not len(open_queries):
            break
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int), np.empty(0))


def top_inner_products(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k vectors with the highest inner
    product with each query, without vectors that have the query's id.

    Both tables have ``vec_id`` and ``v``, an array of whole numbers below 2^20
    in size.  Shorter vectors count as padded with zeros.  Rows with a NULL id or
    vector take no part; equal ids are ranked as separate rows.
    """
    blocks = max(MIN_BLOCKS, ceil(vectors.count() / BLOCK_ROWS))
    query_blocks = max(1, ceil(queries.count() / QUERY_ROWS))
    usable = "vec_id is not null and v is not null"
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).cast("int")
    left = vectors.where(usable).select(block.alias("b"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"), "vec_id", "v")
    right = queries.where(usable).select(query_block.alias("q"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b"), "vec_id", "v")

    def searched(of_vectors: pd.DataFrame, of_queries: pd.DataFrame) -> pd.DataFrame:
        if not len(of_vectors) or not len(of_queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        width = max(of_vectors["v"].map(len).max(), of_queries["v"].map(len).max(), 1)

        def matrix(rows: pd.Series) -> np.ndarray:
            out = np.zeros((len(rows), width))
            for i, row in enumerate(rows):
                out[i, : len(row)] = row
            return out

        own_ids = of_queries["vec_id"].to_numpy()
        q, ids, scores = best_in_block(matrix(of_vectors["v"]), of_vectors["vec_id"].to_numpy(), matrix(of_queries["v"]), own_ids, k)
        return pd.DataFrame({"query_id": own_ids[q], "vec_id": ids, "score": scores.astype("int64")})

    near = left.groupBy("b", "q").cogroup(right.groupBy("b", "q")).applyInPandas(searched, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, by
    the inner product of components in steps of 1/64."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = stored(spark, rows.where(F.col("x").isNotNull() & finite).select("vec_id", F.transform("x", lambda c: F.floor(c * 64)).alias("v")), "whole_vectors")
    return top_inner_products(spark, whole, whole.where("vec_id % 20 = 0"))
