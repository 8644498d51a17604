"""Clustering of vectors of whole numbers around centroids (k-means).

The distance of a vector to a centroid is |v|² - 2·v·c + |c|².  The product v·c is
kept with each vector, exactly.  When a centroid moves, the product changes only
by the components that moved: those of the vector times their steps.  So a
round reads the stored products, adds these changes, takes the nearest centroid
and stores them again.  No vector is shuffled; a round sends only sums per
cluster and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.common import stored


def first_vectors(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids, after ``seed`` and a colon, have the smallest
    SHA-256 digests."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([row.v for row in vectors.orderBy(digest, "v").limit(k).select("v").collect()], np.int64)


def assigned(state: DataFrame, centroids: np.ndarray, steps: np.ndarray) -> DataFrame:
    """``state`` (vec_id, v, products) after the centroids moved by ``steps`` to
    ``centroids``: products brought up to date, the nearest centroid as
    ``cluster`` (ties: the smaller number) and the squared ``distance`` to it."""
    sizes = (centroids**2).sum(axis=1)
    moved = [np.flatnonzero(step) for step in steps]

    def updated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            v = batch["v"].flatten().to_numpy().reshape(rows, steps.shape[1])
            products = batch["products"].flatten().to_numpy().reshape(rows, len(steps)).copy()
            by_component = np.ascontiguousarray(v.T)
            for c, at in enumerate(moved):
                products[:, c] += steps[c, at] @ by_component[at]
            beyond = sizes - 2 * products
            cluster = beyond.argmin(axis=1)
            distance = (v * v).sum(axis=1) + beyond[np.arange(rows), cluster]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * len(steps)), pa.array(products.ravel()))
            yield pa.RecordBatch.from_pydict(
                {"vec_id": batch["vec_id"], "v": batch["v"], "products": lists, "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)}
            )

    kind = state.schema["vec_id"].dataType.simpleString()
    return state.select("vec_id", "v", "products").mapInArrow(updated, f"vec_id {kind}, v array<bigint>, products array<bigint>, cluster int, distance bigint")


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the rounded-down mean of its vectors, exactly; one without
    vectors stays.  As many numbers reach the driver as the centroids have."""
    sums = state.select("cluster", F.posexplode("v").alias("at", "x")).groupBy("cluster", "at").agg(F.sum("x").alias("x"), F.count("*").alias("n"))
    moved = centroids.copy()
    for row in sums.collect():
        moved[row.cluster, row["at"]] = row.x // row.n
    return moved


def cluster_vectors(spark: SparkSession, vectors: DataFrame, k: int, rounds: int, seed: int) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, v, products, cluster, distance) after ``rounds`` rounds, and the
    centroids.

    ``vectors`` has ``vec_id`` and ``v``, arrays of one length.  All numbers are
    exact for components below 2^27 in size.  Repeated rows count as often as they
    occur; with fewer than ``k`` rows there are as many centroids as rows, and
    without rows the result is empty.
    """
    centroids = first_vectors(vectors, k, seed)
    state = vectors.select("vec_id", F.col("v").cast("array<bigint>").alias("v"), F.array_repeat(F.lit(0).cast("bigint"), len(centroids)).alias("products"))
    if not len(centroids):
        return state.select("*", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    steps = centroids
    for number in range(rounds + 1):
        state = stored(spark, assigned(state, centroids, steps), "centroid_products")
        if number < rounds:
            moved = moved_centroids(state, centroids)
            centroids, steps = moved, moved - centroids
    return state, centroids


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every whole 64-component embedding, in steps of 1/64, among
    16, with the summed distances and a digest of the cluster's centroid."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    whole = (F.size("x") == 64) & F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = stored(spark, rows.where(whole).select("vec_id", F.transform("x", lambda c: F.floor(c * 64)).alias("v")), "whole_vectors")
    state, centroids = cluster_vectors(spark, steps, k=16, rounds=3, seed=1)
    inertia = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = [(c, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()) for c, centroid in enumerate(centroids.tolist())]
    clusters = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    total = state.agg(F.sum("distance")).scalar()
    return state.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256")
