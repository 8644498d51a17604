"""Triangles of an endless stream of edges, from a sample of bounded size.

Each distinct edge has a fixed level from a hash of its ends: half of all edges
have level ``STEPS`` or more, a quarter twice that, and so on.  A graph keeps the
edges from its own least level on, and raises that level when they become too
many.  An edge that comes again has the same level, so repeats change nothing.  A
triangle is kept with the cube of an edge's chance, which scales the estimate; a
graph that never outgrew the sample has its exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.operators.graph import edge_pairs
from trisketch.operators.triangles import count_triangles
from trisketch.streaming.ingest import EPOCH
from trisketch.streaming.runner import run_until_done
from trisketch.streaming.state import SLOT, latest_epoch, write_state

#: Levels for each halving of the sample.
STEPS = 16
#: A row without ends holds its graph's least level.
STATE = f"graph_id BIGINT, src BIGINT, dst BIGINT, level INT, {EPOCH} BIGINT, {SLOT} INT"


def edge_level(seed: int) -> Column:
    """Level of a canonical edge, from 0 on."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "graph_id", "src", "dst"), 11) + 1) / F.lit(2.0**53)
    return F.floor(-F.log2(uniform) * STEPS).cast("int")


def sample_edges_stream(spark: SparkSession, edges: DataFrame, out_dir: str, checkpoint: str, size: int, seed: int) -> None:
    """Keep at most ``size`` edges of each graph of the stream ``edges``
    (``graph_id, src, dst``).  Each micro-batch derives the state from that of the
    batch before, so one that is replayed counts once."""
    spark.createDataFrame([], STATE).write.mode("ignore").partitionBy(SLOT).parquet(out_dir)

    def process(batch: DataFrame, epoch_id: int) -> None:
        before = latest_epoch(spark.read.schema(STATE).parquet(out_dir).where(F.col(EPOCH) < epoch_id))
        is_edge = F.col("src").isNotNull()
        arrived = batch.select("graph_id", F.lit(0).alias("level"))
        least = before.where(~is_edge).select("graph_id", "level").unionByName(arrived).groupBy("graph_id").agg(F.max("level").alias("least"))
        # only graphs that once had more than ``size`` edges have a least level above 0
        known = F.broadcast(before.where(~is_edge & (F.col("level") > 0)).select("graph_id", F.col("level").alias("least")))
        new = edge_pairs(batch).withColumn("level", edge_level(seed)).join(known, "graph_id", "left").where(F.col("level") >= F.coalesce("least", F.lit(0))).drop("least")
        # dealt out once; levels are counted and edges kept from the same shuffle
        held = before.where(is_edge).unionByName(new).repartition("graph_id", "src", "dst").distinct().persist()
        try:
            larger = F.sum("n").over(Window.partitionBy("graph_id").orderBy(F.desc("level")))
            levels = held.groupBy("graph_id", "level").agg(F.count(F.lit(1)).alias("n")).withColumn("up_to", larger)
            full = F.broadcast(levels.where(F.col("up_to") > size).groupBy("graph_id").agg((F.max("level") + 1).alias("raised")))
            kept = held.join(full, "graph_id", "left").where(F.col("level") >= F.coalesce("raised", F.lit(0))).drop("raised")
            none = F.lit(None).cast("bigint")
            raised = least.join(full, "graph_id", "left").select("graph_id", none.alias("src"), none.alias("dst"), F.greatest("least", F.coalesce("raised", F.lit(0))).alias("level"))
            # edges of one graph together take less space
            write_state(kept.unionByName(raised).sortWithinPartitions("graph_id", "src"), out_dir, epoch_id)
        finally:
            held.unpersist()

    run_until_done(edges.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def triangle_estimates(spark: SparkSession, out_dir: str) -> DataFrame:
    """``graph_id, estimate`` from the sample as it stands, also while the stream
    runs."""
    state = latest_epoch(spark.read.schema(STATE).parquet(out_dir))
    found = count_triangles(state.where(F.col("src").isNotNull()).select("graph_id", "src", "dst"))
    scale = F.pow(F.lit(2.0), 3 * F.col("level") / STEPS)
    return state.where(F.col("src").isNull()).join(found, "graph_id", "left").select("graph_id", (F.coalesce("triangles", F.lit(0)) * scale).alias("estimate"))
