"""Selection of training texts by importance resampling.

Two generative models over hashed words and word pairs are estimated, one on
texts labelled good and one on all texts.  A document's weight is the ratio of
the two models' probabilities of it; a sample without replacement, drawn in
proportion to the weights, is the documents with the highest log weight plus
Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.common import spaced_words, stored

#: Hash buckets of words and word pairs; the models are arrays of this size.
BUCKETS = 1 << 14
#: Labelled good documents, at most about so many, for the target model.
TARGET_ROWS = 50_000
#: Share of the documents to select.
KEEP = 0.5


def hashed_ngrams(text: str | None) -> np.ndarray:
    """Bucket of every word and every pair of neighbouring words."""
    words = np.fromiter(map(crc32, spaced_words(text)), np.uint64)
    pairs = words[:-1] * np.uint64(0x9E3779B1) + words[1:]
    mixed = np.concatenate([words, pairs]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(50)).astype(np.int64)


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """log P(bucket | good texts) - log P(bucket | all texts), each smoothed
    by one count a bucket.  ``good`` has a bounded number of doc_ids."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, is_good in zip(batch["text"], batch["is_good"]):
                found = np.bincount(hashed_ngrams(text), minlength=BUCKETS)
                counts[0] += found
                if is_good:
                    counts[1] += found
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": counts[0], "n_good": counts[1]})

    marked = docs.join(F.broadcast(good.withColumn("is_good", F.lit(True))), "doc_id", "left").select("text", F.coalesce("is_good", F.lit(False)).alias("is_good"))
    sums = marked.mapInPandas(counted, "bucket bigint, n bigint, n_good bigint").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good")).toPandas()
    n = np.ones((2, BUCKETS))
    n[0, sums["bucket"]] += sums["n"]
    n[1, sums["bucket"]] += sums["n_good"]
    return np.log(n[1] / n[1].sum()) - np.log(n[0] / n[0].sum())


def kth_largest(rows: DataFrame, column: str, k: int, fan: int = 4096) -> float:
    """The k-th largest value of a column without NULLs, by histograms of ever
    narrower ranges; at most ``fan`` counts or a few thousand values reach the
    driver at a time."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        inside = rows.where(F.col(column).between(low, high))
        step = (high - low) / fan
        bucket = F.least(F.floor((F.col(column) - low) / step), F.lit(fan - 1)) if step > 0 else F.lit(0)
        above = rows.where(F.col(column) > high).count()
        found = inside.groupBy(bucket.alias("b")).agg(F.count("*").alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi")).collect()
        for part in sorted(found, key=lambda r: -r["b"]):
            if above + part["n"] >= k:
                break
            above += part["n"]
        if part["n"] <= fan:
            values = rows.where(F.col(column).between(part["lo"], part["hi"])).select(column).collect()
            return sorted((r[0] for r in values), reverse=True)[k - above - 1]
        if (part["lo"], part["hi"]) == (low, high):
            return low
        low, high = part["lo"], part["hi"]
    return low


def gumbel(doc_id: Column, text: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends only on the row and the seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def resample(spark: SparkSession, docs: DataFrame, good: DataFrame, keep: float = KEEP, seed: int = 1) -> DataFrame:
    """(doc_id, log_weight, rank_key) of the selected share of ``docs``.

    ``good`` lists the doc_ids of good texts; without any, all weights are 1 and
    the sample is uniform.  NULL and empty texts have weight 1.  Rows that tie on
    the last place, such as repeated rows, are all selected.
    """
    good = good.where("doc_id is not null").distinct()
    share = TARGET_ROWS / max(good.count(), 1)
    some = good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    docs = docs.select("doc_id", "text")
    ratios = log_ratios(docs, some) if good.count() else np.zeros(BUCKETS)

    @F.pandas_udf("double")
    def log_weight(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratios[hashed_ngrams(t)].sum()) for t in texts], dtype=float)

    weighed = docs.select("doc_id", log_weight("text").alias("log_weight"), gumbel(F.col("doc_id"), F.col("text"), seed).alias("noise"))
    ranked = stored(spark, weighed.select("doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("rank_key")), "importance")
    k = ceil(keep * ranked.count())
    return ranked.where(F.col("rank_key") >= kth_largest(ranked, "rank_key", k)) if k else ranked


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The half of all documents drawn towards the texts labelled good."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id")
    return resample(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), good)
