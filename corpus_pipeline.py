"""Turns raw documents into training data: toxic documents, recurring lines,
near duplicates and benchmark passages go, and the rest is tokenised.

Every stage takes (spark, docs, sf_dir) and returns the documents that it keeps
with their columns, extra ones too; the last returns token ids instead of texts.

NULL and empty texts are neither toxic nor contaminated, have no lines to lose, are
near duplicates of each other, and become a single end id.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm import decontamination, line_templates, pieces, simhash, toxicity
from trisketch.llm.common import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(spark, docs, toxicity.training_labels(spark, sf_dir))


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that recur across documents; every document stays, and its
    ``n_chars``, if there is such a column, is that of the text left."""
    left = line_templates.drop_recurring_lines(docs)
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(spark, docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold passages of benchmark items."""
    return decontamination.drop_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return pieces.with_token_ids(docs, pieces.default_model()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's result stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
