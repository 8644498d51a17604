"""Token counts of a corpus for every context limit, from one exact histogram
of encoded lengths."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.llm.common import stored
from trisketch.llm.pieces import default_model, tokenizer

#: Neighbouring lengths that are summed together before sums run over all.
BAND = 512


def length_histogram(docs: DataFrame, model_file: str) -> DataFrame:
    """(length, n_docs): number of documents by encoded length with the end id.
    NULL texts count as empty: only the end id."""

    @F.pandas_udf("bigint")
    def encoded_length(texts: pd.Series) -> pd.Series:
        own = tokenizer(model_file)
        return pd.Series([len(own.encode(t)) + 1 for t in texts], dtype="int64")

    return docs.select(encoded_length("text").alias("length")).groupBy("length").agg(F.count("*").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """One row for each length that occurs, as a context limit: documents and
    tokens that fit whole, documents that are cut, tokens left after cutting,
    and the share of documents that fit (the limit is that quantile of the
    lengths).  Between two rows, the truncated total grows by ``docs_cut`` a
    token, so the table answers every limit exactly."""
    banded = histogram.withColumn("band", F.floor(F.col("length") / BAND)).withColumn("tokens", F.col("length") * F.col("n_docs"))
    later = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = banded.groupBy("band").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
    above = bands.select("band", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_above"), F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_above"))
    inside = Window.partitionBy("band").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    cut = banded.join(above, "band").select(
        "length",
        "n_docs",
        (F.coalesce(F.sum("n_docs").over(inside), F.lit(0)) + F.col("docs_above")).alias("docs_cut"),
        (F.coalesce(F.sum("tokens").over(inside), F.lit(0)) + F.col("tokens_above")).alias("tokens_of_cut"),
    )
    totals = histogram.agg(F.sum("n_docs").alias("all_docs"), F.sum(F.col("length") * F.col("n_docs")).alias("all_tokens"))
    return cut.crossJoin(F.broadcast(totals)).select(
        F.col("length").alias("context_limit"),
        "n_docs",
        "docs_cut",
        (F.col("all_tokens") - F.col("tokens_of_cut")).alias("tokens_fitting"),
        (F.col("all_tokens") - F.col("tokens_of_cut") + F.col("docs_cut") * F.col("length")).alias("truncated_tokens"),
        ((F.col("all_docs") - F.col("docs_cut")) / F.col("all_docs")).alias("quantile"),
        "all_tokens",
    )


def token_counts(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Token totals of all documents for every context limit."""
    return context_totals(stored(spark, length_histogram(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_file or default_model()), "length_histogram"))
