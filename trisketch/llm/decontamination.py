"""Benchmark passages in documents, found by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words.  A window can only
occur where all of its words do, so it is enough to look for its prefix in the
order of rarity: its rarest word, by the number of documents that hold it.
Each place of such a word proposes one start for the window; starts that would
leave the document are dropped, and the rest are verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.common import plain_words_column, stored

WINDOW_WORDS = 10
#: Windows up to this number are sent whole to every executor (about 50 MB);
#: more are joined by a shuffle.
MAX_SENT_ROWS = 250_000


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window, n): each item's windows of ``size`` words, joined by
    spaces; an item with fewer words is one window, one without words none."""
    words = items.select(F.col(id_col).cast("string").alias("item_id"), plain_words_column(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return words.select(
        "item_id", F.explode(F.transform(starts, lambda i: F.array_join(F.slice(F.col("w"), i, size), " "))).alias("window")
    ).select("item_id", "window", F.size(F.split("window", " ")).alias("n")).distinct()


def _covered(hits: Column) -> Column:
    """Number of words inside any of the (start, n, ...) places."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("total"))

    def add(seen: Column, hit: Column) -> Column:
        end = hit["start"] + hit["n"]
        new = F.greatest(F.lit(0), end - F.greatest(seen["end"], hit["start"]))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["total"] + new).alias("total"))

    return F.aggregate(F.array_sort(hits), start, add, lambda seen: seen["total"])


def benchmark_overlap(spark: SparkSession, docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash (XXH64 of the text),
    n_words, n_hit (words inside any occurrence of a window) and item_ids (the
    items with occurring windows, sorted as strings).

    NULL or wordless texts and items match nothing.  Items without an id count
    for n_hit but are not listed.  Rows that repeat get the same result.
    """
    windows = stored(spark, benchmark_windows(items, size=size), "benchmark_windows")
    sent = F.broadcast if windows.count() <= MAX_SENT_ROWS else (lambda df: df)
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), plain_words_column(F.col("text")).alias("words")
    )

    placed = windows.select("window", "n", F.posexplode(F.split("window", " ")).alias("offset", "word")).distinct()
    own_words = placed.select("word").distinct()
    rarity = (
        texts.select(F.explode(F.array_distinct("words")).alias("word")).join(sent(own_words), "word").groupBy("word").agg(F.count("*").alias("n_docs"))
    )
    # a window with a word that no document holds occurs nowhere
    rarest = (
        placed.join(rarity, "word", "left")
        .groupBy("window", "n")
        .agg(F.min(F.struct(F.coalesce("n_docs", F.lit(0)).alias("n_docs"), "word", "offset")).alias("r"))
        .where("r.n_docs > 0")
        .select("window", "n", F.col("r.word").alias("word"), F.col("r.offset").alias("offset"))
    )
    prefixes = stored(spark, rarest.groupBy("word").agg(F.collect_list(F.struct("offset", "n", "window")).alias("proposed")), "window_prefixes")

    places = texts.select("doc_id", "text_hash", F.size("words").alias("n_words"), F.posexplode("words").alias("pos", "word"))
    proposed = places.join(sent(prefixes), "word").select("doc_id", "text_hash", "n_words", "pos", F.explode("proposed").alias("p"))
    start = F.col("pos") - F.col("p.offset")
    bounded = proposed.where((start >= 0) & (start + F.col("p.n") <= F.col("n_words")))
    candidates = bounded.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct(start.alias("start"), F.col("p.n").alias("n"), F.col("p.window").alias("window"))).alias("places")
    )

    c = candidates.select(F.col("doc_id").alias("c_id"), F.col("text_hash").alias("c_hash"), "places")
    same = texts["doc_id"].eqNullSafe(c["c_id"]) & (texts["text_hash"] == c["c_hash"])
    hits = F.filter("places", lambda p: F.array_join(F.slice(F.col("words"), p["start"] + 1, p["n"]), " ") == p["window"])
    checked = stored(
        spark,
        texts.join(c, same, "left").select(
            "doc_id", "text_hash", F.size("words").cast("bigint").alias("n_words"), F.coalesce(hits, F.array()).alias("hits")
        ).select("doc_id", "text_hash", "n_words", _covered(F.col("hits")).alias("n_hit"), F.array_distinct(F.transform("hits", lambda p: p["window"])).alias("windows")),
        "benchmark_hits",
    )
    named = (
        checked.where("n_hit > 0")
        .select(F.col("doc_id").alias("i_id"), F.col("text_hash").alias("i_hash"), F.explode("windows").alias("window"))
        .join(windows.select("window", "item_id"), "window")
        .groupBy("i_id", "i_hash")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return checked.join(named, checked["doc_id"].eqNullSafe(named["i_id"]) & (checked["text_hash"] == named["i_hash"]), "left").select(
        "doc_id", "text_hash", "n_words", "n_hit", F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item."""
    found = benchmark_overlap(spark, docs, items).where("n_hit > 0").select(F.col("doc_id").alias("hit_id"), "text_hash").distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["hit_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"]), "left_anti")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many words benchmark windows cover, and a digest of
    the items they come from."""
    found = benchmark_overlap(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
