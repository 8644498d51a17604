"""SimHash fingerprints of whole texts, and the groups that documents form
when fingerprints differing in few bits are linked.

Candidate pairs come from an index over segments of the fingerprint.  With a
distance of at most ``MAX_BITS`` spread over ``SEGMENTS`` segments on a ring, at
least ``SEGMENTS - MAX_BITS`` segments are equal, so linked fingerprints share a
key made of two equal segments.  A pair is then only compared in full when some
chain of consecutive segments keeps its summed differences within the chain's
proportional share of the allowed distance; every truly close pair has one.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.common import spaced_words, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 6
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint: a bit is set when over half of the shingles'
    XXH64 values have it.  A text shorter than one shingle is hashed whole; a
    text without words has fingerprint 0."""
    words = spaced_words(text)
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words, 0)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` as a BIGINT column (the same 64 bits, signed)."""

    @F.pandas_udf("bigint")
    def of_batch(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of_batch(text)


def _segment_masks(segments: int) -> list[int]:
    """Signed 64-bit masks of the ring's segments, of nearly equal widths."""
    cuts = [round(i * 64 / segments) for i in range(segments + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _within_a_chain(diff: Column, max_bits: int, segments: int) -> Column:
    """True when, from some segment on, every run of l consecutive segments
    differs in at most ``l * max_bits / segments`` bits."""
    masks = _segment_masks(segments)

    def chain(start: int) -> Column:
        tests, mask = [], 0
        for length in range(1, segments):
            mask |= masks[(start + length - 1) % segments]
            tests.append(F.bit_count(diff.bitwiseAND(F.lit(mask))) <= length * max_bits // segments)
        return reduce(lambda a, b: a & b, tests)

    return reduce(lambda a, b: a | b, [chain(i) for i in range(segments)])


def close_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most
    ``max_bits`` bits.  ``fingerprints`` has one BIGINT column ``fp`` without
    repeats."""
    equal = segments - max_bits
    if equal < 1:
        raise ValueError("more segments than differing bits are needed")
    masks = _segment_masks(segments)
    keys = [
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(reduce(int.__or__, chosen))))
        for i, chosen in enumerate(combinations(masks, equal))
    ]
    indexed = fingerprints.select("fp", F.explode(F.array(*keys)).alias("key"))
    a, b = indexed.alias("a"), indexed.alias("b")
    diff = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    close = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fp") < F.col("b.fp"))
        & _within_a_chain(diff, max_bits, segments)
        & (F.bit_count(diff) <= max_bits)
    )
    return a.join(b, close).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct()


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the smallest
    node reachable.  Alternates two contractions, each pointing neighbours at
    the smallest node known, until nothing changes; the number of passes grows
    with the logarithm of the largest component."""
    edges, before = stored(spark, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = tuple(state)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        up = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(low, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        )
        edges = stored(spark, down.select("e.*").where("u <> v").distinct(), "links")


def near_duplicate_groups(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``text_hash`` (XXH64 of the text,
    which tells rows with the same id apart), ``fp`` and ``component_id``, the
    smallest id in its group.

    NULL and blank texts share fingerprint 0 and so one group.  Rows without an
    id take part; a group of only such rows has a NULL ``component_id``.  Other
    columns of ``docs`` are ignored, and an empty table gives an empty result.
    """
    marked = stored(
        spark,
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.xxhash64(F.col(text_col)).alias("text_hash"),
            fingerprint_column(F.col(text_col), shingle_words).alias("fp"),
        ),
        "fingerprints",
    )
    per_fp = stored(spark, marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected(spark, close_fingerprints(per_fp.select("fp"), max_bits))
    rooted = per_fp.join(roots, per_fp.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fp = rooted.join(groups, "root").select("fp", "component_id")
    return marked.join(by_fp, "fp").select("doc_id", "text_hash", "fp", "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of every group: the one with the smallest
    id (among repeated ids, the smallest text hash)."""
    groups = near_duplicate_groups(spark, docs, shingle_words=shingle_words, max_bits=max_bits)
    group = F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("fp "), F.col("fp").cast("string")))
    first = (
        groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy(group.alias("group_key"))
        .agg(F.min("text_hash").alias("kept_hash"), F.first("doc_id").alias("kept_id"))
    )
    hashed = F.xxhash64(docs["text"])
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["kept_id"]) & (hashed == first["kept_hash"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (16 hex
    digits) and component_id."""
    groups = near_duplicate_groups(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
