"""Seeded hash functions as Spark column expressions.

All randomness is drawn once, outside the plan, and enters it as literals, so
every result is reproducible and can be recomputed in SQL.  The family is
``h(x; a, b, m) = ((a*x + b) mod p) mod m`` with the prime ``p = 8191`` and a
non-negative ``mod``.  Reducing ``x`` modulo ``p`` first keeps every product
inside 64 bits for any 64-bit ``x``, which gives the exact value of the formula.
"""

from __future__ import annotations

from dataclasses import dataclass
from random import Random
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Default modulus of the hash family.
DEFAULT_PRIME = 8191

#: Seed of the edge-partition hash: edge (lo, hi) goes to part
#: int(md5("42,lo,hi")[:8], 16) mod C.
DEFAULT_PARTITION_SEED = 42


@dataclass(frozen=True)
class HashDraw:
    """One random draw of hash coefficients.

    ``(a1, b1)`` pick a vertex colour or a sketch bucket, ``(a2, b2)`` pick a
    sketch sign.
    """

    a1: int
    b1: int
    a2: int = 1
    b2: int = 0

    def check(self, p: int = DEFAULT_PRIME) -> None:
        for name, value, low in (("a1", self.a1, 1), ("b1", self.b1, 0), ("a2", self.a2, 1), ("b2", self.b2, 0)):
            if not low <= value <= p - 1:
                raise ValueError(f"hash coefficient {name}={value} outside [{low}, {p - 1}]")


def check_prime(p: int) -> None:
    if not 2 <= p <= 2**31 - 1:
        raise ValueError(f"modulus p={p} must lie in [2, 2^31-1]")


def load_draws(spark: SparkSession, hash_draws: DataFrame | str, count: int, first: int = 0) -> list[HashDraw]:
    """Fetch draws ``first .. first+count-1`` of a hash-coefficient table.

    The table holds one row per draw (``draw_id, a1, b1, a2, b2``); only the
    ``count`` requested rows reach the driver, so the transfer is bounded by
    the parameter, not by any data size.
    """
    if count < 1:
        raise ValueError("at least one hash draw is needed")
    df = spark.read.parquet(hash_draws) if isinstance(hash_draws, str) else hash_draws
    rows = (
        df.where(F.col("draw_id").between(first, first + count - 1))
        .select("draw_id", "a1", "b1", "a2", "b2")
        .collect()
    )
    by_id = {int(r["draw_id"]): r for r in rows}
    missing = [j for j in range(first, first + count) if j not in by_id]
    if missing or len(rows) != count:
        raise ValueError(f"hash draw table lacks a unique row for draws {missing or 'some id'}")
    draws = [HashDraw(int(by_id[j]["a1"]), int(by_id[j]["b1"]), int(by_id[j]["a2"]), int(by_id[j]["b2"])) for j in range(first, first + count)]
    for d in draws:
        d.check()
    return draws


def random_draws(spark: SparkSession, count: int, seed: int, p: int = DEFAULT_PRIME) -> DataFrame:
    """A hash-coefficient table of ``count`` draws from ``seed``, for use where
    no stored table fixes them: the same seed gives the same table."""
    rng = Random(seed)
    rows = [(j, rng.randrange(1, p), rng.randrange(p), rng.randrange(1, p), rng.randrange(p)) for j in range(count)]
    return spark.createDataFrame(rows, "draw_id INT, a1 BIGINT, b1 BIGINT, a2 BIGINT, b2 BIGINT")


def mod_hash(x: Column, a: int, b: int, m: int, p: int = DEFAULT_PRIME) -> Column:
    """``((a*x + b) mod p) mod m`` with non-negative mod, as a BIGINT column."""
    check_prime(p)
    if not 1 <= m <= p:
        raise ValueError(f"hash range m={m} must lie in [1, p={p}]")
    inner = F.pmod(F.pmod(x.cast("bigint"), F.lit(p)) * F.lit(a) + F.lit(b), F.lit(p))
    return inner % F.lit(m) if m != p else inner


def vertex_color(v: Column, draw: HashDraw, colors: int, p: int = DEFAULT_PRIME) -> Column:
    """Colour in ``0 .. colors-1`` of vertex ``v``: ``h(v; a1, b1, colors)``."""
    return mod_hash(v, draw.a1, draw.b1, colors, p).cast("int")


def sketch_bucket(x: Column, draw: HashDraw, width: int, p: int = DEFAULT_PRIME) -> Column:
    """Count Sketch cell of item ``x`` in the row that uses ``draw``."""
    return mod_hash(x, draw.a1, draw.b1, width, p).cast("int")


def sketch_sign(x: Column, draw: HashDraw, p: int = DEFAULT_PRIME) -> Column:
    """Count Sketch sign of ``x``: -1 when ``h(x; a2, b2, 2) = 0``, else +1."""
    return F.when(mod_hash(x, draw.a2, draw.b2, 2, p) == 0, F.lit(-1)).otherwise(F.lit(1)).cast("bigint")


def draws_literal(draws: Sequence[HashDraw]) -> Column:
    """The draws as a literal ``ARRAY<STRUCT<idx, a1, b1, a2, b2>>``, for
    expanding each row into one row per draw with ``inline``."""
    return F.array(
        *[
            F.struct(
                F.lit(j).cast("int").alias("idx"),
                F.lit(d.a1).cast("bigint").alias("a1"),
                F.lit(d.b1).cast("bigint").alias("b1"),
                F.lit(d.a2).cast("bigint").alias("a2"),
                F.lit(d.b2).cast("bigint").alias("b2"),
            )
            for j, d in enumerate(draws)
        ]
    )


def column_hash(x: Column, a: Column, b: Column, m: int | Column, p: int = DEFAULT_PRIME) -> Column:
    """``mod_hash`` with coefficients taken from columns (after ``inline``)."""
    inner = F.pmod(F.pmod(x.cast("bigint"), F.lit(p)) * a + b, F.lit(p))
    return F.pmod(inner, m if isinstance(m, Column) else F.lit(m))


def edge_part(lo: Column, hi: Column, parts: int, seed: int = DEFAULT_PARTITION_SEED) -> Column:
    """Random part of an undirected edge, independent of layout and order:
    the first 8 hex digits of ``md5("seed,lo,hi")`` read as a number, mod
    ``parts``.  Callers pass the canonical ends ``lo < hi``."""
    if parts < 1:
        raise ValueError("the number of parts must be at least 1")
    digest = F.md5(F.concat_ws(",", F.lit(str(seed)), lo.cast("string"), hi.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(parts)).cast("int")
