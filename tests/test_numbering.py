"""Consecutive numbers within groups, over several ranges of values."""

from pyspark.sql import functions as F

from trisketch.operators.numbering import consecutive_numbers


def test_numbers_follow_the_order_of_values(spark, tmp_path):
    # one large group over many ranges, a small one, and values far apart
    values = spark.range(20_000).select(F.when(F.col("id") % 1000 == 0, "small").otherwise("large").alias("g"), (F.col("id") * 2**40 - 2**53).alias("x"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = consecutive_numbers(values, ["g"], "x", str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert spark.read.parquet(f"{tmp_path}/ranges").select("range").distinct().count() > 1
    for g, size in (("small", 20), ("large", 19_980)):
        found = sorted((r.x, r.number) for r in rows if r.g == g)
        assert [n for _, n in found] == list(range(size))
