"""Collector deltas: validation, quarantine and merge properties."""

import datetime

from pyspark.sql import functions as F

from trisketch.operators.collectors import classify_deltas, collector_audit, merged_sketch
from trisketch.operators.sketch import estimate_f2

T0 = datetime.datetime(2026, 3, 2, 9, 0)
T1 = datetime.datetime(2026, 3, 2, 9, 5)
SCHEMA = "collector_id BIGINT, interval_start TIMESTAMP, width INT, row_idx INT, bucket INT, counter BIGINT, mass BIGINT"


def deltas(spark):
    # made-up sketch deltas for the test, with a repeat and two corrupt rows
    rows = [
        (1, T0, 4, 0, 1, 3, 3),
        (1, T0, 4, 0, 1, 3, 3),  # delivered twice
        (1, T0, 4, 1, 2, -3, 3),
        (1, T0, 4, 0, 4, 9, 9),  # bucket outside the row
        (2, T0, 4, 0, 1, 2, 2),
        (2, T0, 4, 1, 0, 2, 2),
        (2, T1, 8, 0, 7, -1, 1),
        (2, T1, 8, 1, 3, 1, 1),
        (2, T1, 8, 9, 3, 1, 1),  # row without coefficients
    ]
    return spark.createDataFrame(rows, SCHEMA)


def draws(spark):
    return spark.createDataFrame([(0, 1, 0, 1, 0), (1, 2, 0, 1, 0)], "draw_id INT, a1 BIGINT, b1 BIGINT, a2 BIGINT, b2 BIGINT")


def test_classify_and_merge(spark):
    c = classify_deltas(deltas(spark), draws(spark))
    reasons = sorted((r["reason"] or "") for r in c.collect())
    assert reasons == ["", "", "", "", "", "", "bucket", "row_idx"]
    merged = {(r["width"], r["row_idx"], r["bucket"]): (r["counter"], r["mass"]) for r in merged_sketch(c.where(F.col("reason").isNull())).collect()}
    assert merged == {(4, 0, 1): (5, 5), (4, 1, 2): (-3, 3), (4, 1, 0): (2, 2), (8, 0, 7): (-1, 1), (8, 1, 3): (1, 1)}


def test_merge_of_split_equals_merge_of_whole(spark):
    valid = classify_deltas(deltas(spark), draws(spark)).where(F.col("reason").isNull()).drop("reason")
    whole = merged_sketch(valid)
    a = merged_sketch(valid.where(F.col("collector_id") == 1))
    b = merged_sketch(valid.where(F.col("collector_id") == 2))
    again = a.unionByName(b).groupBy("width", "row_idx", "bucket").agg(F.sum("counter").alias("counter"), F.sum("mass").alias("mass"))
    assert sorted(whole.collect()) == sorted(again.collect())


def test_f2_per_width(spark):
    valid = classify_deltas(deltas(spark), draws(spark)).where(F.col("reason").isNull())
    f2 = {r["width"]: (r["depth"], r["f2_estimate"]) for r in estimate_f2(merged_sketch(valid), ("width",)).collect()}
    # width 4: row 0 = 25/25 = 1, row 1 = (9 + 4)/25 = 0.52; upper median of two is 1
    assert f2[4] == (2, 1.0)
    assert f2[8] == (2, 1.0)


def test_audit(spark):
    got = {r["collector_id"]: (r["widths"], r["n_intervals"], r["n_rows"], r["n_repeated_rows"], r["n_corrupt"]) for r in collector_audit(deltas(spark)).collect()}
    assert got == {1: ([4], 1, 4, 1, 1), 2: ([4, 8], 2, 5, 0, 0)}
