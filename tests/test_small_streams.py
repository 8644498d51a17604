"""Hand-checkable streams: sketch cells, medians, cut-off and edge cases."""

import pytest
from pyspark.sql import functions as F

from trisketch.functions.hashing import HashDraw
from trisketch.operators import frequency as fq
from trisketch.operators import sketch as sk
from trisketch.plans.streams import stream_statistics

DRAWS = [
    HashDraw(1237, 17, 4421, 97),
    HashDraw(4099, 2741, 3571, 1009),
    HashDraw(6007, 5003, 769, 6101),
    HashDraw(2903, 811, 5347, 2203),
    HashDraw(7529, 3301, 1913, 7717),
]
TINY = [1, 1, 1, 2, 2, 3, 5, 5, 5, 5, 9, 0]


def items_df(spark, values, batch_size=None):
    rows = [((i // batch_size) if batch_size else 0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "batch_id BIGINT, item BIGINT")


def dense(sketch, depth, width):
    rows = [[0] * width for _ in range(depth)]
    for r in sketch.collect():
        rows[r["row_idx"]][r["bucket"]] = r["counter"]
    return rows


def test_tiny_sketch_cells_and_f2(spark):
    items = fq.filter_range(items_df(spark, TINY), 1, 5)
    assert items.count() == 10
    sketch = sk.count_sketch(items, DRAWS[:3], 4)
    assert dense(sketch, 3, 4) == [[1, 0, -7, -2], [-1, 0, -4, 1], [0, 0, 5, -1]]
    freqs = fq.item_frequencies(items)
    assert freqs.count() == 4
    assert fq.exact_f2(freqs).first()["f2"] == pytest.approx(0.30)
    f2 = sk.estimate_f2(sketch).first()
    assert (f2["depth"], f2["f2_estimate"]) == (3, pytest.approx(0.26))


def test_tiny_point_estimates_and_error(spark):
    items = fq.filter_range(items_df(spark, TINY), 1, 5)
    freqs = fq.item_frequencies(items)
    cells = sk.sketch_cells(sk.count_sketch(items, DRAWS[:3], 4), 3, 4)
    est = {r["item"]: r for r in sk.estimate_frequencies(freqs, cells, DRAWS[:3], 4).collect()}
    assert (est[5]["est_median"], est[5]["est_middle_row"]) == (5, 4)
    assert (est[1]["est_median"], est[1]["est_middle_row"]) == (1, 1)
    summary, top = stream_statistics(items_df(spark, TINY).withColumn("freq", F.lit(1)), DRAWS[:3], 4, 1, 5, 2)
    row = summary.first()
    assert (row["n_items"], row["n_range"], row["n_distinct"]) == (12, 10, 4)
    assert row["avg_rel_error"] == pytest.approx(0.458333, abs=1e-6)
    assert [(r["item"], r["freq"]) for r in top.orderBy("rank").collect()] == [(5, 4), (1, 3)]


def test_even_depth_takes_upper_median(spark):
    items = fq.filter_range(items_df(spark, TINY), 1, 5)
    cells = sk.sketch_cells(sk.count_sketch(items, DRAWS[:4], 2), 4, 2)
    row = sk.estimate_frequencies(spark.createDataFrame([(1,)], "item BIGINT"), cells, DRAWS[:4], 2).first()
    assert row["est_median"] == 5


def test_aliased_items_collide_in_every_row(spark):
    items = items_df(spark, [1, 1, 1, 8192, 8192])
    sketch = sk.count_sketch(items, DRAWS, 64)
    cells = sk.sketch_cells(sketch, 5, 64)
    est = {r["item"]: r["est_median"] for r in sk.estimate_frequencies(fq.item_frequencies(items), cells, DRAWS, 64).collect()}
    assert est == {1: 5, 8192: 5}
    assert fq.exact_f2(fq.item_frequencies(items)).first()["f2"] == pytest.approx(0.52)
    assert sk.estimate_f2(sketch).first()["f2_estimate"] == pytest.approx(1.0)


@pytest.mark.parametrize("threshold,admitted", [(6, 8), (8, 8), (9, 12), (100, 12)])
def test_cut_off_admits_whole_batches(spark, threshold, admitted):
    counts = items_df(spark, TINY, batch_size=4).groupBy("batch_id", "item").agg(F.count(F.lit(1)).alias("freq"))
    assert fq.stream_prefix(counts, threshold).agg(F.sum("freq")).first()[0] == admitted


def test_cut_off_across_blocks(spark):
    totals = spark.createDataFrame([(b, 1) for b in range(0, 20000, 3)], "batch_id BIGINT, n_items BIGINT")
    admitted = fq.admitted_batches(totals, 5000, block=64)
    assert admitted.count() == 5000


def test_big_k_returns_all_distinct(spark):
    freqs = fq.item_frequencies(fq.filter_range(items_df(spark, TINY), 1, 5))
    assert fq.top_k_items(freqs, 10).count() == 4


def test_nothing_in_range(spark):
    counts = items_df(spark, TINY).withColumn("freq", F.lit(1))
    summary, top = stream_statistics(counts, DRAWS[:3], 4, 100, 200, 2)
    row = summary.first()
    assert (row["n_items"], row["n_range"], row["n_distinct"]) == (12, 0, 0)
    assert row["f2"] is None and row["f2_estimate"] is None and row["avg_rel_error"] is None
    assert top.count() == 0


def test_sketch_of_union_is_merge_of_sketches(spark):
    a = items_df(spark, [1, 2, 3, 3, 7, 7, 7, -5])
    b = items_df(spark, [3, 7, 11, 2**40, -5])
    whole = sk.count_sketch(a.unionByName(b), DRAWS, 16)
    merged = sk.merge_sketches(sk.count_sketch(a, DRAWS, 16), sk.count_sketch(b, DRAWS, 16))
    assert sorted(whole.collect()) == sorted(merged.collect())


def test_bad_parameters_are_rejected():
    with pytest.raises(ValueError):
        fq.check_range(5, 1)
    with pytest.raises(ValueError):
        sk.check_shape(0, 64)
    with pytest.raises(ValueError):
        sk.check_shape(5, 9000)
