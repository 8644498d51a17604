"""Randomised properties: exact counting against brute force, and the
linearity that makes sketches mergeable."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_small_graphs import brute_force, edges_df
from trisketch.functions.hashing import HashDraw
from trisketch.operators import graph, sketch, triangles

DRAWS = [HashDraw(1237, 17, 4421, 97), HashDraw(4099, 2741, 3571, 1009), HashDraw(6007, 5003, 769, 6101)]
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.integers(min_value=-6, max_value=8) | st.sampled_from([2**63 - 1, -(2**63), 8191, 8192])
pairs = st.lists(st.tuples(ids, ids), min_size=0, max_size=60)


@SETTINGS
@given(pairs)
def test_exact_count_matches_brute_force(spark, edge_pairs):
    canon = graph.canonical_edges(edges_df(spark, edge_pairs))
    got = triangles.count_triangles(canon).agg(F.coalesce(F.sum("triangles"), F.lit(0))).first()[0]
    assert got == brute_force(edge_pairs)


items = st.lists(st.integers(min_value=-(2**40), max_value=2**40) | st.integers(min_value=0, max_value=20), max_size=80)


@SETTINGS
@given(items, items)
def test_sketch_is_linear(spark, a, b):
    def df(values):
        return spark.createDataFrame([(v,) for v in values], "item BIGINT")

    whole = sketch.count_sketch(df(a + b), DRAWS, 32)
    merged = sketch.merge_sketches(sketch.count_sketch(df(a), DRAWS, 32), sketch.count_sketch(df(b), DRAWS, 32))
    assert sorted(whole.collect()) == sorted(merged.collect())
    masses = {r["row_idx"]: r["m"] for r in whole.groupBy("row_idx").agg(F.sum("mass").alias("m")).collect()}
    assert all(m == len(a) + len(b) for m in masses.values())
