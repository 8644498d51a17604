"""Estimates from samples and summaries of bounded size, against exact counts on
made-up graphs and streams."""

from collections import Counter
from itertools import combinations
from math import sqrt
from pathlib import Path
from random import Random
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from trisketch.operators.graph import canonical_edges
from trisketch.operators.wedges import drawn_wedges, sampled_triangles
from trisketch.plans import graphs
from trisketch.plans.output import job_dir
from trisketch.sources.item_lines import table_source
from trisketch.sources.tables import GRAPH_EDGES
from trisketch.streaming.edge_sample import sample_edges_stream, triangle_estimates
from trisketch.streaming.state import SUMMARIES, frequent_by_period, period_summaries_stream

COPIES = 60


def one_graph():
    rng = Random(4)
    return sorted({tuple(sorted(rng.sample(range(70), 2))) for _ in range(900)} | {(0, v) for v in range(1, 70)})


def exact(edges):
    """Triangles, wedges below their ends by (degree, id), and pairs of triangles
    that share an edge."""
    around = {}
    for u, v in edges:
        around.setdefault(u, set()).add(v)
        around.setdefault(v, set()).add(u)
    per_edge = [len(around[u] & around[v]) for u, v in edges]
    rank = {v: (len(n), v) for v, n in around.items()}
    above = [sum(rank[w] > rank[v] for w in n) for v, n in around.items()]
    return sum(per_edge) // 3, sum(n * (n - 1) // 2 for n in above), sum(n * (n - 1) // 2 for n in per_edge)


@pytest.fixture(scope="module")
def copies(spark):
    """The same graph under many ids, a triangle, a lone edge and a self-loop."""
    graph = spark.createDataFrame(one_graph(), "src bigint, dst bigint")
    small = spark.createDataFrame([(900, *e) for e in combinations((5, 6, 7), 2)] + [(901, 1, 2), (902, 3, 3), (902, None, 1)], GRAPH_EDGES)
    return spark.range(COPIES).select(F.col("id").alias("graph_id")).crossJoin(graph).unionByName(small)


def test_intervals_hold_the_exact_count(spark, copies, tmp_path):
    triangles, wedges, _ = exact(one_graph())
    runs = [sampled_triangles(copies.repartition(n), canonical_edges(copies), 400, 9, str(tmp_path / str(n))).collect() for n in (2, 5)]
    assert sorted(runs[0]) == sorted(runs[1])
    found = {r.graph_id: r for r in runs[0]}
    big = [found[g] for g in range(COPIES)]
    assert {(r.wedges, r.sampled) for r in big} == {(wedges, 400)}
    assert all(r.estimate == pytest.approx(wedges * r.closed / 400) for r in big)
    assert sum(not r.low <= triangles <= r.high for r in big) <= 9
    assert sum(r.estimate for r in big) / COPIES == pytest.approx(triangles, rel=0.03)
    assert found[900][1:5] == (1, 400, 400, 1.0)
    assert tuple(found[901])[1:] == tuple(found[902])[1:] == (0, 0, 0, 0.0, 0.0, 0.0)


def test_draws_are_not_sent_to_every_machine(spark):
    """Few graphs with many draws each look like a small table to the planner."""
    wedges = spark.createDataFrame([(g, u, 3, 6, 6 * u, 24) for g in range(3) for u in range(4)], "graph_id long, u long, n long, own long, start long, total long")
    drawn = drawn_wedges(wedges, wedges.select("graph_id", "total").distinct(), 5000, seed=3)
    rows = drawn.collect()
    assert Counter(r.graph_id for r in rows) == {g: 5000 for g in range(3)}
    assert all(0 <= r["at"] < 6 for r in rows)
    assert "Broadcast" not in drawn._jdf.queryExecution().executedPlan().toString()


def test_streamed_edges(spark, copies, tmp_path):
    source, out = str(tmp_path / "edges"), str(tmp_path / "state")
    turned = copies.select("graph_id", F.col("dst").alias("src"), F.col("src").alias("dst"))
    edges, size = one_graph(), 400
    triangles, _, shared = exact(edges)
    q = size / len(edges)
    for arriving in (copies.where("src % 2 = 0"), copies, turned):
        arriving.repartition(3).write.mode("append").parquet(source)
        sample_edges_stream(spark, table_source(spark, source, GRAPH_EDGES, 2), out, str(tmp_path / "checkpoint"), size, seed=1)
        found = {r.graph_id: r.estimate for r in triangle_estimates(spark, out).collect()}
    kept = spark.read.parquet(out).where("src is not null").groupBy("epoch_id", "graph_id").count()
    assert kept.agg(F.max("count")).first()[0] <= size
    big = [found[g] for g in range(COPIES)]
    assert all(abs(e - triangles) <= 4 * sqrt(triangles / q**3 + 2 * shared / q) for e in big)
    assert sum(big) / COPIES == pytest.approx(triangles, rel=0.08)
    assert (found[900], found[901], found[902]) == (1, 0, 0)


def test_frequent_items_of_periods(spark, tmp_path):
    rng = Random(6)
    source, out = str(tmp_path / "items"), str(tmp_path / "state")
    rows = [(p, rng.choice([-5, 2**62, 7 + p]) if rng.random() < 0.4 else rng.getrandbits(60)) for p in (0, 1, 5) for _ in range(3000)]
    schema = spark.createDataFrame([], "period bigint, item bigint").schema
    for part in (rows[::2], rows[1::2], []):
        spark.createDataFrame(part, schema).repartition(3).write.mode("append").parquet(source)
        period_summaries_stream(spark, table_source(spark, source, schema, 2), out, str(tmp_path / "checkpoint"), counters=50)
    state = spark.read.schema(SUMMARIES).parquet(out)
    assert state.where("item is not null").groupBy("epoch_id", "period").count().agg(F.max("count")).first()[0] <= 50

    def check(found, period_of):
        exact, n = Counter((period_of(p), x) for p, x in rows), Counter(period_of(p) for p, _ in rows)
        found = {(r.period, r.item): r.est_freq for r in found.collect()}
        assert {k for k, c in exact.items() if c >= 0.06 * n[k[0]]} <= found.keys()
        assert all(exact[k] >= 0.02 * n[k[0]] and 0 <= exact[k] - e <= n[k[0]] / 51 for k, e in found.items())

    check(frequent_by_period(spark, out, 0.06, 0.02, 50), lambda p: p)
    check(frequent_by_period(spark, out, 0.06, 0.02, 50, F.floor(F.col("period") / 2)), lambda p: p // 2)


def test_edge_streams_take_a_bounded_number_of_batches(spark, tmp_path, monkeypatch):
    """Each batch writes the whole sample, however many files the table has."""
    rows = [(1, u, v) for u in range(6) for v in range(u)]
    spark.createDataFrame(rows, GRAPH_EDGES).repartition(9).write.parquet(str(tmp_path / "graph_edges.parquet"))
    monkeypatch.setattr(graphs, "FILES_PER_BATCH", 1)
    monkeypatch.setattr(graphs, "BATCHES", 3)
    run = uuid4().hex
    assert [tuple(r) for r in graphs.edge_stream_triangles(spark, str(tmp_path), run).collect()] == [(1, 20.0)]
    batches = list((Path(job_dir(spark, "edge_stream_triangles", run)) / "checkpoint" / "commits").glob("[0-9]*"))
    assert 1 < len(batches) <= 3
