"""Hand-checkable graphs and properties of the triangle operators."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from trisketch.functions.hashing import HashDraw
from trisketch.operators import coloring, estimates, graph, partition, triangles

DRAW0 = HashDraw(1237, 17, 4421, 97)
DRAWS = [DRAW0, HashDraw(4099, 2741, 3571, 1009), HashDraw(6007, 5003, 769, 6101), HashDraw(2903, 811, 5347, 2203), HashDraw(7529, 3301, 1913, 7717)]
SCHEMA = "graph_id BIGINT, src BIGINT, dst BIGINT"


def edges_df(spark, pairs, graph_id=1):
    return spark.createDataFrame([(graph_id, u, v) for u, v in pairs], SCHEMA)


def brute_force(pairs):
    adj = {}
    for u, v in pairs:
        if u is None or v is None or u == v:
            continue
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    return sum(1 for a, b, c in itertools.combinations(sorted(adj), 3) if b in adj[a] and c in adj[a] and c in adj[b])


def total(df, col="triangles"):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def exact(spark, pairs):
    return total(triangles.count_triangles(graph.canonical_edges(edges_df(spark, pairs))))


def test_empty_graph(spark):
    e = spark.createDataFrame([], SCHEMA)
    canon = graph.canonical_edges(e)
    assert total(triangles.count_triangles(canon)) == 0
    assert total(coloring.triangles_per_color_triple(canon, DRAW0, 4)) == 0
    assert total(partition.triangles_per_partition(canon)) == 0


def test_single_triangle_and_its_colours(spark):
    pairs = [(1, 2), (2, 3), (1, 3)]
    assert exact(spark, pairs) == 1
    canon = graph.canonical_edges(edges_df(spark, pairs))
    colors = {r["vertex"]: r["color"] for r in coloring.vertex_colors(canon, DRAW0, 4).collect()}
    assert colors == {1: 2, 2: 3, 3: 0}
    graphs = spark.createDataFrame([(1,)], "graph_id BIGINT")
    assert coloring.approx_triangles_by_color(canon, graphs, DRAW0, 4).first()["estimate"] == 0


def test_dirty_records(spark):
    # repeats, a reversal, a self-loop and a record that came with a third field
    pairs = [(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3), (3, 4)]
    e = edges_df(spark, pairs)
    assert graph.edge_count(e).first()["n_edges"] == 7
    assert graph.canonical_edges(e).count() == 4
    assert exact(spark, pairs) == 1


def test_k6_colour_triples(spark):
    pairs = list(itertools.combinations(range(1, 7), 2))
    assert exact(spark, pairs) == 20
    canon = graph.canonical_edges(edges_df(spark, pairs))
    owned = {(r["c1"], r["c2"], r["c3"]): r["triangles"] for r in coloring.triangles_per_color_triple(canon, DRAW0, 2).collect()}
    assert owned == {(0, 0, 0): 1, (0, 0, 1): 9, (0, 1, 1): 9, (1, 1, 1): 1}
    graphs = spark.createDataFrame([(1,)], "graph_id BIGINT")
    assert coloring.approx_triangles_by_color(canon, graphs, DRAW0, 2).first()["estimate"] == 8


def test_bipartite_has_no_triangles(spark):
    pairs = [(a, b) for a in (1, 2, 3) for b in (4, 5, 6)]
    assert exact(spark, pairs) == 0


@pytest.mark.parametrize("n", [4, 50])
def test_wheel(spark, n):
    pairs = [(0, i) for i in range(1, n + 1)] + [(i, i % n + 1) for i in range(1, n + 1)]
    assert exact(spark, pairs) == n
    per_vertex = {r["vertex"]: r["triangles"] for r in triangles.vertex_triangle_counts(graph.canonical_edges(edges_df(spark, pairs))).collect()}
    assert per_vertex[0] == n


def test_vertex_counts_hold_degrees(spark):
    # a triangle with a tail
    canon = graph.canonical_edges(edges_df(spark, [(1, 2), (2, 3), (3, 1), (3, 4)]))
    rows = {(r["vertex"], r["triangles"], r["degree"]) for r in triangles.vertex_triangle_counts(canon).collect()}
    assert rows == {(1, 1, 2), (2, 1, 2), (3, 1, 3), (4, 0, 1)}


def test_negative_ids(spark):
    pairs = [(-1, -2), (-2, -3), (-1, -3)]
    canon = graph.canonical_edges(edges_df(spark, pairs))
    colors = {r["vertex"]: r["color"] for r in coloring.vertex_colors(canon, DRAW0, 4).collect()}
    assert colors == {-1: 3, -2: 2, -3: 1}
    assert total(coloring.triangles_per_color_triple(canon, DRAW0, 4)) == 1


def test_large_ids(spark):
    pairs = [(262207, 262208), (262208, 2147483647), (262207, 2147483647)]
    canon = graph.canonical_edges(edges_df(spark, pairs))
    colors = {r["vertex"]: r["color"] for r in coloring.vertex_colors(canon, HashDraw(8190, 8190), 4).collect()}
    assert colors == {262207: 3, 262208: 2, 2147483647: 3}
    assert total(coloring.triangles_per_color_triple(canon, HashDraw(8190, 8190), 4)) == 1


def test_extreme_ids_do_not_overflow(spark):
    big = 2**63 - 1
    pairs = [(big, -big - 1), (-big - 1, 0), (0, big)]
    canon = graph.canonical_edges(edges_df(spark, pairs))
    assert total(coloring.triangles_per_color_triple(canon, DRAW0, 4)) == 1
    assert total(triangles.count_triangles(canon)) == 1


def random_pairs(seed, n_vertices=30, n_edges=150):
    rng = random.Random(seed)
    return [(rng.randrange(n_vertices) - 10, rng.randrange(n_vertices) - 10) for _ in range(n_edges)] + [(None, 1), (2, None)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_all_exact_methods_agree_with_brute_force(spark, seed):
    pairs = random_pairs(seed)
    want = brute_force(pairs)
    canon = graph.canonical_edges(edges_df(spark, pairs))
    assert total(triangles.count_triangles(canon)) == want
    assert triangles.list_triangles(canon).count() == want
    assert total(triangles.vertex_triangle_counts(canon)) == 3 * want
    assert total(triangles.edge_triangle_support(canon), "support") == 3 * want
    for c in (1, 2, 3, 4, 7):
        assert total(coloring.triangles_per_color_triple(canon, DRAWS[seed], c)) == want


def test_one_colour_and_one_part_are_exact(spark):
    pairs = random_pairs(7)
    want = brute_force(pairs)
    canon = graph.canonical_edges(edges_df(spark, pairs))
    graphs = spark.createDataFrame([(1,)], "graph_id BIGINT")
    assert coloring.approx_triangles_by_color(canon, graphs, DRAW0, 1).first()["estimate"] == want
    assert partition.approx_triangles_by_partition(canon, graphs, 1).first()["estimate"] == want


def test_direction_repeats_and_layout_change_nothing(spark):
    pairs = random_pairs(11)
    flipped = [(v, u) for u, v in pairs] + pairs[:40]
    a = edges_df(spark, pairs)
    b = edges_df(spark, flipped).repartition(7)
    for op in (triangles.count_triangles, partition.triangles_per_partition):
        assert sorted(op(graph.canonical_edges(a)).collect()) == sorted(op(graph.canonical_edges(b)).collect())


def test_colour_triple_replication_has_c_rows_per_edge(spark):
    canon = graph.canonical_edges(edges_df(spark, random_pairs(5)))
    for c in (2, 4):
        rep = coloring.edges_by_color_triple(canon, DRAW0, c)
        assert rep.count() == c * canon.count()
        assert rep.select("src", "dst", "c1", "c2", "c3").distinct().count() == c * canon.count()


def test_graphs_are_kept_apart(spark):
    tri = [(1, 2), (2, 3), (1, 3)]
    e = spark.createDataFrame([(g, u, v) for g in (1, 2) for u, v in tri] + [(3, 1, 2)], SCHEMA)
    counts = {r["graph_id"]: r["triangles"] for r in triangles.count_triangles(graph.canonical_edges(e)).collect()}
    assert counts == {1: 1, 2: 1, 3: 0}


TINY_LIMITS = triangles.SkewLimits(hot_degree=3, max_hot=2, split_rows=2, max_splits=5)


@pytest.mark.parametrize("seed", [1, 4])
def test_hub_splitting_changes_no_result(spark, seed):
    # a wheel with a large hub plus random edges; tiny limits make several
    # vertices hot, only some of them broadcast, and split their edges
    pairs = [(0, i) for i in range(1, 41)] + [(i, i % 40 + 1) for i in range(1, 41)] + random_pairs(seed)
    want = brute_force(pairs)
    canon = graph.canonical_edges(edges_df(spark, pairs))
    assert total(triangles.count_triangles(canon, limits=TINY_LIMITS)) == want
    assert triangles.list_triangles(canon, limits=TINY_LIMITS).distinct().count() == want
    assert total(triangles.vertex_triangle_counts(canon, limits=TINY_LIMITS)) == 3 * want
    by_hubs = triangles.closing_sets_oriented(triangles.orient_edges_by_hubs(canon, limits=TINY_LIMITS), limits=TINY_LIMITS)
    assert by_hubs.agg(F.sum(F.size("common"))).first()[0] == want
    sets = triangles.closing_sets(canon, limits=TINY_LIMITS)
    assert sets.count() == canon.count()


def plan_lines(df):
    """Nodes of the plan before it runs, the last steps first."""
    return df._jdf.queryExecution().sparkPlan().toString().splitlines()


def test_repeats_are_removed_after_the_pairs_are_dealt_out(spark):
    # one input split may hold more pairs than a task can keep in memory
    df = graph.canonical_edges(edges_df(spark, [(1, 2), (2, 1), (1, 2), (3, 1)]))
    assert df.count() == 2
    plan = df._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange hashpartitioning"):].split("== Initial Plan ==")[0]
    assert "Aggregate" not in below


def test_edges_meet_degrees_without_a_shuffle(spark):
    canon = graph.canonical_edges(edges_df(spark, random_pairs(3)))
    joins = [line for line in plan_lines(triangles.closing_sets(canon)) if "Join" in line]
    # only the forward lists are joined by a shuffle, once
    assert len([line for line in joins if "LeftOuter" in line and "Broadcast" not in line]) <= 1


def test_few_vertices_rank_by_degree(spark):
    pairs = [(h, 100 * h + i) for h in (1, 2, 3, 4) for i in range(1, 2 + 2**h)]
    deg = graph.vertex_degrees(graph.canonical_edges(edges_df(spark, pairs)))
    hubs = {n: triangles._hubs(deg, triangles.SkewLimits(hub_degree=2, max_hot=n)) for n in (2, 9)}
    assert {n: sorted(r["vertex"] for r in df.collect()) for n, df in hubs.items()} == {2: [3, 4], 9: [1, 2, 3, 4]}


def test_estimates_build_forward_lists_once(spark):
    canon = graph.canonical_edges(edges_df(spark, random_pairs(3)))
    runs = [(2, j, DRAW0) for j in range(3)]
    df = estimates.triangle_estimates(canon, canon.select("graph_id").distinct(), runs)
    lists = [line.strip() for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "isnotnull" in line and "method" in line]
    assert df.count() == 3 and not lists


def test_edges_are_shuffled_once_before_their_lists_meet(spark):
    pairs = random_pairs(2)
    repeated = graph.edge_pairs(edges_df(spark, pairs + pairs[::2] + [(v, u) for u, v in pairs[::3]]))
    counted = triangles.closing_sets(repeated)
    assert counted.agg(F.sum(F.size("common"))).first()[0] == brute_force(pairs)
    assert counted.count() == repeated.distinct().count()
    oriented = spark.createDataFrame([], "graph_id bigint, u bigint, v bigint, d_u bigint, rank_v struct<d: bigint, id: bigint>")
    plan = triangles.closing_sets_oriented(oriented)._jdf.queryExecution().executedPlan().toString()
    # once to the lower end, and once with the lists to the higher one
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 2


def test_degrees_and_triangles_of_vertices_with_repeated_edges(spark):
    pairs = random_pairs(6) + [(0, i) for i in range(1, 60)]
    found = triangles.vertex_triangle_counts(graph.edge_pairs(edges_df(spark, pairs * 2)), limits=TINY_LIMITS).collect()
    around = {}
    for u, v in pairs:
        if u != v and None not in (u, v):
            around.setdefault(u, set()).add(v)
            around.setdefault(v, set()).add(u)
    closed = {v: sum(b in around[a] for a, b in itertools.combinations(near, 2)) for v, near in around.items()}
    assert {r["vertex"]: (r["triangles"], r["degree"]) for r in found} == {v: (closed[v], len(around[v])) for v in around}


def test_forward_lists_travel_once_to_each_block(spark):
    pairs = graph.edge_pairs(edges_df(spark, random_pairs(4)))
    oriented = triangles.orient_edges_by_hubs(pairs)
    lists = triangles.forward_lists(oriented).count()
    for edges, most in ((1 << 20, lists), (30, lists * 8)):
        limits = triangles.SkewLimits(block_edges=edges, block_share=1)
        blocks = triangles.vertex_blocks(pairs, limits=limits)
        assert lists <= triangles.dealt_lists(oriented, limits=limits, blocks=blocks).count() <= most
        assert total(triangles.count_triangles(pairs, limits=limits)) == brute_force(random_pairs(4))


def test_edge_parts_are_shuffled_once(spark):
    canon = graph.edge_pairs(edges_df(spark, random_pairs(3)))
    df = estimates.triangle_estimates(canon, canon.select("graph_id").distinct(), parts=2)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # edges by their lower end, and lists by block
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "label#" in line]) == 2
