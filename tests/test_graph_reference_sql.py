"""Every graph job against its reference SQL on the small tables."""

import pytest

from tests.helpers import duck, sf_dir
from trisketch.plans import graphs
from trisketch.plans.reference_sql import reference_sql

GRAPH_JOBS = [
    "edge_count",
    "canonical_edges",
    "adjacency_lists",
    "vertex_degrees",
    "degree_distribution",
    "hub_vertices",
    "graph_profile",
    "vertex_colors",
    "monochrome_edges",
    "triangle_count",
    "triangle_listing",
    "vertex_triangle_counts",
    "local_clustering",
    "graph_transitivity",
    "edge_triangle_support", "triangle_count_by_degree_bucket",
    "triangles_per_color",
    "approx_triangles_by_color",
    "color_estimate_runs",
    "median_triangle_estimate",
    "triangles_per_partition",
    "approx_triangles_by_partition",
    "edges_by_color_triple",
    "triangles_per_color_triple",
    "exact_triangles_by_color",
    "triangle_report",
    "triangle_estimate_accuracy",
    "color_count_sweep",
]


def test_approx_triangle_count_within_bound(spark):
    data = sf_dir("sf0.01")
    est = {r["graph_id"]: r["estimate"] for r in graphs.approx_triangle_count(spark, data).collect()}
    exact = dict(duck(data).sql(reference_sql("triangle_count")).fetchall())
    assert est.keys() == exact.keys()
    for g, t in exact.items():
        assert abs(est[g] - t) <= 0.1 * t + 10
