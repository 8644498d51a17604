"""Triangles of a graph kept as edge-list text files."""

import itertools

import pytest
from pyspark.sql import functions as F

from trisketch.functions.hashing import edge_part, random_draws
from trisketch.plans.edge_files import edge_text_triangles


def test_text_folder_is_one_graph(spark, tmp_path):
    # made-up files: a complete graph on eight vertices, with bad lines, a reversed edge and every line end
    pairs = list(itertools.combinations(range(1, 9), 2))
    (tmp_path / "a.txt").write_bytes("".join(f"{u},{v}\n" for u, v in pairs[:15]).encode() + b"# note\n\n3,3\r\n")
    (tmp_path / "b.txt").write_bytes("".join(f" {v} ,{u},0.5\r" for u, v in pairs[14:]).encode() + b"x,1")
    row = edge_text_triangles(spark, str(tmp_path), colors=2, repetitions=3, seed=9).first()

    assert row.n_edges == len(pairs) + 2 and row.triangles == 56
    drawn = [(r.a1, r.b1) for r in random_draws(spark, 3, 9).orderBy("draw_id").collect()]
    assert [tuple(d) for d in row.draws] == drawn

    def same_colour(a, b, t):
        return len({(a * v + b) % 8191 % 2 for v in t}) == 1

    triples = list(itertools.combinations(range(1, 9), 3))
    assert row.estimates == [4 * sum(same_colour(a, b, t) for t in triples) for a, b in drawn]
    assert row.color_estimate == sorted(row.estimates)[1]
    edges = spark.createDataFrame(pairs, "u BIGINT, v BIGINT")
    part = {(r.u, r.v): r.p for r in edges.select("u", "v", edge_part(F.col("u"), F.col("v"), 2, 9).alias("p")).collect()}
    assert row.partition_estimate == 4 * sum(part[a, b] == part[a, c] == part[b, c] for a, b, c in triples)


def test_text_without_edges_gives_zeros(spark, tmp_path):
    (tmp_path / "a.txt").write_text("nothing here\n")
    row = edge_text_triangles(spark, str(tmp_path)).first()
    assert (row.n_edges, row.triangles, row.color_estimate, row.estimates) == (0, 0, 0, [0] * 5)


def test_parameters_are_checked_before_reading(spark):
    with pytest.raises(ValueError):
        edge_text_triangles(spark, "no such folder", colors=0)
