"""Triangle analyses of the ``graph_edges`` table.

``graph_edges`` holds the raw edge records of many undirected graphs
(``graph_id, src, dst``): repeats, both directions, self-loops and missing
ends included.  Every job here reduces a graph to its canonical edges first
and reports per graph.  Colourings use the ``hash_draws`` table: run ``j``
uses draw ``j``, so every estimate is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PARTITION_SEED, load_draws
from trisketch.functions.medians import upper_median
from trisketch.operators import cohesion, coloring, estimates, graph, partition, triangles, wedges
from trisketch.plans.output import job_dir, write_table
from trisketch.session import fit_shuffles
from trisketch.sources.item_lines import table_source
from trisketch.sources.tables import GRAPH_EDGES, read_table, table_path
from trisketch.streaming.edge_sample import sample_edges_stream, triangle_estimates

#: Standard parameters of the triangle analyses.
COLORS = 4
RUNS = 5
PARTS = 4
SWEEP_COLORS = (1, 2, 4, 8, 16)
HUBS = 10
#: Wedges drawn from each graph, and edges of each graph kept from a stream.
WEDGES = 10_000
SAMPLED_EDGES = 50_000
#: Input files that one micro-batch reads at most, unless this makes more than ``BATCHES``.
FILES_PER_BATCH = 64
BATCHES = 8
REPORT_METHODS = ("colors", "partitions", "exact")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = read_table(spark, data_dir, "graph_edges")
    fit_shuffles(spark, edges.count())
    return edges


def _draws(spark: SparkSession, data_dir: str, count: int):
    return load_draws(spark, read_table(spark, data_dir, "hash_draws"), count)


def _canon(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    edges = _edges(spark, data_dir)
    return edges, graph.canonical_edges(edges)


def _pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    edges = _edges(spark, data_dir)
    return edges, graph.edge_pairs(edges)


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per graph as loaded: ``graph_id, n_records, n_edges``."""
    return graph.edge_count(_edges(spark, data_dir))


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simple undirected graph of every graph, written as a table:
    ``graph_id, src, dst`` with ``src < dst``."""
    _, canon = _canon(spark, data_dir)
    return write_table(canon, f"{job_dir(spark, 'canonical_edges')}/edges")


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex's sorted distinct neighbours: ``graph_id, vertex, neighbors``."""
    _, canon = _canon(spark, data_dir)
    return graph.adjacency_lists(canon)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``graph_id, vertex, degree`` in the simple graph."""
    _, canon = _canon(spark, data_dir)
    return graph.vertex_degrees(canon)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """``graph_id, degree, n_vertices``: how many vertices have each degree."""
    _, canon = _canon(spark, data_dir)
    return graph.degree_distribution(graph.vertex_degrees(canon))


def hub_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-degree vertices per graph: ``graph_id, rank, vertex, degree``."""
    _, canon = _canon(spark, data_dir)
    return graph.hub_vertices(graph.vertex_degrees(canon), HUBS)


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-graph record, null-end, self-loop, edge, vertex and degree counts."""
    return graph.graph_profile(_edges(spark, data_dir))


def vertex_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour of every vertex under draw 0 with four colours."""
    _, canon = _canon(spark, data_dir)
    (draw,) = _draws(spark, data_dir, 1)
    return coloring.vertex_colors(canon, draw, COLORS)


def monochrome_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical edges whose ends share their draw-0 colour, with that colour."""
    _, canon = _canon(spark, data_dir)
    (draw,) = _draws(spark, data_dir, 1)
    return coloring.monochrome_edges(canon, draw, COLORS)


def _exact(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    counts = triangles.count_triangles(pairs)
    return graph.graph_ids(edges).join(counts, "graph_id", "left").select(
        "graph_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact triangles per graph, 0 for graphs without any."""
    edges, pairs = _pairs(spark, data_dir)
    return _exact(edges, pairs)


def triangle_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every triangle once, vertices ascending, written as a table."""
    _, pairs = _pairs(spark, data_dir)
    return write_table(triangles.list_triangles(pairs), f"{job_dir(spark, 'triangle_listing')}/triangles")


def vertex_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through every vertex (0 allowed)."""
    _, pairs = _pairs(spark, data_dir)
    return triangles.vertex_triangle_counts(pairs).select("graph_id", "vertex", "triangles")


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each vertex's neighbour pairs that are joined; NULL below degree 2."""
    _, pairs = _pairs(spark, data_dir)
    v = triangles.vertex_triangle_counts(pairs)
    pairs = F.col("degree").cast("double") * (F.col("degree") - 1) / 2
    return v.select(
        "graph_id",
        "vertex",
        "degree",
        "triangles",
        F.when(F.col("degree") >= 2, F.col("triangles").cast("double") / pairs).alias("coefficient"),
    )


def graph_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed wedges over all wedges: ``graph_id, triangles, wedges, transitivity``."""
    edges, pairs = _pairs(spark, data_dir)
    found = triangles.vertex_triangle_counts(pairs).groupBy("graph_id").agg(
        F.expr("sum(triangles) div 3").alias("triangles"),
        F.sum(F.expr("CAST(degree AS DECIMAL(19, 0)) * (degree - 1) / 2")).cast("bigint").alias("wedges"),
    )
    return graph.graph_ids(edges).join(found, "graph_id", "left").select(
        "graph_id",
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
        F.coalesce("wedges", F.lit(0)).cast("bigint").alias("wedges"),
        F.when(F.col("wedges") > 0, 3.0 * F.col("triangles") / F.col("wedges")).alias("transitivity"),
    )


def triangle_count_by_degree_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where hub skew puts the work: ``graph_id, min_degree, n_vertices,
    wedges, triangles`` by the degree band (a power of two) of the
    lowest-ranked vertex of each wedge and triangle."""
    _, canon = _canon(spark, data_dir)

    def band(degree: str) -> F.Column:
        return F.expr(f"shiftleft(CAST(1 AS BIGINT), length(bin({degree})) - 1)").alias("min_degree")

    ranked = triangles.meeting_lists(triangles.orient_edges(canon), blocks=triangles.vertex_blocks(canon)).where("is_edge")
    work = ranked.groupBy("graph_id", band("d_u")).agg(F.sum("n").alias("wedges"), F.sum(F.size("common")).alias("triangles"))
    # filtered as where edges meet their degrees, so that both share one count
    degrees = graph.vertex_degrees(canon).where("graph_id IS NOT NULL AND vertex IS NOT NULL")
    vertices = degrees.groupBy("graph_id", band("degree")).agg(F.count(F.lit(1)).alias("n_vertices"))
    return vertices.join(work, ["graph_id", "min_degree"], "left").select(
        "graph_id", "min_degree", "n_vertices", F.coalesce("wedges", F.lit(0)).alias("wedges"), F.coalesce("triangles", F.lit(0)).alias("triangles")
    )


def edge_triangle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles containing each canonical edge (0 allowed)."""
    _, pairs = _pairs(spark, data_dir)
    return triangles.edge_triangle_support(pairs)


def triangle_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangle estimates from 10,000 sampled wedges per graph, with 95% confidence
    intervals: ``graph_id, wedges, sampled, closed, estimate, low, high``."""
    edges, canon = _canon(spark, data_dir)
    return wedges.sampled_triangles(edges, canon, WEDGES, DEFAULT_PARTITION_SEED, job_dir(spark, "triangle_confidence_intervals"))


def edge_stream_triangles(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """``graph_id, estimate`` from the edge table read as a stream, with at most
    50,000 edges of each graph as state."""
    stored = _edges(spark, data_dir)  # fits the shuffles, which a stream can't change once begun
    # each micro-batch writes the whole sample, so their number must not grow with the table
    files = max(FILES_PER_BATCH, -(-len(stored.inputFiles()) // BATCHES))
    out = job_dir(spark, "edge_stream_triangles", run)
    edges = table_source(spark, table_path(data_dir, "graph_edges"), GRAPH_EDGES, files)
    sample_edges_stream(spark, edges, f"{out}/state", f"{out}/checkpoint", SAMPLED_EDGES, DEFAULT_PARTITION_SEED)
    return triangle_estimates(spark, f"{out}/state")


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest k-core that each vertex belongs to: ``graph_id, vertex, core``."""
    _, canon = _canon(spark, data_dir)
    return cohesion.core_numbers(canon, job_dir(spark, "core_numbers"))


def truss_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest k-truss that each edge belongs to: ``graph_id, src, dst, trussness``."""
    _, canon = _canon(spark, data_dir)
    return cohesion.trussness(canon, job_dir(spark, "truss_decomposition"))


def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping communities of every graph, as groups of edges that hang together
    through triangles: ``graph_id, src, dst, community_src, community_dst``."""
    _, canon = _canon(spark, data_dir)
    return cohesion.triangle_communities(canon, job_dir(spark, "triangle_communities"))


def triangles_per_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles inside each draw-0 colour class of every graph."""
    _, pairs = _pairs(spark, data_dir)
    (draw,) = _draws(spark, data_dir, 1)
    return coloring.triangles_per_color(pairs, draw, COLORS)


def approx_triangles_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """16 × the draw-0 monochromatic triangles, per graph."""
    edges, pairs = _pairs(spark, data_dir)
    (draw,) = _draws(spark, data_dir, 1)
    return coloring.approx_triangles_by_color(pairs, graph.graph_ids(edges), draw, COLORS)


def _run_list(draws, colors: int) -> list:
    return [(colors, j, d) for j, d in enumerate(draws)]


def _color_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, pairs = _pairs(spark, data_dir)
    runs = _run_list(_draws(spark, data_dir, RUNS), COLORS)
    return estimates.triangle_estimates(pairs, graph.graph_ids(edges), runs)


def color_estimate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colour estimate of every graph under each of five draws."""
    return _color_runs(spark, data_dir).select("graph_id", "run", "estimate")


def median_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper median of the five colour estimates: ``graph_id, runs, estimate``."""
    return coloring.median_estimates(_color_runs(spark, data_dir))


def triangles_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles inside each of four random edge parts."""
    _, pairs = _pairs(spark, data_dir)
    return partition.triangles_per_partition(pairs, PARTS, DEFAULT_PARTITION_SEED)


def approx_triangles_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """16 × the triangles inside parts, per graph."""
    edges, pairs = _pairs(spark, data_dir)
    est = estimates.triangle_estimates(pairs, graph.graph_ids(edges), parts=PARTS, seed=DEFAULT_PARTITION_SEED)
    return est.select("graph_id", "estimate")


def edges_by_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each canonical edge copied to its four colour-triple sub-graphs."""
    _, canon = _canon(spark, data_dir)
    (draw,) = _draws(spark, data_dir, 1)
    return coloring.edges_by_color_triple(canon, draw, COLORS)


def triangles_per_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles owned by each sorted colour triple (draw 0, four colours)."""
    _, pairs = _pairs(spark, data_dir)
    (draw,) = _draws(spark, data_dir, 1)
    return coloring.triangles_per_color_triple(pairs, draw, COLORS)


def exact_triangles_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact triangles per graph as the sum over colour triples."""
    edges, pairs = _pairs(spark, data_dir)
    (draw,) = _draws(spark, data_dir, 1)
    sums = coloring.triangles_per_color_triple(pairs, draw, COLORS).groupBy("graph_id").agg(F.sum("triangles").alias("t"))
    return graph.graph_ids(edges).join(sums, "graph_id", "left").select(
        "graph_id", F.coalesce("t", F.lit(0)).cast("bigint").alias("triangles")
    )


def check_report_parameters(methods, colors: int, repetitions: int) -> None:
    """Reject unknown methods and counts below 1 before any data is read."""
    unknown = [m for m in methods if m not in REPORT_METHODS]
    if unknown or not methods:
        raise ValueError(f"unknown triangle methods {unknown}; choose from {REPORT_METHODS}")
    if colors < 1 or repetitions < 1:
        raise ValueError("colors and repetitions must be at least 1")


def triangle_results(
    edges: DataFrame,
    hash_draws: DataFrame,
    methods=REPORT_METHODS,
    colors: int = COLORS,
    repetitions: int = RUNS,
    seed: int = DEFAULT_PARTITION_SEED,
    by=("graph_id",),
) -> DataFrame:
    """One row per graph and method: ``by…, method, n_edges, colors,
    repetitions, triangles``.

    ``colors`` is the upper median of ``repetitions`` colour estimates,
    ``partitions`` the edge-partition estimate with ``colors`` parts and
    ``exact`` the exact count; ``n_edges`` counts records with both ends.
    """
    check_report_parameters(methods, colors, repetitions)
    by = list(by)
    pairs = graph.edge_pairs(edges, by)
    counts = graph.edge_count(edges, by).select(*by, "n_edges")
    graphs = counts.select(*by)
    runs = _run_list(load_draws(edges.sparkSession, hash_draws, repetitions), colors) if "colors" in methods else []
    parts = colors if "partitions" in methods else None
    est = estimates.triangle_estimates(pairs, graphs, runs, parts, "exact" in methods, seed, by)
    per_method = est.groupBy(*by, "method").agg(
        F.count(F.lit(1)).cast("int").alias("repetitions"), upper_median(F.collect_list("estimate")).alias("triangles")
    )
    return per_method.join(counts, by).select(
        *by,
        "method",
        "n_edges",
        F.lit(colors).cast("int").alias("colors"),
        "repetitions",
        F.col("triangles").cast("bigint").alias("triangles"),
    )


def triangle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour, partition and exact results side by side, written as a table."""
    check_report_parameters(REPORT_METHODS, COLORS, RUNS)
    edges = _edges(spark, data_dir)
    report = triangle_results(edges, read_table(spark, data_dir, "hash_draws"))
    return write_table(report, f"{job_dir(spark, 'triangle_report')}/report")


def _rel_error(est: str) -> F.Column:
    return F.when(F.col("triangles") != 0, F.abs(F.col(est) - F.col("triangles")) / F.col("triangles"))


def triangle_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour (run 0), median-of-five and partition estimates against the
    exact count, with relative errors (NULL when there is no triangle)."""
    edges, pairs = _pairs(spark, data_dir)
    runs = _run_list(_draws(spark, data_dir, RUNS), COLORS)
    est = estimates.triangle_estimates(pairs, graph.graph_ids(edges), runs, PARTS, exact=True)
    wide = est.groupBy("graph_id").agg(
        F.max(F.when(F.col("method") == "exact", F.col("estimate"))).alias("triangles"),
        F.max(F.when((F.col("method") == "colors") & (F.col("run") == 0), F.col("estimate"))).alias("color_estimate"),
        upper_median(F.collect_list(F.when(F.col("method") == "colors", F.col("estimate")))).alias("median_estimate"),
        F.max(F.when(F.col("method") == "partitions", F.col("estimate"))).alias("partition_estimate"),
    )
    return wide.select(
        "graph_id",
        "triangles",
        "color_estimate",
        "median_estimate",
        "partition_estimate",
        _rel_error("color_estimate").alias("color_rel_error"),
        _rel_error("median_estimate").alias("median_rel_error"),
        _rel_error("partition_estimate").alias("partition_rel_error"),
    )


def color_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-0 and median-of-five colour estimates for 1, 2, 4, 8 and 16 colours.

    One colour keeps every edge, so that estimate is the exact count; since
    the exact pass enumerates every triangle anyway, all twenty colourings
    with more colours are counted on its triangles in the same pass."""
    edges, pairs = _pairs(spark, data_dir)
    draws = _draws(spark, data_dir, RUNS)
    runs = [(c, j, d) for c in SWEEP_COLORS if c > 1 for j, d in enumerate(draws)]
    est = estimates.triangle_estimates(pairs, graph.graph_ids(edges), runs, exact=True)
    est = est.select("graph_id", F.when(F.col("method") == "exact", F.lit(1)).otherwise(F.col("colors")).alias("colors"), "run", "estimate")
    summary = est.groupBy("graph_id", "colors").agg(
        F.max(F.when(F.col("run") == 0, F.col("estimate"))).alias("estimate"),
        F.when(F.col("colors") == 1, F.max("estimate")).otherwise(upper_median(F.collect_list("estimate"))).alias("median_estimate"),
    )
    return summary.select("graph_id", F.col("colors").cast("int").alias("colors"), "estimate", "median_estimate")


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """A triangle count per graph whose error is bounded on every run.

    Sampling estimates (colours, edge parts) only bound their error in
    expectation, and a stated bound must hold for every graph on every run,
    so this uses the degree-ordered exact counter, which is also the fastest
    plan measured here; the result is reported as DOUBLE like an estimate.
    """
    edges, pairs = _pairs(spark, data_dir)
    return _exact(edges, pairs).select("graph_id", F.col("triangles").cast("double").alias("estimate"))
