"""Analyses of edge-list files stored as a table of lines.

``edge_lines`` holds the raw text of edge-list files, one row per line
(``file_name, line_no, line``); each file is one graph.  Lines are parsed
with the strict integer rule; bad lines are set aside in a quarantine table
with their file, line number and reason, and the edges are counted per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PARTITION_SEED, load_draws, random_draws
from trisketch.functions.medians import upper_median
from trisketch.operators import estimates, graph
from trisketch.operators.numbering import consecutive_numbers
from trisketch.plans.graphs import COLORS, REPORT_METHODS, RUNS, check_report_parameters, triangle_results
from trisketch.plans.output import job_dir, write_table
from trisketch.sources.edge_text import bad_lines, edge_records, file_line_stats, parse_edge_lines
from trisketch.sources.tables import read_table

FILE = ("file_name",)
#: Vertices that 32-bit ids from 0 can number.
MAX_VERTICES = 1 << 31


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_edge_lines(read_table(spark, data_dir, "edge_lines"))


def load_edge_files(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse every line once and store three tables under ``out``:
    ``quarantine`` (bad lines with file, line number and reason), ``edges``
    (typed edge records) and ``files`` (per-file line counts).  Returns the
    stored edge and file tables; later work reads these, not the raw text.

    Only a slim projection of the parsed lines is stored between the writes
    (a bad line's text, never a good one's), so long attribute lists and
    binary junk are read once."""
    parsed = _parsed(spark, data_dir).select(
        "file_name", "line_no", "src", "dst", "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    )
    slim = write_table(parsed, f"{out}/parsed")
    write_table(bad_lines(slim), f"{out}/quarantine")
    edges = write_table(edge_records(slim), f"{out}/edges")
    files = write_table(file_line_stats(slim), f"{out}/files")
    return edges, files


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edge records ``file_name, line_no, src, dst`` of every edge line.

    Bad lines go to a quarantine table next to the edge table; both are
    written, and the stored edge table is returned."""
    edges, _ = load_edge_files(spark, data_dir, job_dir(spark, "read_edges"))
    return edges


def edge_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that is not an edge, with its reason."""
    return bad_lines(_parsed(spark, data_dir))


def strict_edge_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which files a strict loader (one bad line fails the file) accepts."""
    stats = file_line_stats(_parsed(spark, data_dir))
    return stats.select(
        "file_name", "n_lines", "n_bad", (F.col("n_bad") == 0).alias("accepted"), "first_bad_line"
    )


def edge_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, bad lines, edges, self-loops, simple edges, vertices and largest
    degree of every file."""
    parsed = _parsed(spark, data_dir)
    stats = file_line_stats(parsed)
    canon = graph.canonical_edges(edge_records(parsed), FILE)
    n_canon = canon.groupBy(*FILE).agg(F.count(F.lit(1)).alias("n_canonical"))
    deg = graph.vertex_degrees(canon, FILE).groupBy(*FILE).agg(
        F.count(F.lit(1)).alias("n_vertices"), F.max("degree").alias("max_degree")
    )
    return stats.join(n_canon, "file_name", "left").join(deg, "file_name", "left").select(
        "file_name",
        "n_lines",
        "n_bad",
        "n_edges",
        "n_self_loops",
        F.coalesce("n_canonical", F.lit(0)).alias("n_canonical"),
        F.coalesce("n_vertices", F.lit(0)).alias("n_vertices"),
        F.coalesce("max_degree", F.lit(0)).alias("max_degree"),
    )


def _file_results(spark: SparkSession, data_dir: str, name: str, methods, colors: int, repetitions: int) -> DataFrame:
    """Check parameters, parse once (quarantining bad lines), and compute the
    chosen triangle results per file; every file gets a row, even one
    without a single edge."""
    check_report_parameters(methods, colors, repetitions)
    out = job_dir(spark, name)
    edges, files = load_edge_files(spark, data_dir, out)
    results = triangle_results(edges.select("file_name", "src", "dst"), read_table(spark, data_dir, "hash_draws"), methods, colors, repetitions, by=FILE)
    wide = results.groupBy(*FILE).pivot("method", list(methods)).agg(F.first("triangles"))
    return files.select("file_name", "n_edges").join(wide, "file_name", "left"), out


def edge_file_triangle_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: edge records, the median-of-five colour estimate and the
    edge-partition estimate (four colours, four parts), written as a table."""
    joined, out = _file_results(spark, data_dir, "edge_file_triangle_estimates", ("colors", "partitions"), COLORS, RUNS)
    report = joined.select(
        "file_name",
        "n_edges",
        F.coalesce("colors", F.lit(0)).cast("bigint").alias("color_estimate"),
        F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partition_estimate"),
    )
    return write_table(report, f"{out}/report")


def edge_file_color_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: edge records and the upper median of five colour estimates."""
    joined, out = _file_results(spark, data_dir, "edge_file_color_estimate", ("colors",), COLORS, RUNS)
    report = joined.select(
        "file_name",
        "n_edges",
        F.lit(COLORS).cast("int").alias("colors"),
        F.lit(RUNS).cast("int").alias("repetitions"),
        F.coalesce("colors", F.lit(0)).cast("bigint").alias("estimate"),
    )
    return write_table(report, f"{out}/report")


def edge_text_triangles(spark: SparkSession, path: str, colors: int = COLORS, repetitions: int = RUNS, seed: int = DEFAULT_PARTITION_SEED) -> DataFrame:
    """Triangles of one graph kept as edge-list text, a file or a folder of
    files: one row with ``n_edges`` (edge lines), the ``draws`` of the vertex
    colourings, their ``estimates``, the upper median of these, the estimate by
    edge parts and the exact count.

    ``seed`` fixes the draws and the parts.  Bad lines go to a quarantine table
    beside the stored report; text without any edge gives zeros."""
    check_report_parameters(REPORT_METHODS, colors, repetitions)
    draws = load_draws(spark, random_draws(spark, repetitions, seed), repetitions)
    out = job_dir(spark, "edge_text_triangles")
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    parsed = parse_edge_lines(lines)
    write_table(bad_lines(parsed, keep=("file_name",)), f"{out}/quarantine")
    edges = write_table(edge_records(parsed, keep=()).select(F.lit(0).cast("bigint").alias("graph_id"), "src", "dst"), f"{out}/edges")

    runs = [(colors, j, d) for j, d in enumerate(draws)]
    whole = spark.range(1).select(F.col("id").alias("graph_id"))
    found = estimates.triangle_estimates(graph.edge_pairs(edges), whole, runs, colors, True, seed)

    def of(method: str) -> Column:
        return F.max(F.when(F.col("method") == method, F.col("estimate")))

    by_run = F.array_sort(F.collect_list(F.when(F.col("method") == "colors", F.struct("run", "estimate"))))
    report = found.agg(
        F.transform(by_run, lambda r: r["estimate"]).alias("estimates"),
        of("partitions").alias("partition_estimate"),
        of("exact").alias("triangles"),
    ).select(
        edges.agg(F.count(F.lit(1))).scalar().alias("n_edges"),
        F.array(*[F.struct(F.lit(d.a1).cast("bigint").alias("a"), F.lit(d.b1).cast("bigint").alias("b")) for d in draws]).alias("draws"),
        "estimates",
        upper_median(F.col("estimates")).alias("color_estimate"),
        "partition_estimate",
        "triangles",
    )
    return write_table(report, f"{out}/report")


def edge_file_exact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: edge records and the exact triangle count."""
    joined, out = _file_results(spark, data_dir, "edge_file_exact_triangles", ("exact",), COLORS, 1)
    report = joined.select(
        "file_name", "n_edges", F.coalesce("exact", F.lit(0)).cast("bigint").alias("triangles")
    )
    return write_table(report, f"{out}/report")


def compact_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean edge files with vertices numbered 0, 1, 2, … in the order of their ids,
    for loaders that take only 32-bit ids: ``file_name, src, dst, src_id, dst_id``
    with one row per canonical edge, the new numbers first.

    Stored beside that table are each file's edges as text lines ``src,dst`` (in
    ``text``, a folder for each file), the ``vertices`` with numbers and ids, the
    ``quarantine`` of bad lines, and in ``too_large`` the files with more vertices
    than such ids allow."""
    out = job_dir(spark, "compact_edge_files")
    edges, _ = load_edge_files(spark, data_dir, out)
    canon = write_table(graph.canonical_edges(edges, FILE), f"{out}/canonical")
    ends = canon.select(*FILE, F.explode(F.array("src", "dst")).alias("vertex_id")).distinct()
    vertices = write_table(consecutive_numbers(ends, FILE, "vertex_id", out), f"{out}/vertices")
    sizes = vertices.groupBy(*FILE).agg(F.count(F.lit(1)).alias("n_vertices"))
    write_table(sizes.where(F.col("n_vertices") > MAX_VERTICES), f"{out}/too_large")

    compact = canon.select(*FILE, F.col("src").alias("src_id"), F.col("dst").alias("dst_id"))
    for end in ("src", "dst"):
        compact = compact.join(vertices.select(*FILE, F.col("vertex_id").alias(f"{end}_id"), F.col("number").alias(end)), [*FILE, f"{end}_id"])
    compact = write_table(compact.select(*FILE, "src", "dst", "src_id", "dst_id"), f"{out}/compact")
    compact.select(*FILE, F.concat_ws(",", "src", "dst").alias("value")).write.partitionBy(*FILE).text(f"{out}/text")
    return compact
