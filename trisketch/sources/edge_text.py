"""Edge-list text: one ``u,v`` line per edge, one file per graph.

A line is an edge when, split at commas, its first two fields are 64-bit
decimal integers (see :mod:`trisketch.functions.parsing`); later fields, such
as weights or attribute lists, are ignored.  Every other line is bad and is
classified as ``blank`` (nothing but white space), ``fields`` (no comma) or
``number`` (a field that is not a 64-bit integer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.parsing import evaluate_once, strict_long, trim_ws

ON_BAD = ("fail", "drop")


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``src``, ``dst`` and ``reason`` to raw lines (``line`` column).

    ``reason`` is NULL for an edge; for a bad line ``src`` and ``dst`` are
    NULL.  ``split`` stops after the second comma, so a multi-kilobyte
    attribute list or binary junk after it is never split."""
    fields = F.split(F.col("line"), ",", 3)
    parsed = evaluate_once(lines, _u=strict_long(fields[0]), _v=strict_long(F.try_element_at(fields, F.lit(2))))
    is_edge = F.col("_u").isNotNull() & F.col("_v").isNotNull()
    reason = (
        F.when(is_edge, F.lit(None).cast("string"))
        .when(trim_ws(F.col("line")) == "", F.lit("blank"))
        .when(~F.col("line").contains(","), F.lit("fields"))
        .otherwise(F.lit("number"))
    )
    return parsed.select(
        *lines.columns,
        F.when(is_edge, F.col("_u")).alias("src"),
        F.when(is_edge, F.col("_v")).alias("dst"),
        reason.alias("reason"),
    )


def edge_records(parsed: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """The edge lines as typed records: ``keep…, src, dst``."""
    return parsed.where(F.col("reason").isNull()).select(*keep, "src", "dst")


def bad_lines(parsed: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """The lines that are not edges: ``keep…, line, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")


def file_line_stats(parsed: DataFrame) -> DataFrame:
    """Per file: ``n_lines, n_bad, n_edges, n_self_loops, first_bad_line``."""
    bad = F.col("reason").isNotNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(bad).alias("n_bad"),
        F.count_if(~bad).alias("n_edges"),
        F.count_if(~bad & (F.col("src") == F.col("dst"))).alias("n_self_loops"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
    )


def read_edge_text(spark: SparkSession, path: str, on_bad: str = "fail") -> DataFrame:
    """Read edge-list text files into ``file_name, src, dst``.

    ``on_bad="fail"`` stops the job at the first bad line, as a strict loader
    does; ``"drop"`` skips bad lines.  Line numbers are not kept: to trace bad
    lines, load the text as a ``file_name, line_no, line`` table and use
    :func:`parse_edge_lines`.
    """
    if on_bad not in ON_BAD:
        raise ValueError(f"on_bad must be one of {ON_BAD}")
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    parsed = parse_edge_lines(lines)
    if on_bad == "fail":
        checked = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("bad edge line ("), F.col("reason"), F.lit(") in "), F.col("file_name"))),
        )
        parsed = parsed.select("*", checked.alias("_check")).where(F.col("_check").isNull() | F.col("reason").isNull())
        return parsed.select("file_name", "src", "dst")
    return edge_records(parsed, keep=("file_name",))
