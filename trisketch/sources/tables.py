"""Typed readers for the Parquet tables the jobs consume.

Each table is read with a fixed schema, so a file with a drifted schema fails
loudly instead of being silently re-inferred, and only the columns a job
selects are read from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRAPH_EDGES = T.StructType(
    [
        T.StructField("graph_id", T.LongType()),
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
    ]
)

EDGE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ITEM_STREAM = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

COLLECTOR_SKETCHES = T.StructType(
    [
        T.StructField("collector_id", T.LongType()),
        T.StructField("interval_start", T.TimestampType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("counter", T.LongType()),
        T.StructField("mass", T.LongType()),
    ]
)

COLLECTOR_ITEMS = T.StructType(
    [
        T.StructField("collector_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("item", T.LongType()),
    ]
)

HASH_DRAWS = T.StructType(
    [
        T.StructField("draw_id", T.IntegerType()),
        T.StructField("a1", T.LongType()),
        T.StructField("b1", T.LongType()),
        T.StructField("a2", T.LongType()),
        T.StructField("b2", T.LongType()),
    ]
)

SCHEMAS = {
    "graph_edges": GRAPH_EDGES,
    "edge_lines": EDGE_LINES,
    "item_stream": ITEM_STREAM,
    "collector_sketches": COLLECTOR_SKETCHES,
    "collector_items": COLLECTOR_ITEMS,
    "hash_draws": HASH_DRAWS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
