"""Item streams: text lines that should each carry one 64-bit integer.

Lines arrive in receiver micro-batches (``batch_id``) with an arrival time.
A line carries an item when, trimmed of space, tab, CR and LF, it is a signed
64-bit decimal integer; other rows are set aside with a reason: ``null`` (no
line), ``blank`` (only white space) or ``not_integer`` (anything else,
including values beyond 64 bits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trisketch.functions.parsing import evaluate_once, strict_long, trim_ws
from trisketch.sources.tables import ITEM_STREAM


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Add ``item`` (BIGINT or NULL) and ``reason`` (NULL when there is an
    item).  Works on batch and streaming DataFrames alike."""
    parsed = evaluate_once(lines, item=strict_long(F.col("line")))
    reason = (
        F.when(F.col("item").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("line").isNull(), F.lit("null"))
        .when(trim_ws(F.col("line")) == "", F.lit("blank"))
        .otherwise(F.lit("not_integer"))
    )
    return parsed.select(*lines.columns, "item", reason.alias("reason"))


def _as_glob(path: str) -> str:
    """Turn ``.../name`` into the glob ``.../{name}``, which the streaming
    file source accepts for a single file as well as for a folder of files."""
    path = path.rstrip("/")
    head, _, tail = path.rpartition("/")
    return f"{head}/{{{tail}}}" if tail and "{" not in tail else path


def table_source(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet rows under ``path`` with a fixed schema; new files are
    picked up as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))


def item_stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream received lines (``batch_id, received_at, line``)."""
    return table_source(spark, path, ITEM_STREAM, max_files_per_trigger)


def text_item_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of the text files that arrive in ``folder``, as
    ``batch_id, received_at, line``.  Lines end at CR, LF or CRLF.  The files
    carry no batch number, so ``batch_id`` is left NULL and filled in with the
    micro-batch id when each batch is processed."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("timestamp").alias("received_at"), F.col("value").alias("line")
    )


def socket_item_source(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream text lines from a TCP socket, as ``batch_id, received_at,
    line``.  The socket carries no batch number, so ``batch_id`` is left NULL
    and filled in with the micro-batch id when each batch is processed.  The
    socket source cannot replay data after a failure; use a file or message
    queue source where a restart must see every line."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).option("includeTimestamp", True).load()
    return raw.select(
        F.lit(None).cast("bigint").alias("batch_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("line"),
    )
