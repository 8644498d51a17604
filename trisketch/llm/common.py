"""Helpers shared by the text operators: word splitting and stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.session import run_dir

#: Bytes of a folded text: A-Z in lower case, every other ASCII character that
#: is no letter or digit as a space, bytes of other characters unchanged.
_FOLDED = bytes(
    b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256)
)

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of characters between white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters and digits (any non-ASCII character counts as a letter),
    with A-Z in lower case."""
    return (text or "").encode().translate(_FOLDED).split()


def plain_words_column(text: Column) -> Column:
    """``plain_words`` as a column expression; a NULL text has no words."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def text_slices(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices whose ``text`` columns hold at most
    ``max_bytes``, or one row if its text is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0)
        ends = pc.cumulative_sum(pc.cast(sizes, pa.int64())).to_numpy()
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the cluster's shared folder and reads it back: its rows
    are then computed once and survive the loss of any executor."""
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
