"""Token ids of a corpus as Parquet files made for partial reads.

The files hold one row a document in ascending order of its id, so each row
group and each page spans a narrow range of ids.  Token ids are a list column
with dictionary encoding; ids, lengths and offsets are delta encoded.  Row groups
and pages have set sizes and Parquet's page index, so a reader of some documents
skips the pages of all others, and one that needs only lengths or offsets reads
no token ids.

``start`` counts the tokens of all documents before a document.  A file knows
only those before it in the file; a small table with one row a file, ``parts``,
holds the rest.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trisketch.llm.common import text_slices
from trisketch.session import run_dir

#: Bytes of a row group and of a page, and rows of a page at most.
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1_000
#: Characters of words that a tokenizer remembers before it starts afresh.
REMEMBERED = 8_000_000
#: Marks that may follow a word's last letter.
MARKS = ".,;:!?"
#: Bytes of text encoded at once, or one text if it is longer, and words that the
#: library gets in one call; both bound a worker's memory.
SLICE_BYTES = 2 << 20
CALL_WORDS = 10_000

FORMAT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    # without a dictionary, whole numbers are delta encoded
    **{f"parquet.enable.dictionary#{column}": "false" for column in ("doc_id", "part", "offset", "n_tokens")},
}


class WordEncoder:
    """Ids of whole texts as the tokenizers library gives them, without special
    tokens around a text, packed as little-endian 32-bit numbers.

    If the tokenizer drops white space and cuts punctuation off words, no token
    reaches across either: words are encoded once and remembered, and those with
    a mark at their end are put together.  Otherwise each text is encoded whole."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_file(tokenizer_file)
        one, two, text, *marks = self.of_library(["a", "b", " a, \nb", *MARKS])
        self.marks = dict(zip(MARKS, marks))
        self.cuts = text == one + self.marks[","] + two
        self.known: dict[str, bytes] = {}
        self.held = 0

    def of_library(self, texts: list[str]) -> list[bytes]:
        calls = (self.model.encode_batch_fast(list(some), add_special_tokens=False) for some in batched(texts, CALL_WORDS))
        return [array("i", one.ids).tobytes() for found in calls for one in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.cuts:
            return self.of_library(texts)
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*cut).difference(self.known)
        marked = {word for word in new if word[-1:] in self.marks and word[-2:-1].isascii() and word[-2:-1].isalpha()}
        plain = list((new - marked).union({word[:-1] for word in marked}.difference(self.known)))
        self.known.update(zip(plain, self.of_library(plain)))
        self.known.update((word, self.known[word[:-1]] + self.marks[word[-1]]) for word in marked)
        self.held += sum(map(len, plain)) + sum(map(len, marked))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]


@cache
def encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each tokenizer file and Python process."""
    return WordEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Writes the ids of each whole text, ended by ``end_id``, to ``path``/tokens
    and the first token of each file's documents to ``path``/parts.

    NULL texts count as empty: only the end id.  Documents without an id come
    first; rows with one id stay separate and follow each other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset, end = 0, end_id.to_bytes(4, "little")
        for batch in text_slices(batches, SLICE_BYTES):
            ids = encoder(tokenizer_file).encode([text or "" for text in batch["text"].to_pylist()])
            ends = np.cumsum([0, *(len(found) // 4 + 1 for found in ids)])
            packed = np.frombuffer(end.join([*ids, b""]), "<i4")
            columns = {"doc_id": batch["doc_id"], "part": batch["part"], "offset": pa.array(offset + ends[:-1]), "n_tokens": pa.array(np.diff(ends))}
            yield pa.RecordBatch.from_pydict(columns | {"token_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(packed))})
            offset += int(ends[-1])

    # equal ids are told apart by their texts, so that they need not share a file
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    rows.mapInArrow(encoded, f"doc_id {kind}, part int, offset bigint, n_tokens bigint, token_ids array<int>").write.options(**FORMAT).parquet(f"{path}/tokens")

    sizes = docs.sparkSession.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token")).coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids) of all documents.  Only the columns
    that are used are read, and only the pages that a filter on doc_id leaves."""
    parts = spark.read.parquet(f"{path}/parts")
    tokens = spark.read.parquet(f"{path}/tokens")
    return tokens.join(F.broadcast(parts), "part").select("doc_id", (F.col("first_token") + F.col("offset")).alias("start"), "n_tokens", "token_ids")


def token_window(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """(doc_id, start, token_ids): tokens ``first`` to ``last`` of the corpus, the
    latter excluded, with the documents that they belong to."""
    rows = read_token_files(spark, path).where((F.col("start") < last) & (F.col("start") + F.col("n_tokens") > first))
    skipped = F.greatest(F.lit(first) - F.col("start"), F.lit(0))
    size = F.least(F.lit(last) - F.col("start"), F.col("n_tokens")) - skipped
    return rows.select("doc_id", (F.col("start") + skipped).alias("start"), F.slice("token_ids", (skipped + 1).cast("int"), size.cast("int")).alias("token_ids"))


def token_checksums(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) from the token ids in ``files``; the
    CRC-32 is of the ids as little-endian 32-bit numbers."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["token_ids"]
            ids = lists.values.to_numpy().astype("<u4")
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("doc_id", "start", "n_tokens")} | {"ids_crc32": pa.array(sums, pa.int64())})

    kind = files.schema["doc_id"].dataType.simpleString()
    return files.mapInArrow(summed, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token files and sums up what they hold."""
    path = run_dir(spark, "token_files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_file, end_id=2)
    return token_checksums(read_token_files(spark, path))
