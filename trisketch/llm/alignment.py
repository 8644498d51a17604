"""Alignment of two tokenizers' tokens over the same texts, in Arrow tables.

Both tokenizers' tokens cut a text's bytes.  Their lists are flattened with the
number of each token's text, and running sums of token lengths give where each
token ends.  A full join on (text, end) then holds every place where a token of
either kind ends: the next end of each kind from there names the two tokens that
overlap, so each row is one link, and rows with both ends close a group.

Links are counted per text and pair of ids, then over the corpus.  Pairs with a
share of at least ``FREQUENT`` of all links, of which there can be no more than
``1 / FREQUENT``, are sent to the executors; texts look up all others by a join.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.common import stored, text_slices

#: Least share of all links of a pair that is sent to the executors.
FREQUENT = 2e-6
#: Bytes of text aligned at once, or one text if it is longer.
SLICE_BYTES = 4 << 20
#: How byte-level BPE cuts a text before it merges bytes.
BYTE_BPE_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable
    Latin-1 ones for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteTokens:
    """Byte-level BPE of a tokenizers file; strings of special tokens are text."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        of = byte_characters()
        ranks = {bytes(of[c] for c in token): i for token, i in model["vocab"].items() if all(c in of for c in token)}
        merged = [ranks[bytes(of[c] for c in "".join(pair if isinstance(pair, list) else pair.split(" ")))] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("ids do not follow the order of merges")
        self.model = tiktoken.Encoding("byte_bpe", pat_str=BYTE_BPE_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A SentencePiece model, which puts a space before each text itself."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.bytes = [
            bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.model.get_piece_size())
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Side:
    """One tokenizer's ids with what Arrow looks up by id."""

    def __init__(self, tokens: ByteTokens | PieceTokens):
        self.encode = tokens.encode
        self.bytes = pa.array(tokens.bytes, pa.binary())
        self.sizes = pc.cast(pc.binary_length(self.bytes), pa.int64())
        self.names = pa.array(map(str, range(len(tokens.bytes))), pa.string())


@cache
def sides(byte_file: str, piece_file: str) -> tuple[Side, Side]:
    """Both tokenizers, once for each pair of files and Python process."""
    return Side(ByteTokens(byte_file)), Side(PieceTokens(piece_file))


def lists_of(values: pa.Array, ends: pa.Array | np.ndarray) -> pa.ListArray:
    """``values`` cut into lists that end at ``ends``."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.asarray(ends)]).astype(np.int32), values)


def token_ends(ids: pa.ListArray, side: Side, name: str) -> pa.Table:
    """(text, end, ``name``): each token with its text's number and the byte of
    the text after its last."""
    flat, text = pc.list_flatten(ids), pc.cast(pc.list_parent_indices(ids), pa.int64())
    ends = pc.cumulative_sum(pc.take(side.sizes, flat))
    last = pc.subtract(pc.cast(ids.offsets, pa.int64())[1:], 1)
    before = pa.concat_arrays([pa.array([0], pa.int64()), pc.take(ends, last)])
    return pa.table({"text": text, "end": pc.subtract(ends, pc.take(before, text)), name: flat})


def aligned(texts: pa.Array, a: Side, b: Side) -> pa.Table:
    """One row per text: its number in ``texts`` as ``row``, the counts of tokens,
    groups and links, the groups' digest, and lists of linked pairs of ids with
    the number of links.  Texts that the tokens do not spell out are left out."""
    plain = texts.to_pylist()
    ids = [pa.array(side.encode(plain), pa.list_(pa.int32())) for side in (a, b)]
    spaced = pc.cast(pc.binary_join_element_wise("", texts, " "), pa.binary())
    spelt = [pc.equal(pc.binary_join(lists_of(pc.take(side.bytes, of.flatten()), of.offsets[1:]), b""), spaced) for side, of in zip((a, b), ids)]
    rows = pc.indices_nonzero(pc.and_(*spelt))
    ids_a, ids_b = (pc.take(of, rows) for of in ids)

    tokens_a, tokens_b = token_ends(ids_a, a, "a"), token_ends(ids_b, b, "b")
    cuts = tokens_a.join(tokens_b, ["text", "end"], join_type="full outer", use_threads=False).sort_by([("text", "ascending"), ("end", "ascending")]).combine_chunks()
    has_a, has_b = pc.is_valid(cuts["a"]), pc.is_valid(cuts["b"])
    closes = pc.and_(has_a, has_b)
    links = pa.table({"text": cuts["text"], "a": pc.fill_null_backward(cuts["a"]), "b": pc.fill_null_backward(cuts["b"]), "closes": pc.cast(closes, pa.int64())})

    per_text = links.group_by("text", use_threads=False).aggregate([("closes", "sum"), ([], "count_all")]).sort_by("text")
    pairs = links.group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
    pair_ends = np.searchsorted(pairs["text"].to_numpy(), np.arange(len(rows)), side="right")

    def group_names(ids: pa.ListArray, side: Side, has: pa.ChunkedArray) -> pa.Array:
        ends = pc.filter(pc.cumulative_sum(pc.cast(has, pa.int64())), closes)
        return pc.binary_join(lists_of(pc.take(side.names, ids.flatten()), ends), ",")

    groups = pc.binary_join_element_wise(group_names(ids_a, a, has_a), group_names(ids_b, b, has_b), "|")
    listed = pc.binary_join(lists_of(groups, pc.cumulative_sum(per_text["closes_sum"])), ";")
    return pa.table(
        {
            "row": rows,
            "n_a": pc.list_value_length(ids_a),
            "n_b": pc.list_value_length(ids_b),
            "n_groups": per_text["closes_sum"],
            "n_links": per_text["count_all"],
            "groups_sha256": [hashlib.sha256(text.as_buffer()).hexdigest() for text in listed],
            "pair_a": lists_of(pairs["a"].combine_chunks(), pair_ends),
            "pair_b": lists_of(pairs["b"].combine_chunks(), pair_ends),
            "pair_links": lists_of(pc.cast(pairs["count_all"], pa.int32()).combine_chunks(), pair_ends),
        }
    )


COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
PAIRS = "pair_a array<int>, pair_b array<int>, pair_links array<int>"


def aligned_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, tokens of both kinds, groups, links,
    the groups' SHA-256 digest, and the linked pairs of ids.

    A NULL or empty text, and one that the tokens do not spell out (a model may
    replace characters), has no tokens: zeros, an empty digest and no pairs."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    nothing = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pair_a": [], "pair_b": [], "pair_links": []}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = sides(byte_file, piece_file)
        schema = None
        for part in text_slices(batches, SLICE_BYTES):
            if schema is None:
                counts = [(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")]
                pairs = [(c, pa.list_(pa.int32())) for c in ("pair_a", "pair_b", "pair_links")]
                schema = pa.schema([part.schema.field("doc_id"), *counts, ("groups_sha256", pa.string()), *pairs])
            filled = pc.indices_nonzero(pc.binary_length(part["text"]))
            rows = filled
            if len(filled):
                table = aligned(pc.take(part["text"], filled), a, b)
                rows = pc.take(filled, table["row"])
                yield from table.set_column(0, "doc_id", pc.take(part["doc_id"], rows)).cast(schema).combine_chunks().to_batches()
            rest = pa.array(np.setdiff1d(np.arange(part.num_rows), rows.to_numpy()))
            if len(rest):
                yield pa.RecordBatch.from_pydict({"doc_id": pc.take(part["doc_id"], rest)} | {c: [v] * len(rest) for c, v in nothing.items()}, schema)

    return docs.select("doc_id", "text").mapInArrow(found, f"doc_id {kind}, {COUNTS}, {PAIRS}")


def pair_table(rows: pa.RecordBatch) -> pa.Table:
    """(row, a, b, links): the batch's lists of pairs, flattened."""
    lists = rows["pair_a"]
    return pa.table({"row": pc.cast(pc.list_parent_indices(lists), pa.int64()), "a": lists.flatten(), "b": rows["pair_b"].flatten(), "links": pc.cast(rows["pair_links"].flatten(), pa.int64())})


def pair_counts(texts: DataFrame) -> DataFrame:
    """(a, b, links, best): the links of each pair in the whole corpus, and 1 if
    no other pair of its ``b`` has more."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pair_table(batch).drop(["row"]))
            if sum(map(len, held)) > 4_000_000:
                held = [merged(held)]
                if len(held[0]) > 1_000_000:
                    yield from held.pop().to_batches()
        if held:
            yield from merged(held).to_batches()

    def merged(tables: list[pa.Table]) -> pa.Table:
        counts = pa.concat_tables(tables).group_by(["a", "b"], use_threads=False).aggregate([("links", "sum")])
        return counts.select(["a", "b", "links_sum"]).rename_columns(["a", "b", "links"])

    counts = texts.select("pair_a", "pair_b", "pair_links").mapInArrow(counted, "a int, b int, links bigint").groupBy("a", "b").agg(F.sum("links").alias("links"))
    counts = stored(texts.sparkSession, counts, "pair_counts")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).cast("bigint").alias("best"))


def align_tokenizers(spark: SparkSession, docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``n_best`` counts the links to the pair that its piece has most often in all
    texts; ``count_sum`` adds up the corpus-wide counts of all links."""
    texts = stored(spark, aligned_texts(docs, byte_file, piece_file).withColumn("row_no", F.monotonically_increasing_id()), "aligned_texts")
    counts = stored(spark, pair_counts(texts), "best_pairs")
    links = counts.agg(F.coalesce(F.sum("links"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("links") >= FREQUENT * links).toArrow().rename_columns(["a", "b", "count", "best"])
    shared = spark.sparkContext.broadcast(frequent)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pair_table(batch).join(shared.value, ["a", "b"], use_threads=False)
            known = pairs.filter(pc.is_valid(pairs["count"]))
            summed = pa.table({"row": known["row"], "best": pc.multiply(known["links"], known["best"]), "sum": pc.multiply(known["links"], known["count"])})
            sums = summed.group_by("row", use_threads=False).aggregate([("best", "sum"), ("sum", "sum")])
            best, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            best[sums["row"].to_numpy()], total[sums["row"].to_numpy()] = sums["best_sum"].to_numpy(), sums["sum_sum"].to_numpy()
            rare = pairs.filter(pc.is_null(pairs["count"])).sort_by("row").combine_chunks()
            ends = np.searchsorted(rare["row"].to_numpy(), np.arange(batch.num_rows), side="right")
            lists = [lists_of(pc.cast(rare[c], pa.int32()).combine_chunks(), ends) for c in ("a", "b", "links")]
            yield pa.RecordBatch.from_arrays([batch["row_no"], pa.array(best), pa.array(total), *lists], ["row_no", "n_best", "count_sum", "pair_a", "pair_b", "pair_links"])

    partial = stored(spark, texts.select("row_no", "pair_a", "pair_b", "pair_links").mapInArrow(looked_up, f"row_no bigint, n_best bigint, count_sum bigint, {PAIRS}"), "partial_links")
    rare = partial.select("row_no", F.inline(F.arrays_zip("pair_a", "pair_b", "pair_links"))).toDF("row_no", "a", "b", "n")
    more = rare.join(counts, ["a", "b"]).groupBy("row_no").agg(F.sum(F.col("n") * F.col("best")).alias("more_best"), F.sum(F.col("n") * F.col("links")).alias("more"))
    sums = partial.select("row_no", "n_best", "count_sum").join(more, "row_no", "left")
    return texts.drop("pair_a", "pair_b", "pair_links").join(sums, "row_no").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE tokens aligned with SentencePiece tokens in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return align_tokenizers(spark, docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
