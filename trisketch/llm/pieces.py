"""Encoding and decoding with a SentencePiece BPE model.

A text is cut where no piece can reach across: after a word's last letter and
around line breaks.  For every prefix of such a part
the encoder stores the one token that ends the prefix's encoding: of the pieces
that an automaton finds ending there, the one that is compatible with the token
stored for the prefix before it.  Two pieces are compatible when merging their
joined characters gives just those two pieces again.  The ids of the whole part
are then read backwards from its last token.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ʯḀ-ỿ"
#: Parts that are encoded on their own: no piece goes on after a word's last
#: letter, and none holds a line break.
PARTS = re.compile(f"{SPACE}*[^{LETTERS}{SPACE}\n]*[{LETTERS}]+|{SPACE}*[^{LETTERS}{SPACE}\n]+|{SPACE}+|\n")
#: Encoded parts that a tokenizer remembers before it starts afresh.
REMEMBERED = 700_000


class PieceTokenizer:
    """Encodes as the model's own library does, without sampling."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.end_id = model.eos_id()
        self.bytes_from = model.piece_to_id("<0x00>")
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.ids = {model.id_to_piece(i): i for i in ids if i not in special}
        self.scores = [model.get_score(i) for i in ids]
        self.names = [str(i) for i in ids]
        self.raw = [
            bytes([i - self.bytes_from]) if model.is_byte(i) else b"" if i in special else model.id_to_piece(i).replace(SPACE, " ").encode()
            for i in ids
        ]
        self.lengths = [len(model.id_to_piece(i)) for i in ids]
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.found = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.found.add_word(piece, i)
        self.found.make_automaton()
        if any(re.search(f"[^{SPACE}]{SPACE}|[{LETTERS}][^{LETTERS}]|\n", piece) for piece in self.ids):
            raise ValueError("the model has pieces that go on after a word's end")
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, list[int]] = {}

    def merged(self, text: str) -> list[str]:
        """Merges characters pair by pair, best score first, then leftmost."""
        parts = list(text)
        while True:
            best = None
            for k in range(len(parts) - 1):
                i = self.ids.get(parts[k] + parts[k + 1])
                if i is not None and (best is None or self.scores[i] > best[0]):
                    best = self.scores[i], k
            if best is None:
                return parts
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    def compatible(self, left: int, right: int) -> bool:
        key = left << 32 | right
        fits = self.pairs.get(key)
        if fits is None:
            a, b = self.pieces[left], self.pieces[right]
            fits = self.pairs[key] = self.merged(a + b) == [a, b]
        return fits

    def encode_part(self, part: str) -> list[int]:
        """Ids of a part, from the table of each prefix's last token; a
        character that no piece covers becomes its UTF-8 bytes."""
        last: list[int | None] = [None] * len(part)
        lengths, pairs = self.lengths, self.pairs
        for end, token in self.found.iter(part):
            if last[end] is None:
                before = end - lengths[token]
                left = last[before] if before >= 0 else None
                # None: the part starts here, or a character without a piece, which merges with nothing
                if left is None or (fits if (fits := pairs.get(left << 32 | token)) is not None else self.compatible(left, token)):
                    last[end] = token
        out: list[int] = []
        end = len(part) - 1
        while end >= 0:
            token = last[end]
            if token is None:
                out.extend(self.bytes_from + b for b in reversed(part[end].encode()))
                end -= 1
            else:
                out.append(token)
                end -= self.lengths[token]
        return out[::-1]

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text, without an end id; a NULL text is empty."""
        if not text:
            return []
        ids: list[int] = []
        known = self.known
        for part in PARTS.findall(SPACE + text.replace(" ", SPACE)):
            found = known.get(part)
            if found is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                found = known[part] = self.encode_part(part)
            ids += found
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids: control ids vanish, bytes form characters."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@cache
def tokenizer(model_file: str) -> PieceTokenizer:
    """One tokenizer for each model file and Python process."""
    return PieceTokenizer(model_file)


def with_token_ids(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text, ended by the model's end id."""

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        own = tokenizer(model_file)
        return pd.Series([[*own.encode(t), own.end_id] for t in texts])

    return docs.withColumn(ids_col, encoded(F.col(text_col)))


def round_trips(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, number of ids with the end id, and SHA-256 digests of the ids
    and of the text decoded from them; NULL texts count as empty."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = tokenizer(model_file)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = own.encode(text)
                ids.append(own.end_id)
                listed = " ".join(map(own.names.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest()))
            found = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            found.insert(0, "doc_id", batch["doc_id"].array)
            yield found

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInPandas(digests, schema)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``round_trips`` of every document with the default model."""
    return round_trips(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_model())
