"""Scores of texts under an n-gram language model learnt from the corpus.

The model is a weighted automaton.  Its states are histories: the empty one,
words, and pairs of words seen at least ``LEAST_PAIRS`` times.  An arc for each
n-gram leads from its history to the longest state that ends in its last word, at
the cost of its smoothed probability.  A failure arc leads from each state to the
one without its first word, at the cost of the history's backoff weight.  A text
is read once from left to right: the state is carried on, failure arcs are taken
until a word has an arc, and the logarithms are added up.

The whole model grows with the corpus, so no task ever holds it.  Texts are taken
in blocks of bounded size.  Each block sends its distinct n-grams with their counts
to buckets, by their hash; a bucket adds the counts of all blocks and sends the
sums back; and the block builds its part of the automaton from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.common import spaced_words, stored, text_slices

ORDER = 3
#: Least count of a pair of words that is a history, for a corpus of any size.
LEAST_PAIRS = 2
#: Count that the estimate for single words adds to every word.
ADDED = 0.1
#: The estimate from the shorter history weighs as much as these many words seen, times
#: a power of the history's count: what follows a history varies more, the more often
#: it was seen, but less than in proportion.  For histories of one word and of two.
PRIOR = (2.0, 2.0)
PRIOR_GROWTH = 0.8
#: The end of a text, as a word that no text holds.
END = b"\n"
#: Bytes of text in a block, and in the corpus for each bucket.
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
#: Bytes of a hash, beyond the bucket's bits, that are sent for one word, two and
#: three.  Of the few million n-grams in a bucket, whatever the corpus's size, about
#: one in 200,000 then shares its 5 bytes with another; words keep their whole hash.
KEY_BYTES = (8, 5, 5)
_TURN = np.uint64(23)


def prior_weight(history_words: int, count: np.ndarray) -> np.ndarray:
    """Weight of the shorter history's estimate beside ``count`` words seen."""
    return PRIOR[history_words - 1] * np.maximum(count, 1) ** PRIOR_GROWTH


def joined_hash(history: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of their histories and last words: the
    history's bits turned left, exclusive or the word's."""
    return (history << _TURN | history >> np.uint64(64) - _TURN) ^ last


class BlockNgrams:
    """The n-grams of some texts, each of which follows an end and has one.

    For each order there are ``grams``, the distinct hashes in order, ``at``, the
    places where n-grams begin, and ``which``, the numbers of those n-grams.
    Equal sets of texts give equal ``grams``, whatever their order.
    """

    def __init__(self, texts: list[str | None]) -> None:
        numbers: dict[bytes, int] = {END: 0}
        ids, sizes = [0], []
        for text in texts:
            words = [*spaced_words(text), END]
            ids += [numbers.setdefault(w, len(numbers)) for w in words]
            sizes.append(len(words))
        self.sizes = np.array(sizes, np.int64)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], np.uint64)
        grams, number = np.unique(hashes, return_inverse=True)
        self.grams, self.at, self.which = [grams], [np.arange(len(ids))], [number[np.array(ids)]]
        words = longer = grams[self.which[0]]
        for order in range(2, ORDER + 1):
            longer = joined_hash(longer[:-1], words[order - 1 :])
            at = np.arange(len(longer))
            if order > 2:  # none goes on beyond the end of a text
                at = at[words[1:-1] != hashes[0]]
            grams, which = np.unique(longer[at], return_inverse=True)
            self.grams.append(grams)
            self.at.append(at)
            self.which.append(which)
        self.end = int(self.which[0][0])

    def counts(self, learns: np.ndarray) -> list[np.ndarray]:
        """How often each n-gram occurs in the texts marked in ``learns``."""
        weight = np.append(0, np.repeat(learns, self.sizes))
        return [
            np.bincount(which, weight[at + k], len(grams)).astype(np.int64)
            for k, (grams, at, which) in enumerate(zip(self.grams, self.at, self.which))
        ]


class Automaton:
    """States, arcs and failure arcs for the n-grams of a block, given their
    counts ``n`` in the whole corpus of ``tokens`` words, ``distinct`` different
    ones.

    State 0 is the empty history; words and pairs of words follow.  Arcs have the
    numbers of their n-grams: words, then pairs, then three words.  An n-gram that
    is no arc, as it was not seen or its history is no state, has the target -1."""

    def __init__(self, block: BlockNgrams, n: list[np.ndarray], tokens: int, distinct: int) -> None:
        word, pair = block.which[:2]
        width, pairs = len(n[0]), len(n[1])
        begins = [np.empty(len(grams), np.int64) for grams in block.grams[1:]]  # a place of each n-gram
        for begin, at, which in zip(begins, block.at[1:], block.which[1:]):
            begin[which] = at

        chance = (n[0] + ADDED) / (tokens + ADDED * (distinct + 1))
        word_state = np.where(n[0] > 0, np.arange(width) + 1, 0)

        history, last = word[begins[0]], word[begins[0] + 1]
        prior = prior_weight(1, n[0][history])
        pair_chance = (n[1] + prior * chance[last]) / (n[0][history] + prior)
        pair_state = np.where(n[1] >= LEAST_PAIRS, np.arange(pairs) + width + 1, word_state[last])

        before, after = pair[begins[1]], pair[begins[1] + 1]
        prior = prior_weight(2, n[1][before])
        triple_chance = (n[2] + prior * pair_chance[after]) / (n[1][before] + prior)
        is_arc = (n[2] > 0) & (n[1][before] >= LEAST_PAIRS)

        self.costs = np.log10(np.concatenate([chance, pair_chance, triple_chance])).tolist()
        self.targets = np.concatenate([word_state, np.where(n[1] > 0, pair_state, -1), np.where(is_arc, pair_state[after], -1)]).tolist()
        priors = [prior_weight(k, count) for k, count in enumerate(n[:2], 1)]
        left = np.concatenate([[1.0], *(prior / (count + prior) for prior, count in zip(priors, n))])
        self.fail_costs = np.log10(left).tolist()
        self.fail = np.concatenate([np.zeros(width + 1, np.int64), word_state[last]]).tolist()
        self.words_in = [0] + [1] * width + [2] * pairs
        self.start = int(word_state[block.end])

        # the n-grams of one, two and three words that end in each token; a text's
        # first token has none of three, and no state there asks for it
        triples = np.zeros(len(word), np.int64)
        triples[block.at[2] + 2] = block.which[2]
        self.endings = [word[1:].tolist(), (pair + width).tolist(), (triples[1:] + width + pairs).tolist()]

    def score(self, begin: int, end: int) -> float:
        """The log10 probability of the text from token ``begin`` to before
        ``end``, read once from left to right."""
        costs, targets, fail, fail_costs, words_in = self.costs, self.targets, self.fail, self.fail_costs, self.words_in
        state, total = self.start, 0.0
        for arcs in zip(*(e[begin:end] for e in self.endings)):
            arc = arcs[words_in[state]]
            while targets[arc] < 0:  # state 0 has an arc for every word
                total += fail_costs[state]
                state = fail[state]
                arc = arcs[words_in[state]]
            total += costs[arc]
            state = targets[arc]
        return total


def packed(numbers: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of whole numbers, compressed: first the lowest
    byte of each, then the next of each, and so on."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, width: int = 8) -> np.ndarray:
    """The numbers given to ``packed``, less their higher bytes."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :width] = planes.T
    return numbers.view("<u8").ravel()


def text_blocks(rows: DataFrame) -> DataFrame:
    """(block, bytes, rows): a number for each block of texts, the size of its
    texts, and its ``rows`` as a compressed Arrow stream."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, BLOCK_BYTES):
            of_texts = pa.Table.from_batches([batch.select(["doc_id", "text", "learns", "scored"])])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, of_texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(of_texts)
            size = pc.sum(pc.binary_length(batch["text"])).as_py() or 0
            yield pa.RecordBatch.from_pydict({"block": batch["block"].slice(0, 1), "bytes": pa.array([size], pa.int64()), "rows": [sink.getvalue().to_pybytes()]})

    numbered = rows.select(F.monotonically_increasing_id().alias("block"), "doc_id", "text", "learns", "scored")
    return numbered.mapInArrow(gathered, "block bigint, bytes bigint, rows binary")


def bucket_ends(grams: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets, of ``2 ** bits``, that hold some of the n-grams, which are in
    order; and where each begins among them, with the end."""
    bucket = (grams >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)
    found, starts = np.unique(bucket, return_index=True)
    return found, np.append(starts, len(grams))


def block_counts(blocks: DataFrame, bits: int) -> DataFrame:
    """(bucket, block, words, grams, n): the distinct n-grams of each block, with
    their counts in texts to learn from; ``words`` is their order.

    A bucket is the first ``bits`` bits of a hash, and ``grams`` has the next
    ones, in order: as many as tell the n-grams of one bucket apart."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                texts = pa.ipc.open_stream(rows.as_buffer()).read_all()
                ngrams = BlockNgrams(texts["text"].to_pylist())
                counts = ngrams.counts(texts["learns"].to_numpy())
                for k, (grams, n, width) in enumerate(zip(ngrams.grams, counts, KEY_BYTES), 1):
                    found, ends = bucket_ends(grams, bits)
                    keys = grams << np.uint64(bits) >> np.uint64(64 - 8 * width)
                    yield pa.RecordBatch.from_pydict({
                        "bucket": found,
                        "block": np.full(len(found), block),
                        "words": np.full(len(found), k),
                        "grams": [packed(keys[a:b], width) for a, b in zip(ends, ends[1:])],
                        "n": [packed(n[a:b]) for a, b in zip(ends, ends[1:])],
                    })

    return blocks.select("block", "rows").mapInArrow(counted, "bucket bigint, block bigint, words bigint, grams binary, n binary")


def corpus_counts(counts: DataFrame) -> DataFrame:
    """(bucket, block, words, n, tokens, distinct): the rows of ``counts`` with the
    n-grams' counts in all blocks.  ``tokens`` and ``distinct`` are the bucket's
    words and different words, in one of its rows, else 0."""

    def added(table: pa.Table) -> pa.Table:
        table = table.sort_by("words")
        words, sums = table["words"].to_numpy(), []
        tokens, distinct = np.zeros((2, len(words)), np.int64)
        for k, width in enumerate(KEY_BYTES, 1):
            of_order = table.filter(pc.equal(table["words"], k))
            if not len(of_order):
                continue
            grams = [unpacked(x, width) for x in of_order["grams"].to_pylist()]
            n = np.concatenate([unpacked(x) for x in of_order["n"].to_pylist()])
            _, which = np.unique(np.concatenate(grams), return_inverse=True)
            total = np.bincount(which, n).astype(np.int64)
            sums += [packed(x) for x in np.split(total[which], np.cumsum([len(x) for x in grams])[:-1])]
            if k == 1:
                tokens[0], distinct[0] = total.sum(), (total > 0).sum()
        return pa.table({"bucket": table["bucket"], "block": table["block"], "words": words, "n": pa.array(sums, pa.binary()), "tokens": tokens, "distinct": distinct})

    return counts.groupBy("bucket").applyInArrow(added, "bucket bigint, block bigint, words bigint, n binary, tokens bigint, distinct bigint")


def score_rows(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Scores, as in ``score_texts``, of the rows of (doc_id, text, learns, scored)
    marked ``scored``, learnt from those marked ``learns``."""
    blocks = stored(spark, text_blocks(rows), "text_blocks")
    size = blocks.agg(F.sum("bytes")).first()[0] or 0
    bits = max(0, ceil(log2(max(size, 1) / BUCKET_BYTES)))
    counts = stored(spark, corpus_counts(block_counts(blocks, bits)), "ngram_counts")
    tokens, distinct = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct"))).first()
    unseen = np.log10(ADDED / (tokens + ADDED * (distinct + 1))).item()

    def scored(of_block: pa.Table, of_corpus: pa.Table) -> pa.Table:
        texts = pa.ipc.open_stream(of_block["rows"][0].as_buffer()).read_all()
        block = BlockNgrams(texts["text"].to_pylist())
        of_corpus = of_corpus.sort_by([("words", "ascending"), ("bucket", "ascending")])
        n = []
        for k in range(1, ORDER + 1):
            parts = of_corpus.filter(pc.equal(of_corpus["words"], k))["n"].to_pylist()
            n.append(np.concatenate([np.empty(0, np.int64), *(unpacked(x).astype(np.int64) for x in parts)]))
        automaton = Automaton(block, n, tokens, distinct)
        sizes, ends = block.sizes, np.cumsum(block.sizes)
        text, seen = np.repeat(np.arange(len(sizes)), sizes), n[0][block.which[0][1:]]
        wanted = texts["scored"].to_pylist()
        return pa.table({
            "doc_id": texts["doc_id"],
            "n_tokens": sizes,
            "n_known": np.bincount(text, seen > 0, len(sizes)).astype(np.int64),
            "train_tokens": np.full(len(sizes), tokens),
            "base_score": unseen * sizes + np.bincount(text, np.log10((seen + ADDED) / ADDED), len(sizes)),
            "score": np.array([automaton.score(a, b) if w else 0.0 for w, a, b in zip(wanted, (ends - sizes).tolist(), ends.tolist())], float),
        }).filter(texts["scored"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    of_blocks = counts.select("block", "bucket", "words", "n").groupBy("block")
    return blocks.select("block", "rows").groupBy("block").cogroup(of_blocks).applyInArrow(scored, columns)


def score_texts(spark: SparkSession, docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens (words and the end),
    n_known (those seen in training), train_tokens, base_score (log10
    probability under smoothed word counts) and score (under the n-gram model).

    NULL and empty texts are just an end.  An empty ``training`` table knows no
    word: every token then has probability 1 under both models.
    """
    yes, no = F.lit(True), F.lit(False)
    scored = docs.select("doc_id", "text", no.alias("learns"), yes.alias("scored"))
    return score_rows(spark, scored.unionByName(training.select("doc_id", "text", yes.alias("learns"), no.alias("scored"))))


def corpus_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents, learnt from nine tenths."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scores = score_rows(spark, docs.select("doc_id", "text", (~held_out).alias("learns"), F.lit(True).alias("scored")))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
