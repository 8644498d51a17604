"""Token files, tokenizer alignment and centroid clustering against plain
versions on small made-up rows, with odd ones."""

import hashlib
import json
import os
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from trisketch.llm import alignment, centroids, token_files
from trisketch.session import run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS_FILE, BYTES_FILE = (os.path.join(FOLDER, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
PIECES_FILE = os.path.join(FOLDER, "piece_bpe_32k.model")
DOCS = "doc_id bigint, text string, n_tokens string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: odd characters and white space, special tokens' names,
    blanks, NULLs, copies, one id twice and one very long text."""
    rng = random.Random(3)
    words = "the garden's Stone light. don't 7,000 Grüße straße 東京都は 你好,世界 привет नमस्ते l'été x=y++; https://a.example/?q=1".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 90))) for _ in range(40)]
    texts += ["", None, " ", "\n\n a\t b\x0b\x1fc d e \r\n", "<|endoftext|> and <s></s> <unk>", "a▁b", "é ́x ΑΣ ΑΣ.", "ﬁ Å ½", "a\x00b", "🙂🙂 👩‍👩‍👧", "  two  spaces  "]
    texts += [texts[3]] * 4 + [" ".join(rng.choice(words) for _ in range(60_000))]
    return [(7 * i % 1000, t, "clash") for i, t in enumerate(texts)] + [(7, "one id twice", "clash"), (None, "no id", "clash")]


def test_token_files_match_the_library(spark, rows):
    path = run_dir(spark, "token_files_test")
    token_files.write_token_files(spark.createDataFrame(rows, DOCS).repartition(5), path, WORDS_FILE, end_id=2)
    found = token_files.token_checksums(token_files.read_token_files(spark, path)).collect()
    library = Tokenizer.from_file(WORDS_FILE)
    wanted = Counter()
    for i, t, _ in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        wanted[i, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == wanted
    start = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens
    by_start = [-1 if r.doc_id is None else r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert by_start == sorted(by_start)


def test_a_window_of_the_corpus(spark, rows):
    path = run_dir(spark, "token_files_test")
    token_files.write_token_files(spark.createDataFrame(rows, DOCS), path, WORDS_FILE, end_id=2)
    everything = [t for r in token_files.read_token_files(spark, path).orderBy("start").collect() for t in r.token_ids]
    for first, last in ((0, 1), (100, 5000), (len(everything) - 3, len(everything) + 9), (5, 5)):
        window = token_files.token_window(spark, path, first, last).orderBy("start").collect()
        assert [t for r in window for t in r.token_ids] == everything[first:last]


def test_files_have_the_stated_format(spark, rows):
    path = run_dir(spark, "token_files_test")
    token_files.write_token_files(spark.createDataFrame(rows, DOCS).coalesce(1), path, WORDS_FILE, end_id=2)
    for name in os.listdir(f"{path}/tokens"):
        if name.endswith(".parquet"):
            group = pq.ParquetFile(f"{path}/tokens/{name}").metadata.row_group(0)
            columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
            assert all(c.has_offset_index and c.has_column_index for c in columns.values())
            assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
            assert "RLE_DICTIONARY" in columns["token_ids.list.element"].encodings


def test_a_tokenizer_that_keeps_spaces_gets_whole_texts():
    encoder = token_files.WordEncoder(BYTES_FILE)
    assert not encoder.cuts and token_files.WordEncoder(WORDS_FILE).cuts
    ids = Tokenizer.from_file(BYTES_FILE).encode("a b").ids
    assert encoder.encode(["a b", ""]) == [b"".join(i.to_bytes(4, "little") for i in ids), b""]


def test_no_documents_give_no_tokens(spark):
    path = run_dir(spark, "token_files_test")
    none = spark.createDataFrame([], DOCS)
    token_files.write_token_files(none, path, WORDS_FILE, end_id=2)
    assert token_files.token_checksums(token_files.read_token_files(spark, path)).count() == 0
    assert alignment.align_tokenizers(spark, none, BYTES_FILE, PIECES_FILE).count() == 0


def plain_alignment(rows):
    """Token spans compared pair by pair."""
    a_model, b_model = Tokenizer.from_file(BYTES_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECES_FILE)
    a_model.encode_special_tokens = True
    of = alignment.byte_characters()
    names = {i: bytes(of[c] for c in t) for t, i in json.load(open(BYTES_FILE))["model"]["vocab"].items()}

    def piece(i):
        return bytes([int(b_model.id_to_piece(i)[3:-1], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, of_id):
        at, out = 0, []
        for i in ids:
            out.append((at, at + len(of_id(i)), i))
            at = out[-1][1]
        return out

    per_row, corpus = [], Counter()
    for _, text, _ in rows:
        text = text or ""
        a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
        spaced = (" " + text).encode()
        if not text or b"".join(map(names.get, a)) != spaced or b"".join(map(piece, b)) != spaced:
            per_row.append(([], [], [], ""))
            continue
        a, b = spans(a, names.get), spans(b, piece)
        links, first = [], 0
        for s, e, i in a:
            while b[first][1] <= s:
                first += 1
            k = first
            while k < len(b) and b[k][0] < e:
                links.append((i, b[k][2]))
                k += 1
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = defaultdict(lambda: ([], []))
        for side, tokens in enumerate((a, b)):
            g = 0
            for _, e, i in tokens:
                groups[g][side].append(str(i))
                g += e == ends[g]
        listed = ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups.values())
        per_row.append((a, b, links, hashlib.sha256(listed.encode()).hexdigest(), len(ends)))
        corpus.update(links)
    most = defaultdict(int)
    for (_, b), n in corpus.items():
        most[b] = max(most[b], n)
    for (i, _, _), (a, b, links, digest, *n) in zip(rows, per_row):
        yield i, len(a), len(b), *(n or [0]), len(links), sum(corpus[x] == most[x[1]] for x in links), sum(corpus[x] for x in links), digest


@pytest.mark.parametrize("share", [0.0, 2e-3, 1.0])
def test_alignment_matches_spans(spark, rows, share, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT", share)
    found = alignment.align_tokenizers(spark, spark.createDataFrame(rows, DOCS), BYTES_FILE, PIECES_FILE)
    assert Counter(map(tuple, found.collect())) == Counter(plain_alignment(rows))


def plain_clusters(vectors, k, rounds, seed):
    centers = [v for _, v in sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in vectors)[:k]]
    for number in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers)) for _, v in vectors]
        if number < rounds:
            for j in range(len(centers)):
                own = [v for (_, v), (_, at) in zip(vectors, near) if at == j]
                if own:
                    centers[j] = [sum(x) // len(own) for x in zip(*own)]
    return Counter((i, j, d) for (i, _), (d, j) in zip(vectors, near)), centers


def test_clusters_match_a_plain_version(spark):
    """Made-up vectors with ties, repeated rows and one id twice."""
    rng = random.Random(8)
    vectors = [(i, [rng.randrange(-9, 9) for _ in range(5)]) for i in range(300)]
    vectors += [(1000 + i, [3, 3, 3, 3, 3]) for i in range(200)] + [(5, [1 << 26, -(1 << 26), 0, 0, 0])] * 2
    for k, rounds, n in ((7, 4, 502), (4, 0, 502), (9, 2, 6), (3, 2, 0)):
        table = spark.createDataFrame([(i, v, "clash") for i, v in vectors[:n]], "vec_id bigint, v array<bigint>, cluster string")
        state, centers = centroids.cluster_vectors(spark, table, k, rounds, seed=4)
        wanted, wanted_centers = plain_clusters(vectors[:n], k, rounds, 4)
        assert Counter((r.vec_id, r.cluster, r.distance) for r in state.collect()) == wanted
        assert centers.tolist() == wanted_centers
        if n:
            products = state.select("v", "products").first()
            assert products.products == [sum(a * b for a, b in zip(products.v, c)) for c in centers.tolist()]
