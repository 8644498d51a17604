"""Text operators against brute force on small made-up rows, with odd ones."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from trisketch.llm import decontamination, importance, language_model, lengths, licences, line_templates, pieces, simhash, topk, toxicity

WORDS = "the a river stone light old garden of and wind paper seven north".split()
DOCS = "doc_id bigint, text string"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * rng.randrange(2) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, blanks, NULLs, repeated rows."""
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.randrange(1, 120))) for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(5)] + [(200 + i, rows[4][1] + f" {i}") for i in range(5)]
    rows += [(300, ""), (301, None), (302, " \n\t"), (None, "no id here"), (303, "Ünï ß 中文 😀 <s>"), (303, "Ünï ß 中文 😀 <s>")]
    return rows + [(400, sentence(rng, 20_000))]


def test_near_duplicate_groups(spark, texts):
    found = simhash.near_duplicate_groups(spark, spark.createDataFrame(texts, DOCS).withColumn("fp", F.lit("clash"))).collect()
    prints = {(r.doc_id, r.fp % 2**64) for r in found}
    assert prints == {(i, simhash.fingerprint(t)) for i, t in texts}
    group = {p: {p} for _, p in prints}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for c in group[a]:
                    group[c] = group[a]
    first = {p: min((i for i, q in prints if q in g and i is not None), default=None) for p, g in group.items()}
    assert len(found) == len(texts)
    assert all(r.component_id == first[r.fp % 2**64] for r in found)


def test_one_document_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    groups = {(r.component_id, r.component_id is None and r.fp) for r in simhash.near_duplicate_groups(spark, docs).collect()}
    kept = simhash.drop_near_duplicates(spark, docs).collect()
    assert len(kept) == len(groups)
    assert {r.doc_id for r in kept} == {c for c, _ in groups}


def test_close_fingerprints_finds_every_pair(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)]
    all_prints = sorted({b ^ sum(1 << k for k in rng.sample(range(64), d)) for b in base for d in range(6)})
    signed = [p - 2**64 if p >> 63 else p for p in all_prints]
    found = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp bigint")).collect()
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}
    assert {(r.a, r.b) for r in found} == wanted and len(found) == len(wanted)


def test_connected_joins_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 103), (103, 101)]
    found = {r.node: r.root for r in simhash.connected(spark, spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100, 103: 100}


def test_encoding_equals_the_library(spark, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rng = random.Random(3)
    parts = ["the", " ", "   ", "\n", "ing", "é", "中", "😀", "<0x0A>", "</s>", "▁", ".", "!!", "12", "Hello", "a" * 300, " " * 40]
    for text in ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(2000)]:
        ids = pieces.tokenizer(pieces.default_model()).encode(text)
        assert ids == model.encode(text)
        assert pieces.tokenizer(pieces.default_model()).decode(ids) == model.decode(ids)
    found = pieces.round_trips(spark.createDataFrame(texts, DOCS), pieces.default_model()).collect()
    wanted = Counter()
    for i, text in texts:
        ids = model.encode(text or "") + [model.eos_id()]
        wanted[i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(model.decode(ids).encode()).hexdigest()] += 1
    assert Counter(map(tuple, found)) == wanted


def test_token_totals_for_every_limit(spark, texts):
    histogram = lengths.length_histogram(spark.createDataFrame(texts, DOCS), pieces.default_model())
    sizes = [len(pieces.tokenizer(pieces.default_model()).encode(t)) + 1 for _, t in texts]
    rows = lengths.context_totals(histogram).collect()
    assert {r.context_limit for r in rows} == set(sizes)
    for r in rows:
        assert r.truncated_tokens == sum(min(s, r.context_limit) for s in sizes)
        assert r.tokens_fitting == sum(s for s in sizes if s <= r.context_limit)
        assert r.quantile == pytest.approx(sum(s <= r.context_limit for s in sizes) / len(sizes))


def test_benchmark_overlap_equals_a_plain_search(spark):
    rng = random.Random(4)
    items = [(i, sentence(rng, rng.choice([3, 9, 10, 25]))) for i in range(12)] + [(50, None), (51, "..."), (52, "The River")]
    docs = [(i, " ".join([sentence(rng, 30), rng.choice(items)[1] or "", sentence(rng, 5), rng.choice(items)[1] or ""])) for i in range(40)]
    docs += [(90, None), (91, ""), (None, items[0][1]), (92, items[1][1]), (92, items[1][1])]
    found = decontamination.benchmark_overlap(spark, spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string"))

    def plain(text):
        return "".join(c.lower() if c.isalnum() else " " for c in text or "").split()

    def wanted(text):
        words, hit, names = plain(text), set(), set()
        for i, item in items:
            own = plain(item)
            n = min(10, len(own))
            for window in [own[k : k + n] for k in range(len(own) - n + 1)] if own else []:
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == window:
                        hit.update(range(at, at + n))
                        names.add(str(i))
        return len(words), len(hit), tuple(sorted(names))

    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found.collect()) == Counter((i, *wanted(t)) for i, t in docs)


def test_recurring_lines_go_and_own_lines_stay(spark):
    notice = "Printed on {} by the old river press in the north garden"
    rows = [(i, f"own line {'abcdefgh'[i] * 5} of text\n{notice.format(f'{i}-05-2020')}") for i in range(8)]
    rows += [(20, None), (21, ""), (None, notice.format("1-1-1"))]
    docs = spark.createDataFrame(rows, DOCS).withColumn("template", F.lit(1))
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found[0] == rows[0][1] and found[20] is None and found[21] == "" and found[None] == notice.format("1-1-1")
    assert all(found[i] == rows[i][1].split("\n")[0] for i in range(1, 8))


def test_recurring_passages_go_from_inside_long_lines(spark):
    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) + "." * (k % 11 == 10) for k in range(n))

    passage = "Opening words here. " + prose(77)
    own = [(prose(33), prose(44)) for _ in range(6)]
    rows = [(i, f"title\n{a} {passage} {b}\nend") for i, (a, b) in enumerate(own)]
    alone = [(50, prose(60) + "  \t"), (51, "x" * 400), (52, "a b " + "y" * 300 + " c "), (53, "q. " * 90)]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows + alone, DOCS)).collect()}
    assert found[0] == rows[0][1] and all(found[i] == text for i, text in alone)
    assert all(found[i] == f"title\n{a} {b}\nend" for i, (a, b) in list(enumerate(own))[1:])


def test_sentences_of_long_lines_match_like_short_lines(spark):
    notice = "This edition was prepared for the reading room by {} and may be borrowed for as long as the library remains open" + " to its many visitors" * 7 + "."
    short = "The old river press prints every page on heavy paper."
    around = "Nobody in the village remembered who had built the northern bridge. {}" + "Later that winter another traveller arrived carrying seven lanterns" + " and a lamp" * 9
    rows = [(1, notice.format("Miller")), (2, "own line\n" + notice.format("Archer")), (3, short), (4, around.format(short + " "))]
    rows += [(5, "河" * 300), (6, "河" * 300)]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(notice) > line_templates.LONG_LINE >= len(short)
    assert found == dict(rows) | {2: "own line", 4: around.format(""), 6: ""}


def plain_line_keys(line):
    """What a short line or a sentence shares with its copies, with the documents
    that it must recur in."""
    tokens = [t for t in re.split(r"[ \t]+", line) if t]
    blank = ["<*>" if re.search("[0-9]", t) else t for t in tokens]
    n = len(tokens)
    if not n:
        return {}
    keys = {line.strip(" "): 10 if n < 8 else 2}
    width = -(-(n - 2) // 3)
    if n < 10:
        if blank != tokens and 2 * sum(t != "<*>" for t in blank) >= n:
            keys[tuple(blank)] = 10
        return keys
    for region in range(3):
        fixed = blank[: 2 + region * width] + blank[2 + (region + 1) * width :]
        literal = sum(t != "<*>" for t in fixed)
        if literal >= 8:
            keys[n, region, tuple(fixed)] = 2 if literal >= 14 else 5
    return keys


def test_only_shared_wording_recurs(spark):
    """Made-up lines that vary by chance or by a template, and tables of numbers."""
    rng = random.Random(12)
    frames = [sentence(rng, n).split() for n in (4, 7, 9, 10, 12, 14, 18, 24) for _ in range(2)]
    rows = [
        (1, "10 20 30 40 50 60 70 80\nThe committee voted to approve the budget next Monday"),
        (2, "3 14 15 92 65 35 89 79\nThe committee voted to approve the plan on Monday"),
    ]
    for i in range(3, 60):
        lines = []
        for frame in rng.sample(frames, 5):
            line = list(frame)
            for _ in range(rng.randrange(3)):
                line[rng.randrange(len(line))] = rng.choice(["seven", "7", "x41", "north"])
            lines.append(" ".join(line))
        rows.append((i, "\n".join(lines)))
    seen, first = Counter(), {}
    for i, text in rows:
        for key in {k for line in text.split("\n") for k in plain_line_keys(line)}:
            seen[key] += 1
            first.setdefault(key, i)
    wanted = {i: "\n".join(line for line in text.split("\n") if not any(seen[k] >= least and first[k] < i for k, least in plain_line_keys(line).items())) for i, text in rows}
    docs = spark.createDataFrame([(*r, "clash") for r in rows], DOCS + ", dropped_templates string").repartition(4)
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found == wanted and (found[1], found[2]) == (rows[0][1], rows[1][1])
    assert sum(map(len, wanted.values())) < 0.9 * sum(len(t) for _, t in rows)


def test_licence_templates():
    def labels(text):
        return {a for a, _, _ in licences.licence_spans(licences.plain_words(text))}

    assert labels("Licensed under the Apache License, Version 2.0.") == {"apache-2.0"}
    assert labels("licensed under the apache license 2.0") == {"apache-2.0"}
    assert labels("licensed under the apache licence version 2.0") == set()
    assert labels("Copyright (c) 2020 A. Smith and others. All rights reserved.") == {"copyright", "reserved"}
    assert labels("the General PUBLIC license; CC-BY") == {"gpl", "cc-by"}
    assert licences.licence_spans(b"all rights reserved all rights reserved".split()) == [("reserved", 0, 3), ("reserved", 3, 6)]


def test_licence_texts_count_only_whole():
    """Licence texts, also with conditions made up for the test."""

    def labels(text):
        return {a for a, _, _ in licences.licence_spans(licences.plain_words(text))}

    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
    files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
    subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
    MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
    CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
    SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution.
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
    software without specific prior written permission.
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
    TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
    PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    assert labels(mit) == {"mit"} and labels(bsd) == {"bsd"}
    assert labels(bsd[: bsd.index("    3.")] + bsd[bsd.index("    THIS SOFTWARE") :]) == {"bsd"}
    assert labels(mit.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil. THE SOFTWARE IS")) == {"mit-opening"}
    assert labels(bsd.replace("THIS SOFTWARE IS", "4. No use on Sundays. THIS SOFTWARE IS")) == {"bsd-opening"}


def test_top_k_equals_a_full_search(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), rng.integers(-6, 7, 16).tolist()) for i in range(700)] + [(900, [1, 2]), (901, []), (902, None), (5, [9] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, v array<bigint>")
    found = topk.top_inner_products(spark, vectors, vectors.where("vec_id % 20 = 0"), 7).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    whole = [(i, v) for i, v in rows if v is not None]
    for q, own in whole:
        if q % 20 == 0:
            assert by_query[q] == sorted((-sum(map(int.__mul__, own, v)), i) for i, v in whole if i != q)[:7]


def plain_model(training):
    """Probability of a word after a history, None standing for unseen words,
    by plain counting; and all counts."""
    texts = [["\n", *(t or "").lower().split(), "\n"] for t in training]
    counts = Counter((w,) for t in texts for w in t[1:])
    total, distinct = sum(counts.values()), len(counts)
    for n in (2, 3):
        counts.update(tuple(t[k : k + n]) for t in texts for k in range(len(t) - n + 1))

    def probability(history, word):
        if not history:
            return (counts[word,] + 0.1) / (total + 0.1 * (distinct + 1))
        shorter = probability(history[1:], word)
        if len(history) == 2 and counts[history] < 2:
            return shorter
        prior = 2 * max(counts[history], 1) ** 0.8
        return (counts[*history, word] + prior * shorter) / (counts[history] + prior)

    return probability, counts


def plain_score(probability, text):
    words = ["\n", *(text or "").lower().split(), "\n"]
    return sum(math.log10(probability(tuple(words[max(k - 2, 0) : k]), words[k])) for k in range(1, len(words)))


def test_language_model_counts_and_sums_to_one(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    training = docs.where("doc_id % 2 = 0")
    counts = Counter(w for i, t in texts if i is not None and i % 2 == 0 for w in [*language_model.spaced_words(t), b"\n"])
    total = sum(counts.values())
    probability, grams = plain_model([t for i, t in texts if i is not None and i % 2 == 0])
    for r in language_model.score_texts(spark, docs.where("doc_id < 300"), training).collect():
        words = [*language_model.spaced_words(dict(texts)[r.doc_id]), b"\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words))
        assert r.score == pytest.approx(plain_score(probability, dict(texts)[r.doc_id]))
    words = [g[0] for g in grams if len(g) == 1]
    for history in [(), ("\n",), *[g for g in grams if len(g) < 3 and g[-1] != "\n"][:200]]:
        assert sum(probability(history, w) for w in [*words, None]) == pytest.approx(1)


def test_language_model_keeps_rare_ngrams_of_a_large_corpus(spark):
    """An n-gram seen twice counts among 1.5 million other tokens too."""
    rare = "seven grey herons crossed the frozen harbour before dawn"
    rows = [(i, "stone light garden " * 50_000) for i in range(10)] + [(20, rare), (21, rare), (22, f"unheard {rare} again")]
    probability, _ = plain_model([t for i, t in rows if i < 22])
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r.score for r in language_model.score_texts(spark, docs.where("doc_id >= 20"), docs.where("doc_id < 22")).collect()}
    assert found == {i: pytest.approx(plain_score(probability, t)) for i, t in rows if i >= 20}


def test_importance_sample_prefers_good_texts(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 40)) if i % 2 else (i, "%% ## " * 40) for i in range(200)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = [r.doc_id for r in importance.resample(spark, docs, docs.where("doc_id % 4 = 1").select("doc_id"), 0.4).collect()]
    assert len(kept) == math.ceil(0.4 * len(rows)) and sum(i % 2 for i in kept) > 0.95 * len(kept)
    values = spark.createDataFrame([(float(v),) for v in [3, 3, 3, 1, 2, 5]], "x double")
    assert [importance.kth_largest(values, "x", k, fan=2) for k in range(1, 7)] == [5, 3, 3, 3, 2, 1]


def test_toxicity_on_held_out_texts(spark):
    """Texts with made-up insults, learnt from other texts with them."""
    rng = random.Random(7)
    rows = [(i, sentence(rng, 30) + (" " + rng.choice(["zorkhead", "blimfool", "grubface"]) if i % 5 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    model = toxicity.fit(spark, docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", model.score(docs.text).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600)) and max(scores[900], scores[901]) < 0.5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert simhash.drop_near_duplicates(spark, docs).count() == 0
    assert line_templates.drop_recurring_lines(docs).count() == 0
    assert decontamination.drop_contaminated(spark, docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert toxicity.drop_toxic(spark, docs, labels).count() == 0
    assert pieces.with_token_ids(docs, pieces.default_model()).count() == 0
    assert lengths.context_totals(lengths.length_histogram(docs, pieces.default_model())).count() == 0
    assert language_model.score_texts(spark, docs, docs).count() == 0
    assert importance.resample(spark, docs, docs.select("doc_id")).count() == 0
    assert licences.scan_licences(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, v array<bigint>")
    assert topk.top_inner_products(spark, vectors, vectors).count() == 0
