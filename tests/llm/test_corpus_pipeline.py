"""The stages of corpus preparation, one after the other, on small made-up texts."""

import random

import pytest
import sentencepiece

import corpus_pipeline
from trisketch.llm import pieces

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars int"
#: Columns whose names the stages also use for their own intermediate results.
EXTRA = ["dropped_templates", "line_doc", "fp", "text_hash", "component_id", "kept_id", "hit_id", "template", "n_docs"]


def prose(rng, n):
    return " ".join("".join(rng.choices("aeioubdklmnrst", k=rng.randrange(3, 9))) for _ in range(n))


def written(spark, folder, docs, labels, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    """Made-up documents with insults, a shared notice, copies, a benchmark passage
    and odd texts, and the rows that are left of them."""
    rng = random.Random(9)
    texts = {i: prose(rng, 60) + (" " + rng.choice(["zorkhead", "blimfool", "grubface"]) if i % 5 == 0 else "") for i in range(500)}
    notice, passage = prose(rng, 55), prose(rng, 30)
    texts |= {i: f"{texts[i]}\n{notice}" for i in (11, 12, 13)}
    texts |= {1001: texts[21], 1002: texts[21], 1003: f"{prose(rng, 40)} {passage} {prose(rng, 40)}"}
    texts |= {1004: None, 1005: "", 1006: prose(rng, 30_000)}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[22]], COLUMNS).selectExpr("*", *(f"concat('{c} ', doc_id) AS {c}" for c in EXTRA))
    labels = spark.createDataFrame([(i, 1.0, int(i % 5 == 0)) for i in range(400)], "doc_id bigint, quality double, toxic int")
    items = spark.createDataFrame([("a", passage), ("b", None), ("c", "")], "item_id string, text string")
    folder = written(spark, tmp_path_factory.mktemp("corpus"), docs, labels, items)
    return texts, notice, corpus_pipeline.run(spark, folder).collect()


def test_each_stage_takes_its_documents_and_no_others(prepared):
    texts, _, rows = prepared
    kept = [r.doc_id for r in rows]
    # all lines of the copies 1001 and 1002 recur; of the texts without words the first stays
    gone = {i for i in range(0, 500, 5)} | {1002, 1003, 1004, 1005}
    assert len(kept) == len(set(kept)) and set(kept) == set(texts) - gone


def test_texts_come_back_without_the_shared_notice(prepared):
    texts, notice, rows = prepared
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for r in rows:
        wanted = "" if r.doc_id == 1001 else texts[r.doc_id]
        if r.doc_id in (12, 13):  # the first document with the notice keeps it
            wanted = wanted.removesuffix(notice).rstrip("\n")
        assert library.decode(r.token_ids).rstrip("\n") == wanted
        assert r.token_ids[-1] == library.eos_id() and all(r[c] == f"{c} {r.doc_id}" for c in EXTRA)


def test_no_documents(spark, tmp_path):
    none = [spark.createDataFrame([], c) for c in (COLUMNS, "doc_id bigint, toxic int", "item_id string, text string")]
    assert corpus_pipeline.run(spark, written(spark, tmp_path, *none)).count() == 0
