"""The licence report's phrase columns against a plain search, on made-up texts."""

import random
import re

from trisketch.llm.licences import licence_report

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
WORDS = "cc by general public license all rights reserved CC-BY Reserved the é".split()


def plain_report(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_phrases_of_whole_texts(spark, tmp_path):
    rng = random.Random(3)
    texts = {i: rng.choice([" ", "\n", ", "]).join(rng.choices(WORDS, k=rng.randrange(1, 60))) for i in range(200)}
    texts |= {300: None, 301: "", 302: "cc by cc by", 303: "word " * 50_000 + "All Rights\nReserved."}
    spark.createDataFrame([*texts.items()], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = licence_report(spark, str(tmp_path)).collect()
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows}
    assert len(rows) == len(texts) and found == {i: plain_report(t) for i, t in texts.items()}
    for r in rows:
        labels = r.labels.split(",") if r.labels else []
        assert labels == sorted(set(labels)) and set(filter(None, r.base_labels.split(","))) <= set(labels) and 0 <= r.score <= 1
