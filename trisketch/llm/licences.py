"""Licence wording in texts, matched by templates.

A template is wording with markup: ``[optional words]`` may be missing, and
``<n>`` stands for up to n words of any kind, such as a name or a year.  Each
template is compiled into an automaton over words, and a text holds the licence
where some run of its words passes the automaton: all mandatory wording is there
exactly, in order, with nothing in between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.common import plain_words

#: The phrases that every scan looks for: label and wording.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

#: Whole licence texts, of which the first part alone has a label of its own:
#: other conditions may follow it.
MIT_OPENING = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
MIT_TEXT = (
    f"{MIT_OPENING} the software to deal in the software without restriction including without limitation the rights to use copy modify merge"
    " publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to"
    " the following conditions the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies"
    " or substantial portions of the software the software is provided as is without warranty of any kind express or implied including but not"
    " limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall <8> be liable for any"
    " claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or"
    " the use or other dealings in the software"
)
BSD_OPENING = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
BSD_TEXT = (
    f"{BSD_OPENING} [1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
    " [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the"
    " documentation and or other materials provided with the distribution"
    " [[3] all advertising materials mentioning features or use of this software must display the following acknowledgement this product includes"
    " software developed by [the university of california berkeley and its contributors] <4>]"
    " [[3] [4] neither the name of <12> nor the names of its contributors may be used to endorse or promote products derived from this software"
    " without specific prior written permission]"
    " [[3] the name of the author may not be used to endorse or promote products derived from this software without specific prior written permission]"
    " this software is provided by <12> as is and any express or implied warranties including but not limited to the implied warranties of"
    " merchantability and fitness for a particular purpose are disclaimed in no event shall <12> be liable for any direct indirect incidental special"
    " exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or"
    " business interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or"
    " otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"
)
#: Labels of openings, with the label of the whole text that takes their place.
OPENINGS = {"mit-opening": "mit", "bsd-opening": "bsd"}

#: Wording of further common notices: label and templates.
NOTICES = {
    "apache-2.0": ["licensed under the apache license [version] 2 0"],
    "mit": [
        "[released] [licensed] [distributed] under the [terms of the] mit license",
        MIT_TEXT,
        MIT_TEXT.replace("noninfringement", "non infringement"),
    ],
    "mit-opening": [MIT_OPENING],
    "bsd": [
        "under the [terms of the] [<2>] bsd license",
        BSD_TEXT,
    ],
    "bsd-opening": [BSD_OPENING],
    "mpl-2.0": ["subject to the terms of the mozilla public license [v] [version] 2 0"],
    "cc-by-nc": ["cc by nc [sa] [nd] <2>"],
    "cc-by-sa": ["cc by sa <2>"],
    "cc0": ["cc0 [1 0] [universal]"],
    "gpl-3.0": ["gnu general public license [as published by the free software foundation] [either] version 3"],
    "copyright": ["copyright [c] <6> all rights reserved"],
}


class Template:
    """An automaton over words.  States are places in the wording; each has
    the places that a given word and that any word lead to."""

    def __init__(self, markup: str):
        items = re.findall(r"<(\d+)>|([\[\]])|([^\s\[\]<>]+)", markup)
        exact: list[tuple[int, bytes | None, int]] = []
        skips: dict[int, set[int]] = {}
        here, opened = 0, []
        for free, bracket, word in items:
            if bracket == "[":
                opened.append(here)
            elif bracket == "]":
                skips.setdefault(opened.pop(), set()).add(here)
            elif word:
                exact.append((here, word.encode(), here + 1))
                here += 1
            else:
                last = here + int(free)
                for k in range(here, last):
                    exact.append((k, None, k + 1))
                    skips.setdefault(k, set()).add(last)
                here = last
        self.end = here

        def reached(place: int) -> frozenset[int]:
            seen, todo = {place}, [place]
            while todo:
                new = skips.get(todo.pop(), set()) - seen
                seen |= new
                todo.extend(new)
            return frozenset(seen)

        self.start = reached(0)
        self.steps: list[dict[bytes | None, frozenset[int]]] = [{} for _ in range(here + 1)]
        for a, word, b in exact:
            self.steps[a][word] = self.steps[a].get(word, frozenset()) | reached(b)
        self.first_words = {w for p in self.start for w in self.steps[p]}
        if None in self.first_words or self.end in self.start:
            raise ValueError(f"a template begins with mandatory or optional wording and is not empty: {markup}")

    def match(self, words: list[bytes], at: int) -> int:
        """End of the longest run from ``at`` that passes, or -1."""
        places, end = self.start, -1
        for k in range(at, len(words)):
            word, steps = words[k], self.steps
            places = frozenset().union(*[steps[p].get(w, ()) for p in places for w in (word, None)])
            if not places:
                break
            if self.end in places:
                end = k + 1
        return end


@cache
def compiled() -> dict[bytes, list[tuple[str, Template]]]:
    """Templates by each word that a match can begin with."""
    by_word: dict[bytes, list[tuple[str, Template]]] = {}
    for label, markups in [*((k, [v]) for k, v in PHRASES.items()), *NOTICES.items()]:
        for markup in markups:
            template = Template(markup)
            for word in template.first_words:
                by_word.setdefault(word, []).append((label, template))
    return by_word


def licence_spans(words: list[bytes]) -> list[tuple[str, int, int]]:
    """(label, start, end) of every place where a template matches; the opening
    of a licence text only where the whole text does not."""
    by_word = compiled()
    spans = [
        (label, k, end) for k, word in enumerate(words) if word in by_word for label, template in by_word[word] if (end := template.match(words, k)) > 0
    ]
    whole = {(label, start) for label, start, _ in spans if label in OPENINGS.values()}
    return [span for span in spans if (OPENINGS.get(span[0]), span[1]) not in whole]


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words and spans (label, start,
    end), in words from 0, of all licence wording in the whole text.  NULL texts
    have no words; other columns are ignored."""

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            split = [plain_words(t) for t in batch["text"]]
            spans = [[{"label": a, "start": b, "end": c} for a, b, c in licence_spans(w)] for w in split]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "n_words": [len(w) for w in split], "spans": spans})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scanned, f"doc_id {kind}, n_words bigint, spans array<struct<label:string,start:bigint,end:bigint>>")


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: places of the basic phrases, all licence labels, and as
    score the share of its words that the longest licence wording covers."""
    found = scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["label"].isin(*PHRASES))

    def listed(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    longest = F.coalesce(F.array_max(F.transform("spans", lambda s: s["end"] - s["start"])), F.lit(0))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["start"])).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.col("spans")).alias("labels"),
        F.when(F.col("n_words") > 0, longest / F.col("n_words")).otherwise(0.0).alias("score"),
    )
