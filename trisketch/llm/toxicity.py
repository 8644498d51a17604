"""Toxicity scores by weak supervision.

Labelled rows only propose *terms*: words, and word beginnings as patterns,
that occur mostly in toxic texts.  Terms are dealt to voters; a voter fires on a
text that holds one of its terms.  A generative model of the voters, with the
true class hidden, is fitted on every document: how often each voter fires in
each class, and how pairs of voters depend on each other beyond the class (a
tree of the strongest dependencies).  A human label is one more, noisy, voter.
The model's posteriors then train a linear classifier on the terms, and that
classifier scores whole texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.common import plain_words, stored

#: Labelled documents, at most about so many, from which terms are proposed.
SAMPLE_ROWS = 20_000
#: Voters of each kind (words and patterns), and the terms that they share.
VOTERS = 7
MAX_TERMS = 400
#: Lengths of the word beginnings that serve as patterns.
BEGINNINGS = (4, 5)
#: So much of the documents that hold a term must be toxic, and of all terms so
#: few may be expected to reach their number of toxic documents by chance.
MIN_SHARE = 0.8
CHANCE_TERMS = 0.1


def text_terms(text: str | None) -> set[str]:
    """The text's words, and their beginnings followed by ``*``."""
    words = set(b" ".join(plain_words(text)).decode().split(" ")) - {""}
    return words | {w[:k] + "*" for k in BEGINNINGS for w in words if len(w) > k}


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over terms."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Probability that a whole text is toxic; NULL counts as empty."""
        weights, bias = self.weights, self.bias
        known = weights.keys()

        @F.pandas_udf("double")
        def of_batch(texts: pd.Series) -> pd.Series:
            sums = np.array([bias + sum(weights[t] for t in sorted(known & text_terms(x))) for x in texts], dtype=float)
            return pd.Series(1 / (1 + np.exp(-sums)))

        return of_batch(text)


def propose_terms(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Terms that mark toxic texts in a sample of the labelled documents, the
    most frequent first."""
    n = labels.count()
    share = min(1.0, SAMPLE_ROWS / max(n, 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    sample = stored(docs.sparkSession, docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic").dropDuplicates(["text"]), "labelled_sample")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [Counter(), Counter()]
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[toxic].update(text_terms(text))
        if terms := list(found[0].keys() | found[1].keys()):
            yield pd.DataFrame({"term": terms, "clean": [found[0][t] for t in terms], "bad": [found[1][t] for t in terms]})

    totals = sample.groupBy("toxic").count().collect()
    n_bad = sum(r["count"] for r in totals if r["toxic"] == 1)
    n_clean = sum(r["count"] for r in totals if r["toxic"] == 0)
    counts = sample.mapInPandas(counted, "term string, clean bigint, bad bigint").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad"))
    counts = stored(docs.sparkSession, counts, "term_counts")
    share_bad = (n_bad + 1) / (n_bad + n_clean + 2)
    min_bad = np.log((counts.count() + 1) / CHANCE_TERMS) / -np.log(share_bad)
    ranked = counts.where((F.col("bad") >= float(min_bad)) & (F.col("bad") >= MIN_SHARE * (F.col("bad") + F.col("clean"))))
    return [r["term"] for r in ranked.orderBy(F.desc("bad"), "term").limit(MAX_TERMS).collect()]


def voter_posteriors(votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, passes: int = 40) -> np.ndarray:
    """P(toxic) of each vote pattern.  votes: patterns by voters, 0 or 1;
    labels: 0, 1 or -1 (none); counts: documents of each pattern."""
    v, n = votes.astype(float), counts.astype(float)
    size = v.shape[1]
    p = np.where(labels >= 0, 0.05 + 0.9 * labels, np.where(v.any(axis=1), 0.9, 0.05))
    for _ in range(passes):
        weight = np.stack([n * (1 - p), n * p])
        total = weight.sum(axis=1)
        both = np.einsum("cn,ni,nj->cij", weight, v, v)
        fired = np.einsum("cn,ni->ci", weight, v)
        # dependence of two voters beyond the class, and the tree of the strongest
        info = np.zeros((size, size))
        for a in (0, 1):
            for b in (0, 1):
                pa = fired if a else total[:, None] - fired
                pb = fired if b else total[:, None] - fired
                joint = {(1, 1): both, (1, 0): fired[:, :, None] - both, (0, 1): fired[:, None, :] - both}.get((a, b))
                joint = total[:, None, None] - fired[:, :, None] - fired[:, None, :] + both if joint is None else joint
                joint = np.maximum(joint, 0) + 1e-9
                info += (joint * np.log(joint * (total[:, None, None] + 1e-9) / ((pa[:, :, None] + 1e-9) * (pb[:, None, :] + 1e-9)))).sum(axis=0)
        parent, inside = {0: None}, {0}
        while len(inside) < size:
            i, j = max(((i, j) for i in inside for j in range(size) if j not in inside), key=lambda x: info[x])
            parent[j] = i
            inside.add(j)
        log = np.log((total + 1) / (total.sum() + 2))[:, None] + np.zeros((2, len(n)))
        for j, i in parent.items():
            for c in (0, 1):
                if i is None:
                    on = np.full(len(n), (fired[c, j] + 0.1) / (total[c] + 0.2))
                else:
                    after = (both[c, i, j] + 0.1) / (fired[c, i] + 0.2)
                    alone = (fired[c, j] - both[c, i, j] + 0.1) / (total[c] - fired[c, i] + 0.2)
                    on = np.where(v[:, i] == 1, after, alone)
                log[c] += np.log(np.where(v[:, j] == 1, on, 1 - on))
        for label in (0, 1):
            seen = labels == label
            said = np.array([weight[c][seen].sum() + 0.1 for c in (0, 1)]) / np.array([weight[c][labels >= 0].sum() + 0.2 for c in (0, 1)])
            log[:, seen] += np.log(said)[:, None]
        p = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return p


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model for the texts of ``docs`` (doc_id, text), from ``labels``
    (doc_id, toxic).  NULL labels are ignored; of contradicting labels the toxic
    one counts.  Without any toxic term every text scores the classes' share."""
    labels = stored(spark, labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "toxic_labels")
    docs = docs.select("doc_id", "text")
    terms = propose_terms(docs, labels)
    if not terms:
        n, bad = labels.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        return ToxicityModel({}, float(np.log((bad + 1) / (n - bad + 9))))
    place = {t: i for i, t in enumerate(terms)}
    kinds = [[t for t in terms if t.endswith("*") is pattern] for pattern in (False, True)]
    voter = {place[t]: VOTERS * kind + k % VOTERS for kind, own in enumerate(kinds) for k, t in enumerate(own)}

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(place[t] for t in place.keys() & text_terms(x)) for x in texts])

    marked = docs.select("doc_id", found("text").alias("terms")).join(labels, "doc_id", "left")
    groups = stored(spark, marked.groupBy("terms", F.coalesce("toxic", F.lit(-1)).alias("label")).agg(F.count("*").alias("n")), "toxic_terms")

    vote = F.array(*[F.lit(1 << voter[i]) for i in range(len(terms))])
    fired = F.aggregate("terms", F.lit(0), lambda acc, t: acc.bitwiseOR(F.element_at(vote, t + 1)))
    voted = groups.withColumn("votes", fired)
    patterns = voted.groupBy("votes", "label").agg(F.sum("n").alias("n")).toPandas()
    bits = (patterns["votes"].to_numpy()[:, None] >> np.arange(2 * VOTERS)) & 1
    patterns["p"] = voter_posteriors(bits, patterns["label"].to_numpy(), patterns["n"].to_numpy())

    posteriors = spark.createDataFrame(patterns[["votes", "label", "p"]])
    size = len(terms)
    holds = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.array_contains("terms", i).cast("double"))
    soft = F.explode(F.array(*[F.struct(F.lit(float(c)).alias("label"), (F.col("n") * (F.col("p") if c else 1 - F.col("p"))).alias("weight")) for c in (0, 1)]))
    rows = voted.join(F.broadcast(posteriors), ["votes", "label"]).select(array_to_vector(holds).alias("features"), soft.alias("s"))
    rows = rows.groupBy("features", "s.label").agg(F.sum("s.weight").alias("weight"))
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30, standardization=False).fit(rows)
    weights = dict(zip(terms, map(float, fitted.coefficients.toArray())))
    return ToxicityModel(weights, float(fitted.intercept))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    model = fit(spark, docs, labels)
    return docs.where(model.score(docs["text"]) < threshold)


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the fold of ids that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity labels outside the held-out fifth."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return labels.where(~held_out(F.col("doc_id"), 5)).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, with the held-out fold marked."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit(spark, docs, training_labels(spark, sf_dir))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
