"""Toxicity classifier that is told not to react to the group a text mentions.

Features are words and word beginnings. Those whose presence differs most between toxic and other
texts enter a logistic regression. Each labelled sentence that names a group also gets a twin in which
the name is swapped for another group's; the loss penalises any difference between the scores of the
two, so that neutral mentions of a group do not raise a score.

Training reads a bounded, evenly drawn sample of labelled texts; scoring covers every text and runs in
Arrow batches.

Defined cases: null and empty texts get the score of a text without features; unlabelled and
null-labelled rows are not trained on; labels of one class alone give that class's share for every
text; repeated rows get equal scores; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of groups that may replace one another in a sentence without changing how toxic it is.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "citizens", "refugees"), ("old", "young"),
)

_WORD = re.compile(r"[^\W\d_]+")


def features(words: set[str]) -> list[str]:
    """Each word, and its first four to six letters where it is longer."""
    return [*words, *{word[:n] + "*" for word in words for n in (4, 5, 6) if len(word) > n}]


def swapped(text: str, groups=GROUPS) -> Iterator[tuple[set[str], set[str]]]:
    """Words of each sentence that names a group, before and after the swap for the next group."""
    other = {name: names[(k + 1) % len(names)] for names in groups for k, name in enumerate(names)}
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        words = set(_WORD.findall(sentence))
        if not words.isdisjoint(other):
            yield words, {other.get(word, word) for word in words}


@dataclass
class Model:
    """Weight of each feature, and the logit of a text without any."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None, known: dict[str, float] | None = None) -> float:
        """Probability that the text is toxic; ``known`` may keep the weights of words met before."""
        known = {} if known is None else known
        logit, get = self.bias, self.weights.get
        for word in set(_WORD.findall((text or "").lower())):
            weight = known.get(word)
            if weight is None:
                weight = known[word] = sum(get(feature, 0.0) for feature in features({word}))
            logit += weight
        return 1 / (1 + float(np.exp(-np.clip(logit, -30, 30))))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic].update(features(set(_WORD.findall((text or "").lower()))))
        names = [*counts[1]]  # only features of toxic texts can raise a score
        yield pa.record_batch([pa.array(names, pa.string()), pa.array([counts[1][x] for x in names], pa.int64()),
                               pa.array([1] * len(names), pa.int64())], ["feature", "toxic", "kind"])
        names = [*counts[0]]
        yield pa.record_batch([pa.array(names, pa.string()), pa.array([counts[0][x] for x in names], pa.int64()),
                               pa.array([0] * len(names), pa.int64())], ["feature", "toxic", "kind"])


def _fit(rows: list[tuple[int, list[int]]], pairs: list[tuple[list[int], list[int]]], size: int,
         ridge: float, fairness: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with the penalty on twins, by gradient steps with adaptive sizes."""
    def flat(lists):
        return np.concatenate([np.zeros(0, np.int64), *map(np.asarray, lists)]).astype(np.int64), \
            np.repeat(np.arange(len(lists)), [len(x) for x in lists])

    labels = np.array([label for label, _ in rows], float)
    columns, owner = flat([found for _, found in rows])
    (ca, oa), (cb, ob) = flat([a for a, _ in pairs]), flat([b for _, b in pairs])
    weights, bias = np.zeros(size), float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    squares = np.full(size + 1, 1e-8)
    for _ in range(steps):
        logits = bias + np.bincount(owner, weights[columns], len(labels))
        error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels
        step = np.bincount(columns, error[owner], size) + ridge * weights
        if pairs:
            gap = np.bincount(oa, weights[ca], len(pairs)) - np.bincount(ob, weights[cb], len(pairs))
            step += fairness * (np.bincount(ca, gap[oa], size) - np.bincount(cb, gap[ob], size))
        step = np.append(step, error.sum())
        squares = 0.95 * squares + 0.05 * step ** 2
        change = 0.05 * step / np.sqrt(squares + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
          max_examples: int = 20_000, max_features: int = 3_000, ridge: float = 1.0, fairness: float = 10.0,
          groups=GROUPS) -> Model:
    """Fit a model on at most ``max_examples`` labelled texts, drawn evenly by a hash of their id."""
    drawn = (labels.where(labels[label].isin(0, 1) & labels[id].isNotNull())
             .groupBy(labels[id].alias("id")).agg(F.max(labels[label]).cast("int").alias("toxic"))
             .orderBy(F.xxhash64("id"), "id").limit(max_examples))
    examples = (docs.select(docs[id].alias("id"), docs[text].alias("text"))
                .join(F.broadcast(drawn), "id").select("text", "toxic"))
    counts = (examples.mapInArrow(_feature_counts, "feature string, toxic long, kind long").groupBy("feature")
              .agg(F.sum(F.when(F.col("kind") == 1, F.col("toxic")).otherwise(0)).alias("toxic"),
                   F.sum(F.when(F.col("kind") == 0, F.col("toxic")).otherwise(0)).alias("other")))
    totals = {row["toxic"]: row["count"] for row in examples.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return Model({}, float(np.log((bad + 0.5) / (good + 0.5))))
    share = (F.col("toxic") + F.col("other")) / (bad + good)
    surprise = (F.col("toxic") / bad - F.col("other") / good) / F.sqrt(share * (1 - share) * (1 / bad + 1 / good) + 1e-12)
    chosen = [row[0] for row in counts.where("toxic >= 2").withColumn("z", surprise).where("z > 3")
              .orderBy(F.desc("z"), "feature").limit(max_features).select("feature").collect()]
    place = {feature: k for k, feature in enumerate(chosen)}
    grouped = {name: k for k, name in enumerate(sorted({name for names in groups for name in names} - place.keys()), len(place))}
    place |= grouped

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = lambda words: [place[feature] for feature in features(words) if feature in place]
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                rows.append((toxic, find(set(_WORD.findall((text or "").lower()))), None))
                rows.extend((None, find(a), find(b)) for a, b in swapped(text or "", groups))
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int32()),
                                   pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                                   pa.array([r[2] for r in rows], pa.list_(pa.int32()))], ["toxic", "found", "twin"])

    found = examples.mapInArrow(present, "toxic int, found array<int>, twin array<int>")
    rows = [(r[0], r[1]) for r in found.where("toxic is not null").select("toxic", "found").collect()]
    pairs = [(r[0], r[1]) for r in found.where("toxic is null and found != twin").select("found", "twin")
             .limit(max_examples).collect()]
    weights, bias = _fit(rows, pairs, len(place), ridge, fairness)
    return Model({feature: float(weights[k]) for feature, k in place.items() if weights[k]}, float(bias))


def score(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Each row's id, ``score`` and ``predicted`` (1 from the threshold on)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            scores = []
            for text in batch["text"]:
                scores.append(model.score(text.as_py(), known))
                if len(known) > 500_000:
                    known.clear()
            yield pa.record_batch([batch["id"], pa.array(scores, pa.float64())], ["id", "score"])

    kind = docs.schema[id].dataType.simpleString()
    return (docs.select(docs[id].alias("id"), docs[text].alias("text")).mapInArrow(run, f"id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")).withColumnRenamed("id", id))
