"""Importance weights against a direct count. All texts are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pseudotrail.llm import importance


def features(words):
    return [*words, *zip(words, words[1:])]


def test_weights_equal_a_direct_count(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choice("abcde") for _ in range(draw.randint(0, 60))) for _ in range(300)]
    docs = [*enumerate(texts), (300, None), (7, "a b c"), (None, "a b")]
    good = {id for id in range(0, 300, 3)}
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    target = spark.createDataFrame([(id,) for id in [*good, *good, 999, None]], "id int")
    found = importance.resample(table, target, share=0.5, buckets=100_003).collect()

    # One bucket for each n-gram that occurs: with far more buckets than n-grams, none share one.
    grams = sorted({gram for _, text in docs for gram in features((text or "").split())}, key=str)
    wanted, every = ({gram: 0 for gram in grams} for _ in range(2))
    for id, text in docs:
        for gram in features((text or "").split()):
            every[gram] += 1
            wanted[gram] += id in good
    sums = sum(wanted.values()), sum(every.values())
    buckets = 100_003
    ratio = {g: np.log((wanted[g] + 1) / (sums[0] + buckets)) - np.log((every[g] + 1) / (sums[1] + buckets)) for g in grams}
    expected = sorted(sum(ratio[g] for g in features((text or "").split())) for _, text in docs)
    assert sorted(row.log_weight for row in found) == pytest.approx(expected, abs=1e-9)
    assert sum(row.selected for row in found) == round(0.5 * len(docs))


def test_the_filter_keeps_exactly_the_wanted_rows(spark, monkeypatch):
    texts = spark.range(5000).selectExpr("id", "'x' AS text")
    wanted = texts.where("id % 7 = 0").select("id")
    for bits in (1 << 15, 1 << 20):
        monkeypatch.setattr(importance, "FILTER_BITS", bits)
        assert {row.id for row in importance.with_ids(texts, wanted).collect()} == set(range(0, 5000, 7))
