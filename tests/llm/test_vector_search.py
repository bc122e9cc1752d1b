"""Tree search against a comparison of all pairs. All vectors are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pseudotrail.llm import vector_search

KIND = "vec_id long, embedding array<float>, score int, leaf string"


def table(spark, rows):
    rows = [(id, None if vector is None else [None if x is None else float(x) for x in vector], 1, "x") for id, vector in rows]
    return spark.createDataFrame(rows, KIND).repartition(3)


def direct(rows, k):
    ids = np.array([id for id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    expected = {}
    for id, vector in zip(ids.tolist(), vectors):
        if id % 20 == 0:
            scores = (vectors * vector).sum(axis=1)
            order = [place for place in np.lexsort((ids, -scores)) if ids[place] != id][:k]
            expected[id] = [(int(ids[place]), float(scores[place])) for place in order]
    return expected


def search(spark, rows, k, **options):
    found = {}
    for row in vector_search.nearest(table(spark, rows), F.col("vec_id") % 20 == 0, k, **options).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    return found


@pytest.mark.parametrize("group_size", [100, 50_000])
def test_most_true_neighbours_are_found(spark, monkeypatch, group_size):
    monkeypatch.setattr(vector_search, "GROUP_VECTORS", group_size)
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", group_size)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(40, 12))
    vectors = centres[draw.integers(0, 40, 4000)] * draw.uniform(0.2, 3, (4000, 1)) + draw.normal(0, 0.4, (4000, 12))
    rows = list(enumerate(vectors))
    expected, found = direct(rows, 10), search(spark, rows, 10)
    assert found.keys() == expected.keys() and all(len(one) == 10 for one in found.values())
    hits = sum(len({id for id, _ in expected[query]} & {id for id, _ in found[query]}) for query in expected)
    assert hits >= 0.9 * 10 * len(expected)
    for query, near in found.items():
        for id, score in near:
            assert score == pytest.approx(float(np.float32(vectors[query]).astype(float) @ np.float32(vectors[id])), rel=1e-6)


def test_copies_and_odd_rows(spark):
    rows = [(id, [1, 2, 3]) for id in range(200)] + [(300, [3, 2, 1]), (301, [-1, 0, 0])]
    odd = [(340, None), (360, []), (380, [0, 0, 0]), (400, [1, None, 2]), (420, [1, float("nan"), 2]),
           (440, [float("inf"), 1, 1]), (460, [1, 2]), (None, [1, 2, 3]), (5, [1, 2, 3])]
    assert search(spark, rows + odd, 5, recall=1.0) == direct(rows, 5)
    assert search(spark, odd[:3], 5) == {} == search(spark, [], 5)
    assert search(spark, [(20, [1, 1])], 5) == {}
