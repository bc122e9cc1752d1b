"""Ranked search against a direct reading of its scoring rule. All texts are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pseudotrail.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def direct(docs, queries, k):
    counts = [(id, Counter(terms_of(text))) for id, text in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    result = []
    for item in {item for item, _ in queries}:
        wanted = {term for other, text in queries if other == item for term in terms_of(text)}
        scored = []
        for id, c in counts:
            if id is None or not c:
                continue
            damping = 50 + (50 * sum(c.values()) * n_docs) // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * damping)) for t in wanted if t in c)
            scored.append((-score, id))
        result += [(item, rank, id, -score) for rank, (score, id) in enumerate(sorted(s for s in scored if s[0])[:k], 1)]
    return sorted(result, key=str)


def found(spark, docs, queries, k):
    table = spark.createDataFrame([(*row, 7, "x") for row in docs], "doc_id long, text string, score int, part string")
    items = spark.createDataFrame(queries, "item_id long, text string")
    return sorted(map(tuple, lexical_search.search(table.repartition(3), items, k).collect()), key=str)


def test_ranks_equal_a_direct_count(spark, monkeypatch):
    draw = random.Random(3)
    words = ["".join(draw.choice("abÉéZz09ß") for _ in range(draw.randint(1, 3))) for _ in range(3000)]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", "-", "\n", "_", "\x7f"]) for _ in range(n))
    docs = [(i, text(draw.choice([1, 5, 40, 300]))) for i in range(400)]
    docs += [(500 + i, docs[0][1]) for i in range(60)] + [(1, docs[1][1]), (None, docs[2][1]), (900, None), (901, ""), (902, " .,")]
    docs.append((903, text(100_000)))
    queries = [(i, text(30)) for i in range(20)] + [(30, docs[0][1]), (31, None), (32, "?"), (33, "neverseen"), (0, text(3)), (None, text(4))]
    expected = direct(docs, queries, 10)
    assert found(spark, docs, queries, 10) == expected
    monkeypatch.setattr(lexical_search, "WIDTH", 4)           # loose bounds change the work, not the result
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 7)   # several blocks
    assert found(spark, docs, queries, 10) == expected


def test_empty_tables_give_no_rows(spark):
    assert found(spark, [], [(1, "a")], 5) == [] == found(spark, [(1, "a")], [], 5)
