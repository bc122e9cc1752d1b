"""The trie against one built in memory. All conversations are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from pseudotrail.llm import prefix_trie


def direct(rows):
    conversations = {}
    for conv, position, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(conv, []).extend([] if position is None else [(role or "", text or "")])
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def totals(node):
        below = [totals(child) for child in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below)

    result = []
    for node, convs in members.items():
        ends = ",".join(str(conv) for conv in sorted(convs) if len(conversations[conv]) == len(node))
        result.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                       len(children.get(node, [])), *totals(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


@pytest.mark.parametrize("shard_size", [1, 6, 10_000])
def test_trie_equals_one_built_in_memory(spark, monkeypatch, shard_size):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard_size)
    draw = random.Random(4)
    rows = [(conv, position, draw.choice(["user", "user", None]), draw.choice(["yes", "", None, "nö"]), "x")
            for conv in range(120) for position in range(draw.choice([1, 2, 3, 7]))]
    rows += [(200 + copy, position, "user", f"turn {position}", "x") for copy in range(40) for position in range(5)]
    rows += [(300, position, "user", "long" * 500, "x") for position in range(300)]
    rows += [(400, None, None, None, "x"), (401, None, None, None, "x"), (401, None, None, None, "x"), (402, None, None, None, "x"),
             (402, 1, "user", "yes", "x"), (None, 1, "user", "yes", "x"), (403, 1, "user", "yes", "x"), (403, 1, "user", "yes", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string").repartition(3)
    assert sorted(map(tuple, prefix_trie.build(table).collect()), key=str) == direct(rows)


def test_empty_table(spark):
    assert prefix_trie.build(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
