"""The conversation trie against a plain dictionary of openings. All turns are made up here."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from slotwise.llm import conversation_trie


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(x) == len(other) + 1 and x[:-1] == other for x in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return found


def _conversations(count: int, seed: int, turns: int, kinds: int) -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(seed)
    ids = draw.sample(range(10_000), count)
    return {k: [("user", "x" * draw.randrange(kinds)) for _ in range(draw.randrange(turns))] for k in ids}


@pytest.mark.parametrize("count, turns, kinds", [(1, 1, 1), (1, 4, 2), (300, 6, 3), (150, 40, 2), (200, 2, 1), (300, 3, 200)])
def test_nodes_equal_plain_openings(spark, count, turns, kinds):
    conversations = _conversations(count, count, turns, kinds)
    rows = [(k, [(sha256(repr(t).encode()).digest()[:16], len(t[1])) for t in told]) for k, told in conversations.items()]
    sequences = spark.createDataFrame(rows, f"conv_id long, turns {conversation_trie.SEQUENCE}")
    found = [tuple(r) for r in conversation_trie.prefix_nodes(sequences).collect()]
    assert set(found) == _expected(conversations) and len(found) == len(set(found))


def test_closing_parentheses():
    draw = random.Random(8)
    for size in (1, 2, 40, 3000):
        depth = [0]
        while len(depth) < size:
            depth.append(draw.randint(max(1, depth[-1] - draw.choice([0, 0, 0, 50])), depth[-1] + 1))
        tree = conversation_trie.Parentheses(np.array(depth))
        stop = [next((k for k in range(node + 1, size) if depth[k] <= depth[node]), size) for node in range(size)]
        assert ((tree.close() - tree.open + 1) // 2 + np.arange(size)).tolist() == stop


def test_odd_rows(spark):
    long = "y" * 300_000
    rows = [(1, None, "user", "hi"), (1, 2, None, None), (1, 2, None, None), (2, 5, "user", "hi"), (2, 6, "", ""), (3, 0, "user", long), (None, 0, "user", "hi")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS depth", "'x' AS turns", "2 AS shard")
    found = {tuple(r) for r in conversation_trie.prefix_nodes(conversation_trie.turn_sequences(table)).collect()}
    hi, empty = ("user", "hi"), ("", "")
    assert found == _expected({1: [hi, empty, empty], 2: [hi, empty], 3: [("user", long)]})
    assert conversation_trie.prefix_nodes(conversation_trie.turn_sequences(table.limit(0))).count() == 0
