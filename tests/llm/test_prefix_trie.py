"""The prefix trie against one built in plain Python. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from sensorlake.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, `a.b` int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for number in sorted(conversations):
        turns = tuple(conversations[number])
        ends[turns].append(number)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(number)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    out = []
    for node, of in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        leaves = sum(not children[n] for n in below)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        out.append((of[0], len(node), members[node[:-1]][0] if node else None, len(of), len(children[node]), leaves, saved, digest))
    return sorted(out, key=str)


def found(turns, *arguments, **named) -> list[tuple]:
    return sorted(map(tuple, trie.prefix_trie(turns, *arguments, **named).collect()), key=str)


def table(spark, conversations: dict[int, list[tuple]]):
    return spark.createDataFrame([(c, k, *turn, "x", 1) for c, turns in conversations.items() for k, turn in enumerate(turns)], SCHEMA)


def test_closing_parentheses():
    draw = np.random.default_rng(3)
    for size in (1, 2, 3, 50, 400):
        text, depth, left = "(", 1, size - 1
        while depth:
            opens = left > 0 and (depth == 1 or draw.random() < 0.5)
            text, depth, left = text + ")("[opens], depth + (1 if opens else -1), left - opens
        opened = np.array([k for k, c in enumerate(text) if c == "("])
        excess = np.cumsum([1 if c == "(" else -1 for c in text])
        assert trie.find_close(excess, opened).tolist() == [next(j for j in range(k, len(text)) if excess[j] == excess[k] - 1) for k in opened]


@pytest.mark.parametrize("shard_turns", [3, 40, 100_000])
def test_trie_of_branching_conversations(spark, shard_turns):
    draw = np.random.default_rng(4)
    conversations = {int(c): [("user", "word " * int(draw.integers(0, 3))) for _ in range(draw.integers(1, 6))] for c in draw.permutation(150)}
    conversations |= {900 + k: [("user", "the same"), ("assistant", "to all")] for k in range(60)}
    assert found(table(spark, conversations), shard_turns=shard_turns) == plain_trie(conversations)


def test_nulls_repeats_and_conversations_without_turns(spark):
    rows = [
        (7, 1, "user", "b c", "x", 1), (7, None, None, "a", "x", 1), (7, 1, "user", "b c", "x", 1), (8, 0, "", "a", "x", 1), (8, 5, "user", "b c", "x", 1),
        (None, 0, "user", "lost", "x", 1), (9, 0, "user", None, "x", 1), (10, 0, "use", "r", "x", 1), (11, 0, "user", "", "x", 1),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(3,), (7,), (None,)], "conv_id long")
    want = {
        7: [("", "a"), ("user", "b c"), ("user", "b c")], 8: [("", "a"), ("user", "b c")], 9: [("user", "")], 10: [("use", "r")], 11: [("user", "")], 3: [],
    }
    assert found(turns, ids) == plain_trie(want)
    assert found(turns.limit(0), ids) == plain_trie({3: [], 7: []})
    assert found(turns.limit(0)) == []


def test_one_long_conversation(spark):
    long = [("user", f"t {k}") for k in range(3000)]
    got = {(r[0], r[1]): r for r in found(table(spark, {1: long, 2: long[:2000]}), shard_turns=500)}
    assert len(got) == 3001 and got[1, 0][3:7] == (2, 1, 1, 4000) and got[1, 2001][3:7] == (1, 1, 1, 0)
