"""Near duplicates against a comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random

from sensorlake.llm import ngram_join

SCHEMA = "doc_id long, text string"


def plain_set(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    """The smallest document reachable from each one; rows that repeat an id are one document."""
    sets = [(doc, plain_set(text)) for doc, text in rows]
    group = {doc: doc for doc, _ in rows}
    for k, (a, one) in enumerate(sets):
        for b, two in sets[:k]:
            if group[a] != group[b] and one and 100 * len(one & two) >= 75 * len(one | two):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return group


def edited(words: list[str], times: int, draw: random.Random) -> str:
    words = list(words)
    for _ in range(times):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    rows = [(1000, None), (1001, ""), (1002, "one two"), (1003, "One two")]
    for group, (size, edits) in enumerate([(50, 5), (30, 9), (12, 1), (2, 2), (2, 9)] * 2):
        base = [f"g{group // 2}w{draw.randrange(400)}" for _ in range(draw.choice([90, 140]))]
        rows += [(len(rows), edited(base, draw.randint(0, edits), draw)) for _ in range(size)]
        rows += [(len(rows) + k, " ".join(base)) for k in range(5)]
    # One id with texts of two groups joins them.
    rows += [(2000, rows[10][1]), (2000, rows[150][1]), (2001, None), (2001, rows[11][1])]
    draw.shuffle(rows)
    wanted = plain_components(rows)
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted((d, len(plain_set(t)), wanted[d]) for d, t in rows)
    assert len(set(wanted.values())) > 12


def test_copies_are_not_compared(spark, monkeypatch):
    compared = []

    def counted(pairs, *others, verified=ngram_join.verified):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(ngram_join, "verified", counted)
    rows = [(k, " ".join(f"word{i}" for i in range(40))) for k in range(50)]
    assert {r.component_id for r in ngram_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()} == {0}
    assert sum(compared) == 0
