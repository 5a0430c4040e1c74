"""SimHash groups against a comparison of all pairs, on rows made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from sensorlake.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, `a.b` int"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], differences: int) -> list[int]:
    """The first member of each item's group."""
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= differences and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints_follow_their_definition():
    texts = [None, "", " \n\t", "One", "one  TWO\x0bthree", "Ünï É a b c d " * 9, "a b c d a b c d a", "x y z " * 3000]
    found = simhash.fingerprints(pa.array(texts))
    assert found.tolist() == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize(("segments", "differences", "chain"), [(6, 4, 4), (5, 4, 5), (8, 4, 8), (4, 3, 3)])
def test_near_fingerprints_follow_a_rule(segments, differences, chain):
    draw = np.random.default_rng(1)
    rules = simhash.chain_rules(segments, differences, chain)
    for _ in range(2000):
        apart = sum(1 << int(b) for b in draw.choice(64, draw.integers(0, differences + 1), replace=False))
        assert any(not apart & r.equal and all((apart & mask).bit_count() <= most for mask, most in r.chain) for r in rules)


@pytest.mark.parametrize("block", [20, 1024])
def test_links_join_the_same_groups_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw = np.random.default_rng(2)
    prints = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        # A cloud of fingerprints, many of them farther than four bits from each other.
        centre = int(draw.integers(0, 1 << 63)) * 2
        prints |= {centre ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 5), replace=False)) for _ in range(40)}
    prints = sorted(prints)
    rows = [(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(prints)]
    found = simhash.links(spark.createDataFrame(rows, "first long, fingerprint long").repartition(3)).selectExpr("a.first", "b.first").collect()
    a, b = (np.array([r[k] for r in found]) for k in (0, 1))
    assert simhash.forest(len(prints), a, b).tolist() == plain_groups(prints, 4)


def test_groups_of_odd_documents(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [
        (5, base), (9, base.upper()), (7, f"{base} end"), (3, None), (4, ""), (8, " \t"), (None, base), (2, "quite different words"), (2, "quite different words"),
        (6, "long " * 50_000),
    ]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = simhash.similar_fingerprints(docs).collect()
    assert len(found) == len(rows)
    prints = [plain_fingerprint(t) for _, t in rows]
    of = {(r.doc_id, r.fingerprint & (1 << 64) - 1): r.component_id for r in found}
    for (doc, _), own, group in zip(rows, prints, plain_groups(prints, 4), strict=True):
        members = [d for (d, _), g in zip(rows, plain_groups(prints, 4), strict=True) if g == group and d is not None]
        assert of[doc, own] == (None if doc is None else min(members))
    assert of[9, prints[0]] == 5 and of[8, 0] == 3
    assert simhash.similar_fingerprints(docs.limit(0)).count() == 0
