"""The Merkle manifest against trees built in plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from sensorlake.llm import merkle

SCHEMA = "id long, part string, text string, tree string, `a.b` int"


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


def plain_manifest(rows: list[tuple]) -> tuple[str, dict]:
    """The root, and each group's top digest."""
    first = lambda v: (v is not None, v)
    parts = sorted({r[1] for r in rows}, key=first)
    tops = {
        p: plain_root([leaf for _, leaf in sorted(((first(r[0]), plain_leaf(*r[:3])) for r in rows if r[1] == p))]) for p in parts
    }
    return plain_root([tops[p] for p in parts]), tops


@pytest.mark.parametrize("levels", [1, 3, 12])
@pytest.mark.parametrize("sizes", [[1], [1, 1, 1], [2], [37, 1, 8], [5, 64, 3, 1, 2]])
def test_every_leaf_leads_to_the_root(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(n * 3 % 101, f"p{k}", f"text {n}") for k, size in enumerate(sizes) for n in range(size)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    root, found = merkle.manifest(docs, ["id", "part", "text"], "part", "id")
    want, tops = plain_manifest(rows)
    assert root == want
    got = merkle.check_proofs(found).collect()
    assert len(got) == len(rows)
    assert all(r.folded_root == root and r.subroot == tops[r.part] for r in got)
    assert {r.leaf for r in got} == {plain_leaf(*r) for r in rows}


def test_nulls_repeats_and_changed_rows(spark):
    rows = [(1, None, "a"), (None, None, None), (1, "é", ""), (1, "é", ""), (1, "é", "other"), (2, "é", "x" * 100_000), (None, "z", "b")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    root, found = merkle.manifest(docs, ["id", "part", "text"], "part", "id", keep=("text", "tree", "a.b"))
    assert root == plain_manifest(rows)[0] == merkle.manifest(docs.orderBy("text"), ["id", "part", "text"], "part", "id").root
    assert found.columns == ["id", "part", "text", "tree", "a.b", "leaf", "subroot", "proof"]
    assert merkle.check_proofs(found).where(f"folded_root = '{root}'").count() == len(rows)
    for row in found.collect():
        assert merkle.fold(row.leaf, row.proof) == root
        assert merkle.fold(digest("changed"), row.proof) != root


def test_empty_table(spark):
    root, found = merkle.manifest(spark.createDataFrame([], SCHEMA), ["id", "text"], "part", "id")
    assert root == digest() and merkle.check_proofs(found).count() == 0
