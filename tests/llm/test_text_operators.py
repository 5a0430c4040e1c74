"""Text operators against plain-Python versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import byte_bpe, decontamination, language_id, license_scan, ngram_join, quality_rules, sharding, token_counts, toxicity
from sensorlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, n_words string"
BASE = " ".join(f"w{i}" for i in range(60))
# Made up for the tests: nulls, blanks, repeated rows, a long run of one letter and near copies.
ROWS = [
    (1, BASE, "x"), (2, BASE, "x"), (3, BASE.replace("w59", "other"), None), (4, None, "x"), (5, "", "x"), (6, " \n\t ", "x"),
    (7, "one two", "x"), (8, "One  TWO", "x"), (9, "a" * 3000, "x"), (10, "Ünïcode 'll don't 123 <|endoftext|>  end ", "x"),
    (11, "line one\nline one\nline two", "x"), (None, BASE, "x"), (12, " ".join(["again and"] * 200), "x"), (12, " ".join(["again and"] * 200), "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs, none):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer(token_counts.VOCABULARY))
    for row in token_counts.count_tokens(docs, tokenizer(token_counts.VOCABULARY)).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert row.n_bytes == len((row.text or "").encode()) and row.over_limit == (row.n_tokens > 512)
    assert token_counts.count_tokens(none, tokenizer(token_counts.VOCABULARY)).count() == 0


def test_encoding_round_trip(docs, none):
    path = tokenizer(byte_bpe.VOCABULARY)
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert len(rows) == len(ROWS)
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows)
    assert byte_bpe.encode(none, path).count() == 0


def test_near_duplicates(docs, none):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect() if r.doc_id}
    assert [found[i][1] for i in range(1, 12)] == [1, 1, 1, 4, 5, 6, 7, 7, 9, 10, 11]
    assert found[1][0] == 56 and found[4][0] == 0 and found[7][0] == 1
    assert ngram_join.near_duplicates(docs).count() == len(ROWS)
    assert ngram_join.near_duplicates(none).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50}


def test_benchmark_passages(spark, docs, none):
    items = spark.createDataFrame([(1, " ".join(f"W{i}" for i in range(5, 17))), (2, "one two"), (3, None), (4, "never there")], "item_id int, text string")
    found = decontamination.find_benchmark_passages(docs, items)
    rows = {r.doc_id: r for r in decontamination.passage_summary(found, ["doc_id"]).collect()}
    assert (rows[1].n_words, rows[1].n_hit, rows[1].n_items) == (60, 12, 1)
    assert rows[1].items_sha256 == hashlib.sha256(b"1").hexdigest()
    assert rows[8].contaminated and rows[8].n_hit == 2 and not rows[4].contaminated
    in_parts = decontamination.passage_summary(decontamination.find_benchmark_passages(docs, items, block_items=1), ["doc_id"])
    assert sorted(map(str, in_parts.collect())) == sorted(map(str, decontamination.passage_summary(found, ["doc_id"]).collect()))
    assert decontamination.without_benchmark_passages(docs, items.limit(0)).columns == docs.columns
    assert decontamination.find_benchmark_passages(none, items).count() == 0


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(5000).selectExpr("id", "id % 40 * 7 + 1 as size", "if(id % 3 = 0, 0, xxhash64(id)) as major", "xxhash64(id + 1) as minor")
    found = sharding.assign_shards(rows, 4).toPandas()
    total = found.groupby("shard")["size"].sum()
    assert len(total) == 4 and total.max() - total.min() < 0.02 * total.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert sharding.assign_shards(rows.limit(0), 4).count() == 0


def test_languages(spark, none):
    # Two made-up languages that differ in their words.
    sample = pa.table({"text": ["the house and the tree " * 20, "der baum und das haus " * 20], "lang": ["en", "de"]})
    known = language_id.fit_languages(sample)
    texts = ["the tree and the house", "das haus und der baum " * 6 + "the house and the tree " * 4, None, "12 !", ""]
    found = language_id.identify_languages(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), known).collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und"]
    assert [(s.first, s.end, s.lang) for s in found[1].lang_spans] == [(0, 30, "de"), (30, 50, "en")]
    assert language_id.identify_languages(none, known).count() == 0


def test_only_texts_in_learned_languages_stay(spark):
    # Made-up languages: each strings together its own syllables.
    draw = np.random.default_rng(5)
    syllables = {"a": "the and ing ton wer sho", "b": "der ung sch ein lich zu", "c": "gli zzo che amo ndi qua", "d": "про ста ени ого ров кла"}

    def text(lang: str, words: int = 60) -> str:
        return " ".join("".join(draw.choice(syllables[lang].split(), draw.integers(1, 4))) for _ in range(words))

    known = language_id.fit_languages(pa.table({"text": [text(k) for k in "ab" * 50], "lang": [*"ab" * 50]}))
    rows = [("a", text("a")), ("b", text("b")), ("short", text("a", 3)), ("mixed", f"{text('a', 50)} {text('d', 20)}")]
    rows += [("c", text("c")), ("d", text("d")), ("mostly d", f"{text('a', 20)} {text('d', 50)}"), ("unspaced d", f"{text('a', 9)} {'про' * 200}")]
    docs = spark.createDataFrame([*rows, ("none", None), ("blank", " 1")], "name string, text string").coalesce(1)
    assert [r.name for r in language_id.in_known_language(docs, known).collect()] == ["a", "b", "short", "mixed"]


def test_license_expressions_and_notices():
    assert license_scan.evaluate("(MIT OR GPL-3.0-only) AND BSD-3-Clause */") == (["mit", "gpl-3.0-only", "bsd-3-clause"], 1.0)
    assert license_scan.evaluate("GPL-2.0 WITH Classpath-exception-2.0")[0] == ["gpl-2.0"]
    assert license_scan.evaluate("MIT OR") is None and license_scan.evaluate("") is None
    found = license_scan.scan_text(b"x All rights\nreserved. CC-BY, SPDX-License-Identifier: MIT")
    assert found[:5] == (10, 2, 1, 4, "cc-by,reserved") and "mit" in found[5].split(",")
    assert license_scan.scan_text(b"")[:6] == (0, 0, None, None, "", "")


@pytest.mark.parametrize(
    ("text", "labels", "score"),
    [
        ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit", 1.0),
        ("Permission is hereby granted, free of charge, to any person or organization\n * obtaining a copy of the software", "bsl-1.0", 1.0),
        ("Redistribution and use in source and binary forms, with or without modification", "bsd", 1.0),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose", "isc", 1.0),
        ("under Creative Commons Attribution 4.0", "cc-by", 0.9),
        ("under Creative Commons Attribution-NonCommercial 4.0", "cc-by-nc", 0.2),
        ("under Creative Commons Attribution-NoDerivs 3.0", "cc-by-nd", 0.2),
        ("under Creative Commons Attribution-ShareAlike 4.0", "cc-by-sa", 0.6),
        ("under Creative Commons Attribution-Non-Commercial-No Derivatives", "cc-by-nc-nd", 0.2),
        ("GNU Lesser General Public License; CC BY", "cc-by,gpl,lgpl", 0.6),
        ("under CC BY-NC 4.0", "cc-by,cc-by-nc", 0.2),
    ],
)
def test_longest_license_phrase_decides(text, labels, score):
    assert license_scan.scan_text(text.encode())[5:] == (labels, score)


def test_license_base_columns_count_phrases_within_longer_ones():
    assert license_scan.scan_text(b"GNU Lesser General Public License; CC BY-NC")[1:5] == (2, 2, 5, "cc-by,gpl")


def test_rule_counts():
    column = pa.array([r[1] for r in ROWS])
    counts, _ = quality_rules.rule_counts(quality_rules.texts(column))
    for text, row in zip(column.to_pylist(), counts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert row[0] == len(words) and row[1] == sum(map(len, words))
    assert counts[10][3] == 1 and counts[12][4] == 400


def test_toxicity_learns_an_insult():
    # Made-up texts: the invented word "zork" marks the toxic ones.
    draw = np.random.default_rng(0)
    texts = [" ".join(f"w{i}" for i in draw.integers(0, 50, 40)) + (" zork" if k % 2 else "") for k in range(200)]
    model = toxicity.fit_toxicity(pa.table({"text": texts, "label": [k % 2 for k in range(200)]}))
    odds = toxicity.worst_windows(model, pa.array(["w1 zork w2", "w1 w2 w3", None, "", "w1 " * 500 + "zorks"])) + model.scale[1]
    assert (odds > 0).tolist() == [True, False, False, False, True]


def test_toxicity_reads_a_window_at_every_word():
    row, first = toxicity.text_windows(np.array([0, toxicity.WINDOW + 3, toxicity.WINDOW + 3, toxicity.WINDOW + 5]))
    assert row.tolist() == [0, 0, 0, 0, 2]
    assert first.tolist() == [0, 1, 2, 3, toxicity.WINDOW + 3]


@pytest.mark.parametrize("remembered", [100, 6_000_000])
def test_encoding_over_many_blocks_of_one_task(spark, monkeypatch, remembered):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", remembered)
    path = tokenizer(byte_bpe.VOCABULARY)
    rows = [(i, " ".join(f"zq{(i * 7 + j) % 90}xqvk{'w' * (j % 5)}" for j in range(50_000))) for i in range(3)]
    docs = spark.createDataFrame([*rows, (3, rows[0][1])], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in byte_bpe.encode(docs, path, back=True, keep=["doc_id"]).collect()}
    assert all(bytes(found[i].decoded).decode() == text for i, text in rows)
    assert found[0].token_ids == found[3].token_ids
