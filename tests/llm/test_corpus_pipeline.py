"""Every stage of the corpus pipeline on small rows made up for the test, odd ones and column names included."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `a.b` string, n string, row int"
WORDS = "the house and the tree stand on the hill near a small river where birds sing every morning before sunrise".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    # The invented word "zork" marks toxic documents.
    texts = [" ".join(WORDS[(i * k + i) % len(WORDS)] for k in range(3, 60)) + (" zork zork" if i % 4 == 0 else f" end{i}") for i in range(80)]
    texts += [texts[1], texts[1] + " more", "Benchmark " + " ".join(f"q{i}" for i in range(12)), None, "", " \n", "я не знаю этот язык " * 20, "one", "x" * 5000]
    rows = [(i, t, "en" if i % 3 and i < 80 else None, None, None if t is None else len(t), "x", "y", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"q{i}" for i in range(12))), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_keep_columns_and_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id for r in docs.collect()}
    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns, name
        dropped[name] = before - {r.doc_id for r in found.collect()}
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    assert dropped["toxicity"] & set(range(80)) == set(range(0, 80, 4))
    assert 86 in dropped["language identification"] and not dropped["language identification"] & set(range(80))
    assert {80, 81} <= dropped["near duplicates"] and 1 not in dropped["near duplicates"]
    assert dropped["benchmark decontamination"] == {82}
    encoded = corpus_pipeline.encode_texts(spark, docs, folder)
    assert encoded.columns == [*docs.columns, "token_ids", "n_tokens", "round_trip"]
    assert all(r.round_trip and r.n_tokens * 4 == len(r.token_ids) for r in encoded.collect())
