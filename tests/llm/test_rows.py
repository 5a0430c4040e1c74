"""Rows carried beside their text, made up for the tests."""

from __future__ import annotations

from sensorlake.llm.rows import packed, unpacked


def test_text_is_carried_once_and_rows_come_back(spark):
    for schema, row in (("`a.b` int, text string, row string, score double", (1, "one", "x", 0.5)), ("text string", ("one",))):
        docs = spark.createDataFrame([row], schema)
        kept = packed(docs)
        assert kept.columns == ["row", "text"] and "text" not in kept.schema["row"].dataType.names
        back = unpacked(kept, docs.columns)
        assert back.columns == docs.columns and [tuple(r) for r in back.collect()] == [row]
