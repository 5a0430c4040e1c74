"""Byte-level BPE identifiers against the tokenizer library, on texts made up for the test."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest

from sensorlake.llm import byte_bpe

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.mark.parametrize("remembered", [50, 6_000_000])
def test_identifiers_equal_the_library(spark, monkeypatch, remembered):
    tiktoken = pytest.importorskip("tiktoken")
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", remembered)
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(6)
    letters = "aeiourstlnhdéüñßжд漢字0123456789 .,'-#\n\t  "
    made_up = ["".join(draw.choices(letters, k=draw.randrange(1, 300))) for _ in range(300)]
    # Single pieces on both sides of the length from which the heap takes over.
    long = ["".join(draw.choices("abcdeé", k=n)) for n in (396, 399, 400, 401, 404, 2000)] + ["=" * n for n in (399, 400, 401, 5000)]
    texts = [*made_up, *long, None, "", " ", "we'll they're <|endoftext|> it's'", "\U0001f600 é ​"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string").coalesce(2)
    found = {r.doc_id: r for r in byte_bpe.encode(docs, path, back=True, check=True).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].token_ids, "<u4").tolist() == library.encode_ordinary(text or ""), text
        assert found[i].decoded == (text or "").encode() and found[i].round_trip
