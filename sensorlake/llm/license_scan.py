"""Find licence notices and identifier tags in documents.

An Aho-Corasick automaton finds all notice phrases and tags in one pass over a
text's words. Where one phrase is part of a longer one, the longer one decides the
label. Expressions behind an identifier tag are parsed by precedence and
weighed by how freely they let the text be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorlake.llm.arrays import ALPHANUMERIC, LOWER, blocks
from sensorlake.sources.tables import read_table

# Phrases that always count, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further notices. A label is the licence's short identifier in lower case.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache-2.0",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc0": "cc0",
    "public domain": "public-domain",
    "creative commons attribution": "cc-by",
    # Fixed phrases of licence texts, which often stand without the licence's name.
    "permission is hereby granted free of charge": "mit",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software": "bsl-1.0",
    "redistribution and use in source and binary forms": "bsd",
    "redistribution and use of this software in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "permission to use copy modify and distribute this software for any purpose": "isc",
    "permission to use copy modify and distribute this software and its documentation for any purpose": "hpnd",
    "this software is provided as is without any express or implied warranty": "zlib",
}
# Further terms of the Creative Commons licences in the ways they are written out.
_TERMS = {
    "nc": ["nc", "noncommercial", "non commercial"],
    "nd": ["nd", "noderivs", "no derivs", "noderivatives", "no derivatives", "no derivative works"],
    "sa": ["sa", "sharealike", "share alike"],
}
for _terms in (["nc"], ["nd"], ["sa"], ["nc", "nd"], ["nd", "nc"], ["nc", "sa"]):
    for _start, _words in product(["cc by", "creative commons by", "creative commons attribution"], product(*(_TERMS[t] for t in _terms))):
        NOTICES[" ".join([_start, *_words])] = "-".join(["cc-by", *sorted(_terms)])
TAG = "spdx license identifier"
# How freely a licence lets its text be used, from 0 (not at all) to 1; others count 0.5.
FREEDOM = {
    "reserved": 0.0, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "agpl": 0.3, "gpl": 0.4, "lgpl": 0.6, "mpl": 0.6, "cc-by-sa": 0.6,
    "cc-by": 0.9, "bsd": 1.0, "mit": 1.0, "apache-2.0": 1.0, "cc0": 1.0, "public-domain": 1.0,
    "bsl-1.0": 1.0, "isc": 1.0, "hpnd": 1.0, "zlib": 1.0,
}
_UNKNOWN = 0.5
_WORDS = bytes(int(LOWER[b]) if ALPHANUMERIC[b] else 0x20 for b in range(256))
_EXPRESSION = re.compile(r"spdx-license-identifier\s*:\s*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_PART = re.compile(r"\s*([()]|[A-Za-z0-9.+:-]+)")
_ORDER = {"or": 1, "and": 2, "with": 3}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def freedom(licence: str) -> float:
    """The freedom of an identifier such as ``gpl-3.0-or-later``: that of its longest known beginning."""
    known = [k for k in FREEDOM if licence == k or licence.startswith(f"{k}-")]
    return FREEDOM[max(known, key=len)] if known else _UNKNOWN


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """Licences and freedom of an expression of ``and``, ``or``, ``with`` and parentheses.

    A choice is as free as its freest side, a combination as its strictest, and
    an exception leaves its licence no stricter than it was. Reading stops at
    the first character that can't belong to an expression, such as the end of
    a comment; None when what was read is not a complete expression.
    """
    values: list[float | None] = []
    waiting: list[str] = []
    licences: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        values.append(left if operator == "with" else (max if operator == "or" else min)(left, right))

    at, operand = 0, True
    while part := _PART.match(expression, at):
        at, word = part.end(), part[1].lower()
        if word == "(" and operand:
            waiting.append(word)
        elif word == ")" and not operand and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                apply(operator)
        elif word in _ORDER and not operand:
            while waiting and _ORDER.get(waiting[-1], 0) >= _ORDER[word]:
                apply(waiting.pop())
            waiting.append(word)
            operand = True
        elif word not in ("(", ")", *_ORDER) and operand:
            if waiting[-1:] != ["with"]:
                licences.append(word)
            values.append(freedom(word))
            operand = False
        else:
            break
    if operand or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return licences, values[0]


def scan_text(text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, places of base phrases, their first and last word, base labels, all labels, freedom."""
    parts = text.translate(_WORDS).split()
    line = f" {b' '.join(parts).decode('latin-1')} "
    places, base, found, tagged = [], set(), [], False
    for end, phrase in _automaton().iter(line):
        if phrase == TAG:
            tagged = True
            continue
        if phrase in BASE_PHRASES:
            places.append(end - len(phrase) - 1)
            base.add(BASE_PHRASES[phrase])
        found.append((end - len(phrase), -end, phrase))
    labels, reached = set(), 0
    for _, end, phrase in sorted(found):
        if -end > reached:
            labels.add(BASE_PHRASES.get(phrase) or NOTICES[phrase])
            reached = -end
    grades = [freedom(x) for x in labels]
    if tagged:
        for expression in _EXPRESSION.findall(text.decode("utf-8", "replace")):
            if known := evaluate(expression):
                labels.update(known[0])
                grades.append(known[1])
    first, last = (line.count(" ", 0, p) for p in (min(places), max(places))) if places else (None, None)
    score = min(grades) if grades else _UNKNOWN
    # A longer phrase decides the score, but the base phrases within it keep their labels.
    return len(parts), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels | base)), score


def scan_licenses(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with its licence phrases, labels and a score.

    The score is the freedom of the strictest notice in the text, 0 to 1, and
    0.5 for texts without any. Null and empty texts have no words and no
    labels. Columns of ``docs`` named like the results are replaced.
    """
    added = T.StructType.fromDDL(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    names = [c for c in docs.columns if c not in added.names]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, column):
            found = [scan_text(t or b"") for t in batch.column(column).cast(pa.large_binary()).to_pylist()]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *(pa.array(v, k) for v, k in zip(zip(*found, strict=True), kinds, strict=True))],
                names=[*names, *added.names],
            )

    return docs.mapInArrow(scan, T.StructType([docs.schema[c] for c in names] + added.fields))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
