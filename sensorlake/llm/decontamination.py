"""Find passages of benchmark items in documents.

A prefix-filtered set join: every window of an item is found through its rarest
shingle alone, because a text that contains the whole window contains that
shingle too. Position and length bounds then say where the window would have to
stand, and the words there are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.arrays import ALPHANUMERIC, Words, blocks, texts, windows, words
from sensorlake.llm.counting import hashed_counts
from sensorlake.llm.rows import packed, unpacked
from sensorlake.sources.tables import read_table

WINDOW = 10
SHINGLE = 3
COUNT_BITS = 20
BLOCK_ITEMS = 50_000
HITS = "hits"
HIT_TYPE = "array<struct<first:int,end:int,item:string>>"
_HIT_ARROW = pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32(), "item": pa.string()}))


class Windows(NamedTuple):
    """Distinct windows of one length, sorted by the shingle that finds them."""

    length: int
    shingle: int
    key: np.ndarray
    place: np.ndarray
    words: np.ndarray
    items: list[list[str]]


def _shingles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for part in blocks(iter([batch]), "text"):
        yield windows(words(texts(part.column("text")), ALPHANUMERIC), SHINGLE, short=True)[1]


def item_windows(items: list[tuple[str, str]], counts: np.ndarray, size: int = WINDOW) -> list[Windows]:
    """The windows of the items, grouped by length: ``size`` words, or all words of a shorter item."""
    block = texts(pa.array([text for _, text in items], pa.string()))
    found = words(block, ALPHANUMERIC)
    owners: dict[int, dict[bytes, list[str]]] = {}
    for (item, _), at, to in zip(items, found.bounds[:-1], found.bounds[1:], strict=True):
        length = min(size, int(to - at))
        for first in range(at, to - length + 1) if length else ():
            held = owners.setdefault(length, {}).setdefault(found.code[first : first + length].tobytes(), [])
            if item not in held:
                held.append(item)
    result = []
    for length, held in owners.items():
        shingle = min(SHINGLE, length)
        codes = np.frombuffer(b"".join(held), np.uint64).reshape(-1, length)
        flat = Words(None, None, codes.reshape(-1), np.arange(0, codes.size + 1, length))
        keys = windows(flat, shingle)[1].reshape(len(codes), -1)
        # With equal counts the smallest fingerprint wins, so equal windows choose alike.
        times = counts[(keys & np.uint64(len(counts) - 1)).astype(np.int64)]
        place = np.lexsort((keys, times), axis=1)[:, 0]
        key = keys[np.arange(len(keys)), place]
        order = np.argsort(key)
        owned = list(held.values())
        result.append(Windows(length, shingle, key[order], place[order], codes[order], [owned[i] for i in order]))
    return result


def matches(found: Words, index: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First words and window numbers of all places where a window of ``index`` stands."""
    first, code = windows(found, index.shingle)
    known = np.zeros(1 << 20, bool)
    known[(index.key & np.uint64(len(known) - 1)).astype(np.int64)] = True
    likely = np.flatnonzero(known[(code & np.uint64(len(known) - 1)).astype(np.int64)])
    low = np.searchsorted(index.key, code[likely], "left")
    many = np.searchsorted(index.key, code[likely], "right") - low
    at = np.repeat(first[likely], many)
    window = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    row = np.searchsorted(found.bounds, at, "right") - 1
    start = at - index.place[window]
    inside = (start >= found.bounds[row]) & (start + index.length <= found.bounds[row + 1])
    start, window = start[inside], window[inside]
    for place in range(index.length):
        same = found.code[start + place] == index.words[window, place]
        start, window = start[same], window[same]
    return start, window


def _add_hits(docs: DataFrame, index: list[Windows], column: str) -> DataFrame:
    """Append the places of the indexed windows to each row's hits."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, column):
            found = words(texts(batch.column(column)), ALPHANUMERIC)
            held = batch.column(HITS).to_pylist()
            for part in index:
                start, window = matches(found, part)
                row = np.searchsorted(found.bounds, start, "right") - 1
                for r, first, w in zip(row.tolist(), (start - found.bounds[row]).tolist(), window.tolist(), strict=True):
                    held[r] += [{"first": first, "end": first + part.length, "item": item} for item in part.items[w]]
            count = pa.array(np.diff(found.bounds), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c not in (HITS, "n_words")), count, pa.array(held, _HIT_ARROW)],
                names=[*(c for c in batch.schema.names if c not in (HITS, "n_words")), "n_words", HITS],
            )

    kept = [f for f in docs.schema.fields if f.name not in (HITS, "n_words")]
    schema = T.StructType([*kept, T.StructField("n_words", T.LongType()), *T.StructType.fromDDL(f"{HITS} {HIT_TYPE}").fields])
    return docs.mapInArrow(scan, schema)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, column: str = "text", block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``: every place of a benchmark window (first word, end, item).

    ``benchmark`` has ``item_id`` and ``text``. It is searched in blocks of at
    most ``block_items`` items, each small enough to send to every task, so the
    documents are read once for each block and never shuffled. Columns of
    ``docs`` named like the results are replaced.

    Null and empty texts have no words and no hits; items without words are
    never found; an item without an id goes by the empty text; repeated rows and
    items are treated one by one; with no items, no document is hit.
    """
    counts = hashed_counts(docs.select(F.col(column).alias("text")), _shingles, COUNT_BITS)
    result = docs.drop("n_words", HITS).withColumn(HITS, F.array().cast(HIT_TYPE))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    part: list[tuple[str, str]] = []
    scanned = False
    for row in items.toLocalIterator():
        part.append((row[0], row[1]))
        if len(part) == block_items:
            result, part, scanned = _add_hits(result, item_windows(part, counts, size), column), [], True
    if part or not scanned:
        result = _add_hits(result, item_windows(part, counts, size), column)
    return result


def passage_summary(found: DataFrame, keep: list[str]) -> DataFrame:
    """Per row of ``found``: columns ``keep``, words, hit words, items and whether any word is hit."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit, items, digest = [], [], []
            for places in batch.column(HITS).to_pylist():
                reached = total = 0
                for first, end in sorted((p["first"], p["end"]) for p in places):
                    total += max(0, end - max(first, reached))
                    reached = max(reached, end)
                names = sorted({p["item"] for p in places})
                hit.append(total)
                items.append(len(names))
                digest.append(hashlib.sha256(",".join(names).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in [*keep, "n_words"]), pa.array(hit, pa.int64()), pa.array(items, pa.int64()),
                 pa.array(digest, pa.string()), pa.array([n > 0 for n in hit], pa.bool_())],
                names=[*keep, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
            )

    schema = T.StructType(
        [found.schema[c] for c in [*keep, "n_words"]]
        + T.StructType.fromDDL("n_hit long, n_items long, items_sha256 string, contaminated boolean").fields
    )
    return found.select(*keep, "n_words", HITS).mapInArrow(summarise, schema)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of those items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return passage_summary(find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark")), ["doc_id"])


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns."""
    found = find_benchmark_passages(packed(docs), benchmark)
    return unpacked(found.filter(F.size(HITS) == 0), docs.columns)
