"""Rule statistics of documents and an isolation forest over them.

Fixed rules reject texts that are too short or repeat themselves. What remains
is judged by how few random splits separate a document's statistics from those
of good documents: unusual ones are isolated early.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.arrays import PLACES, SPACED, Texts, blocks, fingerprints, mixed, spans, texts, windows, words
from sensorlake.llm.samples import labelled_sample
from sensorlake.sources.tables import read_table

MIN_WORDS = 20
MOST_REPEATED = 30  # per cent of the words
REPEAT_WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), list(range(0x41, 0x5B)))
DIGITS = np.isin(np.arange(256), list(range(0x30, 0x3A)))
MARKS = np.isin(np.arange(256), list(b"!?.,;:"))
CHARACTERS = (np.arange(256) & 0xC0) != 0x80  # every byte but those that continue a character
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class Forest(NamedTuple):
    """Random trees as arrays: split feature, split value and path length at each node."""

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray
    usual: float


def _sums(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(inside) + 1, np.int64)
    np.cumsum(inside, out=total[1:])
    return np.diff(total[offsets])


def _repeated(row: np.ndarray, code: np.ndarray, kind: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Whether each code occurs again in its row, and whether it occurred before.

    Which of a row's equal codes counts as the first is only fixed for the
    ``stable`` kind of sort.
    """
    key = mixed(code + row.astype(np.uint64) * PLACES[0])
    order = np.argsort(key, kind=kind)
    same = key[order][1:] == key[order][:-1]
    again, before = np.zeros(len(row), bool), np.zeros(len(row), bool)
    before[order[1:]] = same
    again[order[:-1]] = same
    return again, before


def rule_counts(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The rule counts of each row (in the order of ``COUNTS``) and its shape statistics."""
    rows = len(block)
    data, found = block.data, words(block, SPACED, lower=False)
    n_words = np.diff(found.bounds)
    inside = SPACED[data]
    first, code = windows(found, REPEAT_WINDOW)
    row = np.searchsorted(found.bounds, first, "right") - 1
    again, before = _repeated(row, code)
    edges = np.zeros(len(found.code) + 1, np.int64)
    hit = first[again | before]
    np.add.at(edges, hit, 1)
    np.add.at(edges, hit + REPEAT_WINDOW, -1)
    repeated = _sums(np.cumsum(edges)[:-1] > 0, found.bounds)
    start, end = spans(data != 0x0A, block.offsets)
    wordy = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end = start[wordy], end[wordy]
    line_row = np.searchsorted(block.offsets, start, "right") - 1
    _, copied = _repeated(line_row, fingerprints(data, start, end), "stable")
    copies = np.bincount(line_row[copied], minlength=rows)
    characters = _sums(inside & CHARACTERS[data], block.offsets)
    symbols = _sums(SYMBOLS[data], block.offsets)
    counts = np.stack([n_words, characters, symbols, copies, repeated], axis=1).astype(np.int64)
    _, word_before = _repeated(found.row, found.code)
    lines = np.bincount(line_row, minlength=rows)
    per_word, per_char = np.maximum(n_words, 1), np.maximum(characters, 1)
    shape = np.stack(
        [
            characters / per_word, symbols / per_char, copies / np.maximum(lines, 1), repeated / per_word,
            _sums(UPPER[data], block.offsets) / per_char, _sums(DIGITS[data], block.offsets) / per_char,
            _sums(MARKS[data], block.offsets) / per_word, _sums(word_before, found.bounds) / per_word / np.log2(per_word + 1),
        ],
        axis=1,
    )
    return counts, shape


def _average_path(size: np.ndarray) -> np.ndarray:
    """Mean length of an unsuccessful search in a binary search tree of ``size`` entries."""
    size = np.maximum(size, 1).astype(float)
    return np.where(size > 2, 2 * (np.log(np.maximum(size - 1, 1)) + np.euler_gamma) - 2 * (size - 1) / size, size - 1)


def fit_forest(rows: np.ndarray, span: np.ndarray, trees: int = 100, per_tree: int = 256, seed: int = 5) -> Forest:
    """An isolation forest: every tree splits its own sample at random values of random features.

    Split values are drawn from a node's own range widened by a tenth of
    ``span``, each feature's whole range. A feature in which all of ``rows``
    agree can then still isolate a row that departs from them.
    """
    draw = np.random.default_rng(seed)
    varied = np.flatnonzero(span > 0)
    per_tree = min(per_tree, len(rows))
    depth = max(1, int(np.ceil(np.log2(max(2, per_tree)))))
    nodes = (2 << depth) - 1
    feature, value, path = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
    for tree in range(trees):
        held = {0: rows[draw.choice(len(rows), per_tree, replace=False)]} if per_tree else {0: rows}
        for node in range(nodes):
            part = held.pop(node, rows[:0])
            level = (node + 1).bit_length() - 1
            path[tree, node] = level + float(_average_path(np.array(len(part))))
            if level == depth or len(part) < 2 or not len(varied):
                continue
            chosen = draw.choice(varied)
            margin = span[chosen] / 10
            cut = draw.uniform(part[:, chosen].min() - margin, part[:, chosen].max() + margin)
            feature[tree, node], value[tree, node] = chosen, cut
            held[2 * node + 1], held[2 * node + 2] = part[part[:, chosen] <= cut], part[part[:, chosen] > cut]
    return Forest(feature, value, path, max(1e-9, float(_average_path(np.array(per_tree)))))


def anomaly(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """0 to 1, higher for rows that fewer splits isolate."""
    total = np.zeros(len(rows))
    each = np.arange(len(rows))
    for feature, value, path in zip(forest.feature, forest.value, forest.path, strict=True):
        node = np.zeros(len(rows), np.int64)
        while len(rows):
            inner = np.isfinite(value[node])
            if not inner.any():
                break
            node = np.where(inner, 2 * node + 1 + (rows[each, feature[node]] > value[node]), node)
        total += path[node]
    return 2.0 ** (-total / len(forest.feature) / forest.usual)


def base_failed(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])


def fit_quality(
    docs: DataFrame, labels: DataFrame, most: int = 3000, most_chars: int = 50_000, lost: float = 0.01
) -> tuple[Forest, float]:
    """A forest of good documents and the anomaly beyond which documents are rejected.

    Both come from at most ``most`` labelled documents of each quality. The
    threshold is the one at which rejecting poor documents gains most over
    rejecting good ones, and at most a share ``lost`` of the good ones goes.
    Without labelled documents the forest is empty and rejects nothing.
    """
    found = labelled_sample(docs, labels, "quality", most, most_chars).orderBy("doc_id").toArrow().combine_chunks()
    parts = [(rule_counts(texts(b.column("text"))), b.column("label").to_numpy()) for b in blocks(iter(found.to_batches()))]
    if not parts:
        return Forest(np.zeros((1, 1), np.int64), np.full((1, 1), np.inf), np.ones((1, 1)), 1.0), 1.0
    keep = ~base_failed(np.concatenate([p[0][0] for p in parts]))
    shape, good = np.concatenate([p[0][1] for p in parts])[keep], np.concatenate([p[1] for p in parts])[keep] == 1
    forest = fit_forest(shape[good][::2], np.ptp(shape, axis=0) if len(shape) else np.zeros(shape.shape[1]))
    score = anomaly(forest, shape)
    # The half that the forest has not seen says how many good documents a threshold costs.
    unseen, poor = np.sort(score[good][1::2]), np.sort(score[~good])
    if not len(unseen) or not len(poor):
        return forest, 1.0
    cuts = np.unique(score)
    costs = 1 - np.searchsorted(unseen, cuts, "right") / len(unseen)
    gains = 1 - np.searchsorted(poor, cuts, "right") / len(poor) - costs
    return forest, float(cuts[np.argmax(np.where(costs <= lost, gains, -1))])


def judge_quality(docs: DataFrame, forest: Forest, threshold: float, column: str = "text") -> DataFrame:
    """``docs`` with rule counts, ``anomaly``, ``base_failed`` and ``kept``.

    Null and empty texts have zero counts and fail the base rules. Repeated rows
    are judged alike. Columns of ``docs`` named like the results are replaced.
    """
    added = T.StructType.fromDDL(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, anomaly double")
    names = [c for c in docs.columns if c not in added.names]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, column):
            counts, shape = rule_counts(texts(batch.column(column)))
            score, failed = anomaly(forest, shape), base_failed(counts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *(pa.array(c) for c in counts.T), pa.array(failed),
                 pa.array(~failed & (score <= threshold)), pa.array(score)],
                names=[*names, *added.names],
            )

    return docs.mapInArrow(judge, T.StructType([docs.schema[c] for c in names] + added.fields))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge_quality(docs, *fit_quality(docs, read_table(spark, data_dir, "labels")))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", F.round("anomaly", 6).alias("anomaly"))
