"""Label the languages of a text, span by span.

The script of a word narrows its candidate languages, letter trigrams score the
word under each of them, and a Viterbi path over all words, in which changing
the language costs a fixed penalty, cuts mixed texts into spans.

The path always names a learned language. Whether a text really is in it shows
in how likely its trigrams are there, compared with labelled texts of that
language that were not learned from, and in how much of it is in a script that
a learned language uses.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.arrays import Texts, blocks, texts
from sensorlake.llm.pieces import LETTER, character_kinds
from sensorlake.llm.rows import packed, unpacked
from sensorlake.sources.tables import read_table

UNKNOWN = "und"
PENALTY = 12.0  # a change of language must gain this much log-likelihood
BITS = 17
ROOM = 800  # texts of fewer trigrams may stray further from what is usual
MARGIN = 3  # times as far as all but the strangest labelled texts do
FEWEST = 20  # unseen labelled texts that it takes to say how far texts stray
GROUP_BYTES = 16_000_000
SPAN_TYPE = "array<struct<first:int,end:int,lang:string>>"
# First characters of Unicode's larger script ranges; a script reaches to the next one.
SCRIPTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "syriac": 0x0700, "devanagari": 0x0900, "bengali": 0x0980, "gurmukhi": 0x0A00, "gujarati": 0x0A80, "oriya": 0x0B00,
    "tamil": 0x0B80, "telugu": 0x0C00, "kannada": 0x0C80, "malayalam": 0x0D00, "sinhala": 0x0D80, "thai": 0x0E00,
    "lao": 0x0E80, "tibetan": 0x0F00, "myanmar": 0x1000, "georgian": 0x10A0, "jamo": 0x1100, "ethiopic": 0x1200,
    "other": 0x13A0, "latin extended": 0x1E00, "greek extended": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "bopomofo": 0x3100,
    "compatibility jamo": 0x3130, "han": 0x3190, "yi": 0xA000, "hangul": 0xAC00, "presentation": 0xD7B0,
}
# Ranges that hold more letters of an earlier script.
_SAME = {"latin extended": "latin", "greek extended": "greek", "compatibility jamo": "hangul", "jamo": "hangul"}


class Languages(NamedTuple):
    """Learned languages: scripts each is written in and log-likelihoods of hashed trigrams.

    The last column of ``grams`` is the mean over the languages, the others are
    relative to it. ``usual`` is the mean log-likelihood of a trigram in labelled
    texts of each language, and ``strays`` how far below it a text may be.
    """

    names: list[str]
    written: np.ndarray
    grams: np.ndarray
    usual: np.ndarray
    strays: np.ndarray


class Scores(NamedTuple):
    """Words of a block: log-likelihood in every language and its mean, trigrams, whether a learned language uses the script."""

    relative: np.ndarray
    mean: np.ndarray
    size: np.ndarray
    readable: np.ndarray
    bounds: np.ndarray


class Letters(NamedTuple):
    """Words of a block: trigram positions and where each word's begin, scripts, and rows' word ranges."""

    grams: np.ndarray
    begin: np.ndarray
    script: np.ndarray
    bounds: np.ndarray


@lru_cache(maxsize=1)
def _lower() -> np.ndarray:
    """Every letter in lower case (where that is one character), 0 for all else."""
    table = np.fromiter((ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x110000)), np.uint32, 0x110000)
    return np.where(character_kinds() == LETTER, table, np.uint32(0))


def _script(char: np.ndarray) -> np.ndarray:
    names = list(SCRIPTS)
    same = np.array([names.index(_SAME.get(n, n)) for n in names])
    return same[np.searchsorted(list(SCRIPTS.values()), char, "right") - 1]


def letters(block: Texts) -> Letters:
    """Runs of letters and their trigrams, word ends included as blanks."""
    place = np.flatnonzero((block.data & 0xC0) != 0x80)
    char = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    cuts = np.searchsorted(place, block.offsets)
    char = np.append(np.insert(_lower()[char], cuts[:-1], 0), [0, 0]).astype(np.uint32)
    inside = char > 0
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    mixed = char[2:] * np.uint32(0x9E3779B1) + char[1:-1] * np.uint32(0x85EBCA6B) + char[:-2] * np.uint32(0xC2B2AE35)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    held = inside[2:] | inside[1:-1]
    held[: first[0] - 2 if len(first) and first[0] > 1 else 0] = False
    total = np.concatenate([[0], np.cumsum(held)])
    # A word's trigrams end at its letters and at the blank behind it.
    begin = total[np.maximum(first - 2, 0)]
    return Letters((mixed >> np.uint32(32 - BITS))[held], begin, _script(char[first]), np.searchsorted(first, cuts + np.arange(len(cuts))))


def _learned(names: list[str], counts: np.ndarray, scripts: np.ndarray) -> Languages:
    written = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    chance = np.log((counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * (1 << BITS)))
    mean = chance.mean(axis=0, keepdims=True) if names else np.zeros((1, 1 << BITS))
    grams = np.concatenate([chance - mean, mean]).T.astype(np.float32)
    return Languages(names, written.T, grams, np.zeros(len(names)), np.full(len(names), np.inf))


def fit_languages(sample: pa.Table) -> Languages:
    """Learn every value of ``lang`` from the texts of a table with columns ``text`` and ``lang``.

    Each half of the texts is also read with what the other half teaches, which
    shows how far unseen texts of a language stray from what is usual in it.
    """
    names = sorted(set(sample.column("lang").to_pylist()))
    counts = np.zeros((2, len(names), 1 << BITS))
    scripts = np.zeros((2, len(names), len(SCRIPTS)))

    def part(half: int, k: int) -> Iterator[pa.RecordBatch]:
        rows = sample.filter(pa.compute.equal(sample.column("lang"), names[k]))
        return blocks(iter(rows.take(pa.array(np.arange(half, len(rows), 2))).combine_chunks().to_batches()))

    for half, k in np.ndindex(2, len(names)):
        for batch in part(half, k):
            found = letters(texts(batch.column("text")))
            counts[half, k] += np.bincount(found.grams, minlength=1 << BITS)
            scripts[half, k] += np.bincount(found.script, minlength=len(SCRIPTS))
    known = _learned(names, counts.sum(axis=0), scripts.sum(axis=0))
    others = [_learned(names, counts[1 - half], scripts[1 - half]) for half in (0, 1)]
    for k in range(len(names)):
        seen = [np.zeros((0, 2))]
        for half in (0, 1):
            for batch in part(half, k):
                words = word_scores(texts(batch.column("text")), others[half])
                path = best_path(words.relative, words.bounds, PENALTY)
                seen.append(np.stack(likelihood(words, path, np.full(len(batch), k)), axis=1))
        mean, size = np.concatenate(seen).T
        mean, size = mean[size > 0], size[size > 0]
        if len(size) >= FEWEST:
            known.usual[k] = np.median(mean)
            known.strays[k] = MARGIN * np.quantile(strayed(mean, size, known.usual[k]), 0.995)
    return known


def word_scores(block: Texts, known: Languages) -> Scores:
    """How well every word fits every language."""
    found = letters(block)
    if not len(found.begin):
        nothing = np.zeros(0, np.float32)
        return Scores(np.zeros((0, len(known.names)), np.float32), nothing, nothing, nothing > 0, found.bounds)
    scores = np.add.reduceat(known.grams[found.grams], found.begin, axis=0)
    candidates = known.written[found.script]
    readable = candidates.any(axis=1)
    ruled_out = ~candidates & readable[:, None]
    size = np.diff(np.append(found.begin, len(found.grams))).astype(np.float32)
    return Scores(scores[:, :-1] - np.float32(1e3) * ruled_out, scores[:, -1], size, readable, found.bounds)


def likelihood(words: Scores, path: np.ndarray, main: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean log-likelihood of a trigram in those words of each row that are in its language ``main``, and their trigrams."""
    row = np.repeat(np.arange(len(main)), np.diff(words.bounds))
    own = np.flatnonzero((path == main[row]) & words.readable)
    size = np.bincount(row[own], words.size[own], len(main))
    total = np.bincount(row[own], words.relative[own, path[own]] + words.mean[own], len(main))
    return total / np.maximum(size, 1), size


def strayed(mean: np.ndarray, size: np.ndarray, usual: np.ndarray | float) -> np.ndarray:
    """How far a likelihood is below the usual one, in a measure that allows for the chance in short texts."""
    return (usual - mean) / np.sqrt(1 + ROOM / np.maximum(size, 1))


def known_share(words: Scores, path: np.ndarray, main: np.ndarray, known: Languages) -> np.ndarray:
    """The part of each row that is in its language ``main``, 0 where that is unlikely to be its language at all."""
    count = np.diff(words.bounds)
    row = np.repeat(np.arange(len(main)), count)
    own = np.bincount(row[(path == main[row]) & words.readable], minlength=len(main)) / np.maximum(count, 1)
    readable = np.bincount(row, words.size * words.readable, len(main)) / np.maximum(np.bincount(row, words.size, len(main)), 1)
    usual, strays = np.append(known.usual, 0), np.append(known.strays, np.inf)  # the last is for rows without words
    likely = strayed(*likelihood(words, path, main), usual[main]) <= strays[main]
    return np.where(likely, np.minimum(own, readable), 0)


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The most likely language of each word, all rows at once, one word of each per step."""
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    begin, size = bounds[:-1][order], size[order]
    active = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), "right")
    stayed, best = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    state = np.zeros((len(order), scores.shape[1]), np.float32)
    for step, rows in enumerate(active):
        at = begin[:rows] + step
        state = state[:rows]
        if step:
            change = state.max(axis=1, keepdims=True) - np.float32(penalty)
            stayed[at] = state >= change
            state = np.maximum(state, change)
        state = state + scores[at]
        best[at] = state.argmax(axis=1)
    path = best.copy()
    for step in range(len(active) - 1, 0, -1):
        at = begin[: active[step]] + step
        path[at - 1] = np.where(stayed[at, path[at]], path[at], best[at - 1])
    return path


def identify_languages(docs: DataFrame, known: Languages, penalty: float = PENALTY, column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, ``known_share`` and ``lang_spans`` (first word, end, language).

    Words are runs of letters. ``lang_pred`` is the language of most of them and
    ``score`` its share. ``known_share`` is the part of the text that really is in
    that language: 0 if its words are far less likely there than those of
    labelled texts, else their share without words in scripts that no learned
    language uses, and at most the share of letters in the other scripts. Texts without a letter, null and empty ones included,
    get ``und``, 0, 0 and no spans, as do all texts if no language was learned.
    Columns of ``docs`` named like the results are replaced.
    """
    added = T.StructType.fromDDL(f"lang_pred string, score double, known_share double, lang_spans {SPAN_TYPE}")
    kept = [c for c in docs.columns if c not in added.names]
    labels = pa.array([*known.names, UNKNOWN])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, column, GROUP_BYTES):
            parts = [word_scores(texts(b.column(column)), known) for b in blocks(iter([batch]), column)]
            bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.bounds) for p in parts]))])
            words = Scores(*(np.concatenate(p) for p in list(zip(*parts, strict=True))[:-1]), bounds)
            if not known.names:
                bounds = np.zeros(len(batch) + 1, np.int64)
                words = Scores(np.zeros((0, 1), np.float32), *(x[:0] for x in words[1:-1]), bounds)
            path = best_path(words.relative, bounds, penalty)
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))
            votes = np.bincount(row * (len(known.names) + 1) + path, minlength=len(batch) * (len(known.names) + 1))
            votes = votes.reshape(len(batch), -1)
            main = np.where(np.diff(bounds) > 0, votes.argmax(axis=1), len(known.names))
            share = votes.max(axis=1) / np.maximum(np.diff(bounds), 1)
            share_known = known_share(words, path, main, known)
            new = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (row[1:] != row[:-1])])[: len(path)])
            end = np.append(new[1:], len(path))[: len(new)]
            base = bounds[:-1][row[new]]
            spans = pa.StructArray.from_arrays(
                [pa.array((new - base).astype(np.int32)), pa.array((end - base).astype(np.int32)), labels.take(pa.array(path[new]))],
                names=["first", "end", "lang"],
            )
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(new, bounds).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), labels.take(pa.array(main)), pa.array(share), pa.array(share_known), lists], names=[*kept, *added.names]
            )

    return docs.mapInArrow(identify, T.StructType([docs.schema[c] for c in kept] + added.fields))


def held_out(fold: int, folds: int) -> Column:
    """Whether a document is kept from learning: a fixed part of the ids, chosen by their checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def learn_languages(docs: DataFrame, most: int = 1500, most_chars: int = 50_000) -> Languages:
    """Languages learned from about ``most`` labelled documents each, of at most ``most_chars`` characters.

    Documents whose checksum modulo 3 is 1 are never learned from.
    """
    usable = docs.filter(~held_out(1, 3) & F.col("lang").isNotNull() & (F.length("text") <= most_chars))
    sizes = {r["lang"]: r["count"] for r in docs.filter(~held_out(1, 3) & F.col("lang").isNotNull()).groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, most / size)).otherwise(share)
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    return fit_languages(chosen.select("text", "lang").toArrow())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out(1, 3).alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame, known: Languages, least: float = 0.5) -> DataFrame:
    """The documents that are to a share ``least`` in one learned language, with their own columns."""
    found = identify_languages(packed(docs), known)
    return unpacked(found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("known_share") >= least)), docs.columns)
