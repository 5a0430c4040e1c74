"""Score texts for toxicity with a bidirectional gated recurrent network.

Every word enters the network with what the training texts say about it and
about its letter sequences, so unseen forms of a known insult count too. The
network reads overlapping windows of words in both directions, attention weighs
the words of a window, and a text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.arrays import ALPHANUMERIC, LOWER, Texts, Words, blocks, mixed, texts, words
from sensorlake.llm.language_id import held_out
from sensorlake.llm.rows import packed, unpacked
from sensorlake.llm.samples import labelled_sample
from sensorlake.sources.tables import read_table

WINDOW = 32
LEARNED_STRIDE = 16  # learning chooses its examples from windows that start so many words apart
HIDDEN = 6
BITS = 17
INPUTS = 4
RUN = 3072  # neighbouring windows that are read at once
UNKNOWN = 0.25  # share of words that learning shows as unknown
PRIOR = 2.0  # documents that a word must outweigh before it says anything

Weights = dict[str, np.ndarray]


class Toxicity(NamedTuple):
    """Evidence of words and letter sequences, network weights, and the scale of the final score."""

    word: np.ndarray
    letters: np.ndarray
    weights: Weights
    scale: tuple[float, float]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gate(x: np.ndarray) -> np.ndarray:
    """A sigmoid of straight lines, many times cheaper than the smooth one; new states take the place of tanh in the same way."""
    return np.clip(x / 4 + 0.5, 0, 1)


def _letter_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of four bytes of each word, its beginning counted as one, and where each word's start."""
    size = end - start
    begin = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(begin[-1]) - np.repeat(begin[:-1], size)
    at = np.repeat(start, size) + place
    code = np.zeros(len(at), np.uint64)
    for back in range(4):
        byte = np.where(place >= back, LOWER[data[np.maximum(at - back, 0)]], 0).astype(np.uint64)
        code = code * np.uint64(256) + byte
    return mixed(code) >> np.uint64(64 - BITS), begin[:-1]


def _word_slots(code: np.ndarray) -> np.ndarray:
    return (code >> np.uint64(64 - BITS)).astype(np.int64)


def _texts_with(rows: np.ndarray, codes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How many good and how many toxic texts have each code."""
    pairs = np.unique(rows.astype(np.int64) << BITS | codes.astype(np.int64))
    return np.bincount(toxic[pairs >> BITS] << BITS | pairs & ((1 << BITS) - 1), minlength=2 << BITS).reshape(2, -1)


def learn_evidence(sample: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of toxicity given a word and given a letter sequence, shrunk towards none for rare ones."""
    counts = np.zeros((2, 2, 1 << BITS), np.int64)
    for batch in blocks(iter([sample])):
        block, toxic = texts(batch.column("text")), batch.column("label").to_numpy().astype(np.int64)
        found = words(block, ALPHANUMERIC)
        codes, begin = _letter_codes(block.data, found.start, found.end)
        counts[0] += _texts_with(found.row, _word_slots(found.code), toxic)
        counts[1] += _texts_with(np.repeat(found.row, np.diff(np.append(begin, len(codes)))), codes, toxic)
    share = (sample.column("label").to_numpy().sum() + 1) / (len(sample) + 2)
    odds = (counts[:, 1] + PRIOR * share) / (counts[:, 0] + PRIOR * (1 - share)) * (1 - share) / share
    word, letters = np.log(odds).astype(np.float32)
    return word, letters


def inputs(block: Texts, found: Words, word: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Network inputs of the distinct words of a block, and which of them each word is."""
    codes, example, which = np.unique(found.code, return_index=True, return_inverse=True)
    table = np.zeros((len(codes) + 1, INPUTS), np.float32)  # the last row is padding
    if len(codes):
        grams, begin = _letter_codes(block.data, found.start[example], found.end[example])
        strength = letters[grams.astype(np.int64)]
        table[:-1, 0] = word[_word_slots(codes)]
        table[:-1, 1] = np.maximum.reduceat(strength, begin)
        table[:-1, 2] = np.add.reduceat(strength, begin) / np.diff(np.append(begin, len(grams)))
        table[:-1, 3] = 1
    return table, which


def text_windows(bounds: np.ndarray, stride: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Row and first word of overlapping windows that cover every word of every row."""
    size = np.diff(bounds)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // stride)), 0)
    row = np.repeat(np.arange(len(size)), count)
    return row, bounds[:-1][row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * stride


def window_words(first: np.ndarray, row: np.ndarray, bounds: np.ndarray, which: np.ndarray, padding: int) -> np.ndarray:
    at = first[:, None] + np.arange(WINDOW)
    inside = at < bounds[1:][row][:, None]
    return np.where(inside, which[np.minimum(at, len(which) - 1)], padding) if len(which) else at


def read(net: Weights, table: np.ndarray, ids: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Log odds of each window. ``trace`` gets what the gradient needs."""
    held = (ids != len(table) - 1).astype(np.float32)
    states = np.zeros((WINDOW, len(ids), 2 * HIDDEN), np.float32)
    for way in (0, 1):
        fed, back = table @ net["in"][way], net["back"][way]
        state = np.zeros((len(ids), HIDDEN), np.float32)
        for t in range(WINDOW) if way == 0 else range(WINDOW - 1, -1, -1):
            given = fed[ids[:, t]]
            gates = _gate(given[:, : 2 * HIDDEN] + state @ back[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN] * held[:, t, None], gates[:, HIDDEN:]
            new = np.clip(given[:, 2 * HIDDEN :] + (reset * state) @ back[:, 2 * HIDDEN :], -1, 1)
            if trace is not None:
                trace.append((way, t, state, gates, new))
            state = state + update * (new - state)
            states[t, :, way * HIDDEN : (way + 1) * HIDDEN] = state
    weight = np.where(held.T > 0, states @ net["attend"], -30)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    if trace is not None:
        trace.append((held, states, weight, pooled))
    return pooled @ net["out"][:-1] + net["out"][-1]


def gradient(net: Weights, table: np.ndarray, ids: np.ndarray, toxic: np.ndarray) -> Weights:
    """Gradient of the mean log loss by back-propagation through both directions."""
    trace: list = []
    error = (_sigmoid(read(net, table, ids, trace)) - toxic) / len(ids)
    held, states, weight, pooled = trace.pop()
    slope = {k: np.zeros_like(v) for k, v in net.items()}
    slope["out"][:-1], slope["out"][-1] = pooled.T @ error, error.sum()
    d_pooled = error[:, None] * net["out"][:-1]
    d_weight = weight * (np.einsum("tnh,nh->tn", states, d_pooled) - (pooled * d_pooled).sum(axis=1))
    slope["attend"] = np.einsum("tn,tnh->h", d_weight, states)
    d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * net["attend"]
    carried = np.zeros((len(ids), HIDDEN), np.float32)
    for i in range(len(trace) - 1, -1, -1):
        way, t, state, gates, new = trace[i]
        if i == WINDOW - 1:
            carried = np.zeros_like(carried)  # the other direction begins
        back, keep = net["back"][way], held[:, t, None]
        total = carried + d_states[t, :, way * HIDDEN : (way + 1) * HIDDEN]
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        d_new = total * update * keep * (np.abs(new) < 1)
        d_reset_state = d_new @ back[:, 2 * HIDDEN :].T
        d_gates = np.concatenate([total * keep * (new - state), d_reset_state * state], axis=1) * ((gates > 0) & (gates < 1)) / 4
        slope["back"][way][:, : 2 * HIDDEN] += state.T @ d_gates
        slope["back"][way][:, 2 * HIDDEN :] += (reset * state).T @ d_new
        slope["in"][way] += table[ids[:, t]].T @ np.concatenate([d_gates, d_new], axis=1)
        carried = total * (1 - update * keep) + d_reset_state * reset + d_gates @ back[:, : 2 * HIDDEN].T
    return slope


def train(table: np.ndarray, ids: np.ndarray, toxic: np.ndarray, steps: int = 250, batch: int = 256, seed: int = 3) -> Weights:
    """Fit the network by Adam on windows of words.

    Now and then a word is shown as if it were unknown, so the network also learns to judge by letters.
    """
    draw = np.random.default_rng(seed)
    known = len(table) - 1
    table = np.concatenate([table[:-1], table[:-1] * np.float32([0, 1, 1, 1]), table[-1:]])
    net = {
        "in": draw.normal(0, 0.3, (2, INPUTS, 3 * HIDDEN)), "back": draw.normal(0, 0.2, (2, HIDDEN, 3 * HIDDEN)),
        "attend": draw.normal(0, 0.3, 2 * HIDDEN), "out": np.append(draw.normal(0, 0.3, 2 * HIDDEN), 0.0),
    }
    net = {k: v.astype(np.float32) for k, v in net.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(ids) else 1):
        chosen = draw.integers(0, len(ids), min(batch, len(ids)))
        seen = ids[chosen]
        seen = seen + known * ((seen == known) | (draw.random(seen.shape) < UNKNOWN))
        for k, g in gradient(net, table, seen, toxic[chosen]).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            net[k] = (net[k] - 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def read_runs(net: Weights, fed: list[np.ndarray], size: int) -> np.ndarray:
    """Log odds of the ``size`` windows that begin at consecutive words, all of them full.

    The same as ``read``, but step t of neighbouring windows reads one slice of the words' inputs
    ``fed``, which hold the gates' scale and offset already.
    """
    weight, said = np.zeros((2, WINDOW, size), np.float32)
    gates, new, parts = (np.empty((k, size), np.float32) for k in (2 * HIDDEN, HIDDEN, 2))
    update, reset = gates[:HIDDEN], gates[HIDDEN:]
    for way in (0, 1):
        back = net["back"][way].T
        to_gates, to_new = back[: 2 * HIDDEN] / 4, np.ascontiguousarray(back[2 * HIDDEN :])
        own = slice(way * HIDDEN, (way + 1) * HIDDEN)
        pool = np.stack([net["attend"][own], net["out"][own]])
        state = np.zeros((HIDDEN, size), np.float32)
        for t in range(WINDOW) if way == 0 else range(WINDOW - 1, -1, -1):
            given = fed[way][:, t : t + size]
            np.matmul(to_gates, state, out=gates)
            gates += given[: 2 * HIDDEN]
            np.clip(gates, 0, 1, out=gates)
            reset *= state
            np.matmul(to_new, reset, out=new)
            new += given[2 * HIDDEN :]
            np.clip(new, -1, 1, out=new)
            new -= state
            new *= update
            state += new
            np.matmul(pool, state, out=parts)
            weight[t] += parts[0]
            said[t] += parts[1]
    weight -= weight.max(axis=0)
    np.exp(weight, out=weight)
    said *= weight
    return said.sum(axis=0) / weight.sum(axis=0) + net["out"][-1]


def worst_windows(model: Toxicity, column: pa.Array) -> np.ndarray:
    """The highest log odds of any window of each text; -30 for texts without words."""
    once = column.dictionary_encode()
    if len(once.dictionary) + once.null_count < len(column):
        # Equal texts are read once.
        worst = worst_windows(model, once.dictionary)
        return np.append(worst, -30.0)[once.indices.fill_null(len(worst)).to_numpy(zero_copy_only=False)]
    block = texts(column)
    found = words(block, ALPHANUMERIC)
    table, which = inputs(block, found, model.word, model.letters)
    size = np.diff(found.bounds)
    worst = np.full(len(block), -30.0)
    short = np.flatnonzero((size > 0) & (size < WINDOW))
    for part in range(0, len(short), 4096):
        row = short[part : part + 4096]
        worst[row] = read(model.weights, table, window_words(found.bounds[row], row, found.bounds, which, len(table) - 1))
    long = np.flatnonzero(size >= WINDOW)
    if len(long):
        # The words of long texts in a row; windows that reach into the next text are read along and left out.
        which = which[np.repeat(size >= WINDOW, size)]
        begin = np.cumsum(size[long]) - size[long]
        scale, offset = (np.repeat(k, [2 * HIDDEN, HIDDEN]).astype(np.float32) for k in ([0.25, 1], [0.5, 0]))
        given = [np.ascontiguousarray((table @ way * scale + offset).T) for way in model.weights["in"]]
        odds = np.full(len(which), -np.inf, np.float32)
        for at in range(0, len(which) - WINDOW + 1, RUN):
            run = min(RUN, len(which) - WINDOW + 1 - at)
            fed = [np.take(g, which[at : at + run + WINDOW - 1], axis=1) for g in given]
            odds[at : at + run] = read_runs(model.weights, fed, run)
        inside = np.arange(len(which)) <= np.repeat(begin + size[long] - WINDOW, size[long])
        worst[long] = np.maximum.reduceat(np.where(inside, odds, -np.inf), begin)
    return worst


def fit_toxicity(sample: pa.Table) -> Toxicity:
    """Learn from a table with columns ``text`` and ``label`` (1 for toxic).

    Each half of the texts trains the network with evidence from the other half,
    as unseen texts will be read. A toxic text's window of strongest evidence
    stands for it; of other texts, that window and a random one do. The scale
    turns a text's worst window into a probability.
    """
    rows = pa.RecordBatch.from_arrays([sample.column(c).combine_chunks() for c in ("text", "label")], names=["text", "label"])
    half = np.zeros(len(rows), np.int64)
    half[np.argsort(rows.column("label").to_numpy(), kind="stable")] = np.arange(len(rows)) % 2  # each class in both
    draw = np.random.default_rng(1)
    tables, windows, toxic, held = [np.zeros((0, INPUTS), np.float32)], [np.zeros((0, WINDOW), np.int64)], [np.zeros(0)], 0
    for k in (0, 1):
        evidence = learn_evidence(rows.filter(pa.array(half != k)))
        for batch in blocks(iter([rows.filter(pa.array(half == k))])):
            block, label = texts(batch.column("text")), batch.column("label").to_numpy()
            found = words(block, ALPHANUMERIC)
            table, which = inputs(block, found, *evidence)
            row, first = text_windows(found.bounds, LEARNED_STRIDE)
            if not len(row):
                continue
            ids = window_words(first, row, found.bounds, which, len(table) - 1)
            strength = table[ids, :2].max(axis=(1, 2))
            strongest = np.lexsort((strength, row))[np.append(row[1:] != row[:-1], True)]
            good = np.flatnonzero(label[row] == 0)
            chosen = np.concatenate([strongest, draw.choice(good, min(len(good), len(strongest)), replace=False)])
            # Only the words of chosen windows are kept.
            used, ids = np.unique(ids[chosen], return_inverse=True)
            tables.append(table[used])
            windows.append(ids.reshape(-1, WINDOW) + held)
            toxic.append(label[row[chosen]])
            held += len(used)
    table, ids = np.concatenate([*tables, np.zeros((1, INPUTS), np.float32)]), np.concatenate(windows)
    # Every block has its own padding, all of it without input.
    net = train(table, np.where(table[ids, 3] == 0, len(table) - 1, ids), np.concatenate(toxic))
    model = Toxicity(*learn_evidence(rows), net, (1.0, 0.0))
    label = rows.column("label").to_numpy()
    if len(set(label.tolist())) < 2:
        return model._replace(scale=(0.0, -5.0))
    worst = np.concatenate([worst_windows(model, b.column("text")) for b in blocks(iter([rows]))])
    return model._replace(scale=_scale(worst, label))


def _scale(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that put one half at the cut with fewest errors."""
    order = np.argsort(worst)
    errors = np.concatenate([[0], np.cumsum(np.where(toxic[order] == 1, 1, -1))])
    best = np.flatnonzero(errors == errors.min())
    ends = np.concatenate([[worst[order[0]] - 1], worst[order], [worst[order[-1]] + 1]])
    # Of equally good cuts, the one in the widest gap.
    cut = max(best, key=lambda k: ends[k + 1] - ends[k])
    return 1.0, -float((ends[cut] + ends[cut + 1]) / 2)


def score_toxicity(docs: DataFrame, model: Toxicity, column: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for more toxic) and ``predicted`` (1 from 0.5 on).

    All overlapping windows of the whole text are read. Texts without words,
    null and empty ones included, score close to 0. Columns of ``docs`` named
    like the results are replaced.
    """
    added = T.StructType.fromDDL("score double, predicted int")
    kept = [c for c in docs.columns if c not in added.names]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, column):
            odds = _sigmoid(model.scale[0] * worst_windows(model, batch.column(column)) + model.scale[1])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(odds), pa.array((odds >= 0.5).astype(np.int32))], names=[*kept, *added.names]
            )

    return docs.mapInArrow(score, T.StructType([docs.schema[c] for c in kept] + added.fields))


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 3000, most_chars: int = 50_000) -> Toxicity:
    """A model from at most ``most`` labelled documents of each class; those whose checksum modulo 5 is 0 are left out."""
    return fit_toxicity(labelled_sample(docs, labels.filter(~held_out(0, 5)), "toxic", most, most_chars).orderBy("doc_id").toArrow())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(0, 5).alias("held_out"), F.col("score"), "predicted")


def not_toxic(docs: DataFrame, model: Toxicity) -> DataFrame:
    """The documents that are not predicted toxic, with their own columns."""
    return unpacked(score_toxicity(packed(docs), model).filter("predicted = 0"), docs.columns)
