"""Count the tokens of texts under a byte-pair vocabulary without producing them.

Every merge of two neighbours lowers a piece's number of symbols by one, so its
token count is its number of bytes less its merges.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.arrays import Texts, blocks, fingerprints, texts
from sensorlake.llm.pieces import piece_starts
from sensorlake.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
REMEMBERED = 1_000_000


class Merges(NamedTuple):
    """Symbols of the 256 bytes, rank and result of every merge, and strings that are one token."""

    symbols: list[int]
    pairs: dict[tuple[int, int], tuple[int, int]]
    special: re.Pattern[bytes] | None


def read_merges(vocabulary: str) -> Merges:
    """The merges of a byte-level BPE file in the ``tokenizers`` JSON format."""
    model = json.loads(vocabulary)
    ids = model["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
    pairs = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
    special = sorted((t["content"].encode() for t in model["added_tokens"]), key=len, reverse=True)
    return Merges(
        [ids[c] for c in byte_characters()], pairs, re.compile(b"|".join(map(re.escape, special))) if special else None
    )


def byte_characters() -> list[str]:
    """The character by which such files write each byte: itself if printable, else one from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def merge(symbols: list[int | None], pairs: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Merge neighbours in order of rank, leftmost first; the number of merges.

    A heap holds the mergeable pairs and two lists link each symbol to its
    neighbours. In ``symbols`` a merged pair leaves its result and a None.
    """
    size, merged = len(symbols), 0
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(pairs[p][0], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in pairs]
    heapq.heapify(heap)
    while heap:
        rank, at = heapq.heappop(heap)
        right = after[at]
        if right == size or symbols[at] is None:
            continue
        known = pairs.get((symbols[at], symbols[right]))
        if known is None or known[0] != rank:
            continue  # a neighbour has changed since
        symbols[at], symbols[right] = known[1], None
        merged += 1
        follow = after[at] = after[right]
        if follow < size:
            before[follow] = at
            if (pair := pairs.get((known[1], symbols[follow]))) is not None:
                heapq.heappush(heap, (pair[0], at))
        lead = before[at]
        if lead >= 0 and (pair := pairs.get((symbols[lead], known[1]))) is not None:
            heapq.heappush(heap, (pair[0], lead))
    return merged


def token_counts(block: Texts, merges: Merges, known: dict[int, int]) -> np.ndarray:
    """Tokens of each row; ``known`` remembers the counts of pieces by fingerprint."""
    raw = block.data.tobytes()
    special = [m.span() for m in merges.special.finditer(raw)] if merges.special else []
    inside = np.searchsorted(block.offsets, [a for a, _ in special], "right") == np.searchsorted(block.offsets, [b - 1 for _, b in special], "right")
    special = np.array(special, np.int64).reshape(-1, 2)[inside]
    cuts = np.union1d(block.offsets, special) if len(special) else block.offsets
    start = piece_starts(Texts(block.data, cuts))
    end = np.append(start[1:], len(raw))[: len(start)]
    counts = np.zeros(len(start), np.int64)
    alone = np.zeros(len(raw) + 1, np.int64)
    np.add.at(alone, special[:, 0], 1)
    np.add.at(alone, special[:, 1], -1)
    plain = np.flatnonzero(np.cumsum(alone)[start] == 0)
    codes, example, which = np.unique(fingerprints(block.data, start[plain], end[plain]), return_index=True, return_inverse=True)
    sizes = []
    for code, a, b in zip(codes.tolist(), start[plain][example].tolist(), end[plain][example].tolist(), strict=True):
        size = known.get(code)
        if size is None:
            if len(known) >= REMEMBERED:
                known.clear()
            size = known[code] = b - a - merge([merges.symbols[x] for x in raw[a:b]], merges.pairs)
        sizes.append(size)
    if sizes:
        counts[plain] = np.array(sizes, np.int64)[which]
    total = np.zeros(len(start) + 1, np.int64)
    np.cumsum(counts, out=total[1:])
    extra = np.bincount(np.searchsorted(block.offsets, special[:, 0], "right") - 1, minlength=len(block))
    return np.diff(total[np.searchsorted(start, block.offsets)]) + extra


@lru_cache(maxsize=1)
def _remembered(vocabulary: str) -> tuple[Merges, dict[int, int]]:
    """One vocabulary and its counted pieces for all tasks of a worker."""
    return read_merges(vocabulary), {}


def count_tokens(docs: DataFrame, path: str, column: str = "text", limit: int = LIMIT) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and whether the tokens exceed ``limit``.

    ``path`` names a vocabulary file that the driver can read. Special strings
    inside a text are one token each. Null and empty texts have no tokens.
    Columns of ``docs`` named like the results are replaced.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    added = T.StructType.fromDDL("n_bytes long, n_tokens long, over_limit boolean")
    names = [c for c in docs.columns if c not in added.names]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, known = _remembered(vocabulary)
        for batch in blocks(batches, column):
            block = texts(batch.column(column))
            tokens = token_counts(block, merges, known)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(np.diff(block.offsets)), pa.array(tokens), pa.array(tokens > limit)],
                names=[*names, *added.names],
            )

    return docs.mapInArrow(count, T.StructType([docs.schema[c] for c in names] + added.fields))


def document_token_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; ``folder`` holds the vocabulary (default: ``TOKENIZER_DIR``)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.col("text"))
    return count_tokens(docs, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)).drop("text")
