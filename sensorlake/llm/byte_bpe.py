"""Encode texts to byte-level BPE identifiers and decode them again.

Documents are taken in blocks. The distinct pieces that a task has not met before
are merged once each by a Spark higher-order function that folds ranked merges
over the piece's symbols, with the rank table as a literal. Every document's
identifiers are then put together from its pieces, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.arrays import blocks, fingerprints, texts
from sensorlake.llm.pieces import piece_starts
from sensorlake.llm.token_counts import merge
from sensorlake.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
BUCKETS = 65_537
# Added to identifiers in lists that also hold ranks; larger than any rank.
SYMBOL = 1 << 20
# A fold copies the piece at each step. Longer pieces, such as pages of one repeated sign, are merged with a heap.
FOLDED_BYTES = 400
# A task forgets the pieces that it has met once they hold this many bytes, and merges them anew when they return.
REMEMBERED_BYTES = 6_000_000


class Pairs(dict):
    """Rank and result of merging two identifiers, looked up in the vocabulary when first asked for."""

    def __init__(self, vocabulary: str) -> None:
        self.ids, self.pieces = read_ids(vocabulary), read_pieces(vocabulary)

    def get(self, pair: tuple[int, int], default: object = None) -> object:
        rank = self.ids.get(self.pieces[pair[0]] + self.pieces[pair[1]])
        return default if rank is None else (rank, rank)

    def __contains__(self, pair: object) -> bool:
        return self.get(pair) is not None

    def __getitem__(self, pair: tuple[int, int]) -> tuple[int, int]:
        return self.get(pair)


def _vocabulary_lines(vocabulary: str) -> Iterator[tuple[bytes, int]]:
    return ((base64.b64decode(a), int(b)) for a, b in map(str.split, filter(None, vocabulary.splitlines())))


@lru_cache(maxsize=1)
def read_ids(vocabulary: str) -> dict[bytes, int]:
    """The identifier of every byte string in a vocabulary of lines ``base64 rank``, where ranks are identifiers."""
    return dict(_vocabulary_lines(vocabulary))


def mergeable_pairs(vocabulary: str) -> Iterator[tuple[int, int, int]]:
    """Left and right identifier and rank of every merge: any pair whose joined bytes have a rank merges at that rank."""
    ids = read_ids(vocabulary)
    for piece, rank in ids.items():
        for cut in range(1, len(piece)):
            left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
            if left is not None and right is not None:
                yield left, right, rank


@lru_cache(maxsize=1)
def read_pieces(vocabulary: str) -> list[bytes]:
    """The byte string of every identifier, empty where an identifier is free."""
    by_id = {rank: piece for piece, rank in _vocabulary_lines(vocabulary)}
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


@lru_cache(maxsize=1)
def byte_ranks(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """The identifier of every single byte, and the rank of every pair of bytes (-1: they don't merge)."""
    ids = read_ids(vocabulary)
    single = np.array([ids[bytes([i])] for i in range(256)])
    return single, np.array([[ids.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)])


def rank_table(vocabulary: str) -> Column:
    """The mergeable pairs as a literal: buckets of short maps, because Spark reads a map from end to end."""
    buckets: list[dict[int, int]] = [{} for _ in range(BUCKETS)]
    for left, right, rank in mergeable_pairs(vocabulary):
        key = ((left + SYMBOL) << 21) + right + SYMBOL
        buckets[key % BUCKETS][key] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,bigint>>").cast("array<map<bigint,int>>")


def chains(data: np.ndarray, start: np.ndarray, end: np.ndarray, single: np.ndarray, pair: np.ndarray) -> pa.Array:
    """Each byte string as a list: null, then every symbol plus ``SYMBOL`` and the rank of its merge with the next one."""
    size = end - start
    first = np.cumsum(size) - size
    byte = data[np.repeat(start - first, size) + np.arange(size.sum())]
    place = 2 * np.arange(len(byte)) + np.repeat(np.arange(len(size)), size) + 1
    value = np.full(2 * len(byte) + len(size), -1, np.int32)
    value[place] = single[byte] + SYMBOL
    value[place[:-1] + 1] = pair[byte[:-1], byte[1:]]
    value[(place + 1)[first + size - 1]] = -1
    ends = np.append(0, np.cumsum(2 * size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(value, mask=value < 0))


def fold_merges(chain: Column, table: Column) -> Column:
    """The symbols of ``chain`` after all merges: each step joins the neighbours of lowest rank, the leftmost if several.

    Symbols are larger than any rank, so the smallest value of the list is the
    next merge, or a symbol once nothing merges. A step looks up only the ranks
    of the new symbol with its two neighbours.
    """

    def rank(left: Column, right: Column) -> Column:
        key = F.shiftleft(left.cast("long"), 21) + right
        return F.try_element_at(F.get(table, (key % BUCKETS).cast("int")), key)

    def step(state: Column, _: Column) -> Column:
        def joined(at: Column) -> Column:
            lowest = F.get(state, at - 1)
            new = lowest + SYMBOL
            between = F.array(rank(F.get(state, at - 4), new), new, rank(new, F.get(state, at + 2)))
            merged = F.concat(F.slice(state, 1, at - 3), between, F.slice(state, at + 3, F.lit(2 * FOLDED_BYTES)))
            return F.when(lowest < SYMBOL, merged).otherwise(state)

        return F.get(F.transform(F.array(F.array_position(state, F.array_min(state)).cast("int")), joined), 0)

    merges = F.slice(chain, 1, F.shiftright(F.size(chain), 1) - 1)
    return F.aggregate(merges, chain, step, lambda state: F.transform(F.filter(state, lambda x: x >= SYMBOL), lambda x: x - SYMBOL))


def _ragged(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen lists laid end to end, and the end of each."""
    begin, size = ends[:-1][chosen], np.diff(ends)[chosen]
    to = np.concatenate([[0], np.cumsum(size)])
    return values[np.repeat(begin - to[:-1], size) + np.arange(to[-1])], to


@lru_cache(maxsize=1)
def _joined_pieces(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all identifiers end to end, and where each one's end, from 0."""
    pieces = read_pieces(vocabulary)
    return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)])


def _decoded(token_ids: pa.Array, vocabulary: str) -> pa.Array:
    """The pieces of each row's identifiers, end to end."""
    token_ids = token_ids.cast(pa.binary()).fill_null(b"")
    size = pa.compute.binary_length(token_ids).to_numpy().astype(np.int64) // 4
    ids = np.frombuffer(b"".join(token_ids.to_pylist()), "<u4")
    found, to = _ragged(*_joined_pieces(vocabulary), ids)
    ends = to[np.concatenate([[0], np.cumsum(size)])].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(found)])


def _packed(batch: pa.RecordBatch) -> bytes:
    """The batch as compressed bytes, small enough for many of them to wait in one Arrow batch."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(value: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(value.as_buffer()).read_next_batch()


def encode(
    docs: DataFrame, path: str, column: str = "text", back: bool = False, check: bool = False, keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``token_ids``: identifiers as little-endian unsigned 32-bit integers, without special tokens.

    With ``back``, ``decoded`` holds the bytes that the identifiers stand for, as
    ``decode`` gives them; with ``check``, ``round_trip`` tells whether these are the text's. ``keep`` names the columns of ``docs`` to return
    (default: all). ``path`` names a vocabulary file that the driver can
    read. Null and empty texts give empty values. Columns of ``docs`` named like
    the results are replaced.
    """
    with open(path, encoding="ascii") as file:
        vocabulary = file.read()
    added = {"token_ids": T.BinaryType(), **({"decoded": T.BinaryType()} if back else {}), **({"round_trip": T.BooleanType()} if check else {})}
    fields = [docs.schema[c] for c in keep or docs.columns if c not in added]
    names = [f.name for f in fields]
    checked = [column] if check and column not in names else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, pairs = read_ids(vocabulary), Pairs(vocabulary)
        # Fingerprints of the pieces met, sorted, and the number of each.
        met, number, held = np.zeros(0, np.uint64), np.zeros(0, np.int32), 0
        for batch in blocks(batches, column):
            if held > REMEMBERED_BYTES:
                met, number, held = met[:0], number[:0], 0
            block = texts(batch.column(column))
            raw, start = block.data.tobytes(), piece_starts(block)
            end = np.append(start[1:], len(raw))[: len(start)]
            code, example, which = np.unique(fingerprints(block.data, start, end), return_index=True, return_inverse=True)
            at = np.searchsorted(met, code)
            known = np.append(met, np.uint64(0))[at] == code if len(met) else np.zeros(len(code), bool)
            known &= at < len(met)
            place = np.where(known, np.append(number, -1)[at], -1).astype(np.int32)
            new = np.flatnonzero(place < 0)
            fixed, is_left = [], np.zeros(len(new), bool)
            for i, (a, b) in enumerate(zip(start[example[new]].tolist(), end[example[new]].tolist(), strict=True)):
                whole = ids.get(raw[a:b])
                if whole is not None:
                    fixed.append([whole])
                elif b - a > FOLDED_BYTES:
                    symbols = [ids[raw[x : x + 1]] for x in range(a, b)]
                    merge(symbols, pairs)
                    fixed.append([s for s in symbols if s is not None])
                else:
                    is_left[i] = True
            left = chains(block.data, start[example[new[is_left]]], end[example[new[is_left]]], *byte_ranks(vocabulary))
            # Pieces are numbered in the order in which the other side gets them: first the finished ones, then the merged.
            ordered = np.concatenate([new[~is_left], new[is_left]])
            before = len(met)
            place[ordered] = np.arange(before, before + len(ordered))
            met, number = np.insert(met, at[new], code[new]), np.insert(number, at[new], place[new])
            held += int((end - start)[example[new]].sum())
            work = pa.RecordBatch.from_arrays(
                [pa.array([before]), pa.array([place[which]], pa.list_(pa.int32())),
                 pa.array([np.searchsorted(start, block.offsets)], pa.list_(pa.int32())), pa.array([fixed], pa.list_(pa.list_(pa.int32())))],
                names=["before", "pieces", "ends", "fixed"],
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array([_packed(batch.select([*names, *checked]))], pa.binary()), pa.array([_packed(work)], pa.binary()), pa.ListArray.from_arrays([0, len(left)], left)],
                names=["rows", "work", "open"],
            )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Identifiers of the pieces that the task has met, end to end. Blocks arrive in the order in which ``cut`` gave them.
        ids, ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)
        for batch in batches:
            for i in range(len(batch)):
                rows, work = _unpacked(batch.column("rows")[i]), _unpacked(batch.column("work")[i])
                before = work.column("before")[0].as_py()
                ids, ends = ids[: ends[before]], ends[: before + 1]
                for lists in (work.column("fixed")[0].values, batch.column("merged")[i].values):
                    size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                    ends = np.concatenate([ends, ends[-1] + np.cumsum(size)])
                    ids = np.concatenate([ids, lists.flatten().to_numpy().astype("<u4")])
                found, to = _ragged(ids, ends, work.column("pieces")[0].values.to_numpy())
                size = (to[work.column("ends")[0].values.to_numpy()] * 4).astype(np.int32)
                tokens = pa.Array.from_buffers(pa.binary(), len(size) - 1, [None, pa.py_buffer(size), pa.py_buffer(found)])
                values = {"token_ids": tokens}
                if back or check:
                    values["decoded"] = _decoded(tokens, vocabulary)
                if check:
                    values["round_trip"] = pa.compute.equal(values["decoded"], rows.column(column).cast(pa.binary()).fill_null(b""))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), *(values[c] for c in added)], names=[*names, *added])

    table = rank_table(vocabulary)
    # As a lambda's argument the table stands in the plan once, not at every use.
    folded = F.get(F.transform(F.array(table), lambda ranks: F.transform("open", lambda s: fold_merges(s, ranks))), 0)
    merged = docs.mapInArrow(cut, "rows binary, work binary, open array<array<int>>").select("rows", "work", folded.alias("merged"))
    return merged.mapInArrow(join, T.StructType([*fields, *(T.StructField(c, kind) for c, kind in added.items())]))


def decode(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``decoded``: the bytes that ``token_ids`` stand for, piece after piece.

    Null identifiers give an empty value. A column of ``docs`` named ``decoded`` is replaced.
    """
    with open(path, encoding="ascii") as file:
        vocabulary = file.read()
    names = [c for c in docs.columns if c != "decoded"]

    def concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = _decoded(batch.column("token_ids"), vocabulary)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), decoded], names=[*names, "decoded"])

    return docs.mapInArrow(concatenate, T.StructType([*(docs.schema[c] for c in names), T.StructField("decoded", T.BinaryType())]))


def document_round_trips(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Token count of every document and digests of its identifiers and of the text decoded from them.

    ``folder`` holds the vocabulary (default: ``TOKENIZER_DIR``).
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, path, back=True, keep=["doc_id"]).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
