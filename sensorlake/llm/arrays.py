"""Word spans and fingerprints of whole Arrow text columns, computed with numpy.

A block of texts is one run of UTF-8 bytes with row offsets. Splitting it into
words and fingerprinting them takes a few array operations per block instead of
a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes that are part of a word: everything but white space, or letters, digits and non-ASCII only.
_BYTES = np.arange(256)
SPACED = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
PLACES = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Texts(NamedTuple):
    """UTF-8 bytes of a column of texts and the offsets of its rows (null texts are empty)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of a block in text order: byte span, fingerprint, and each row's word range."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    bounds: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding about ``most`` bytes of text each, one row at least."""
    for batch in batches:
        ends = texts(batch.column(column)).offsets[1:]
        at = 0
        while at < len(ends):
            base = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def texts(column: pa.Array) -> Texts:
    """The bytes of an Arrow text column, without copying where it has no nulls."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return Texts(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends.astype(np.int64) - int(ends[0]))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(code: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all bits."""
    code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return code ^ (code >> np.uint64(32))


def fingerprints(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each byte span; equal spans have equal fingerprints."""
    if not len(start):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(19, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never passes the end of its row."""
    size = len(inside)
    cut = np.zeros(size + 1, bool)
    cut[offsets] = True
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    return np.flatnonzero(inside & (~before | cut[:size])), np.flatnonzero(inside & (~after | cut[1:])) + 1


def words(block: Texts, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """The words of each row: longest runs of ``word_bytes``, A-Z lower-cased before fingerprinting."""
    start, end = spans(word_bytes[block.data], block.offsets)
    data = LOWER[block.data] if lower else block.data
    return Words(start, end, fingerprints(data, start, end), np.searchsorted(start, block.offsets))


def windows(found: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of every run of ``size`` words within a row.

    With ``short``, a row of fewer words, but not none, gives its whole
    sequence as one window.
    """
    count = np.diff(found.bounds)
    row_end = np.repeat(found.bounds[1:], count)
    first = np.arange(len(found.code))
    keep = first + size <= row_end
    if short:
        keep |= (np.repeat(count, count) < size) & (first == np.repeat(found.bounds[:-1], count))
    first, row_end = first[keep], row_end[keep]
    code = np.zeros(len(first), np.uint64)
    padded = np.concatenate([found.code, np.zeros(size, np.uint64)])
    for place in range(size):
        part = padded[first + place] * PLACES[place]
        code += np.where(first + place < row_end, part, np.uint64(0)) if short else part
    return first, mixed(code)
