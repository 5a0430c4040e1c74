"""Counts of fingerprints over a whole corpus in a table of fixed size."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


SEGMENTS = 16


def hashed_counts(
    rows: DataFrame, codes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int
) -> np.ndarray:
    """How often the fingerprints of each bucket occur in all of ``rows``.

    ``codes`` gives the fingerprints in a batch of rows, part by part; a fingerprint's bucket
    is its lowest ``bits`` bits. Every task counts its own rows, the counts are
    summed segment by segment on the executors, and only the table of
    ``2**bits`` numbers, whose size does not depend on the data, reaches the
    caller. A bucket's count is never below the count of any of its fingerprints.
    """
    size = 1 << bits
    mask, width = np.uint64(size - 1), size // SEGMENTS

    def packed(tables: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for segment, counts in tables:
            yield pa.RecordBatch.from_pydict(
                {"segment": [segment], "counts": [zlib.compress(counts.astype(np.int64).tobytes(), 1)]},
                pa.schema({"segment": pa.int32(), "counts": pa.binary()}),
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.uint32)
        for batch in batches:
            for part in codes(batch):
                found, times = np.unique(part & mask, return_counts=True)
                total[found.astype(np.int64)] += times.astype(np.uint32)
        yield from packed((k, part) for k, part in enumerate(total.reshape(SEGMENTS, width)) if part.any())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(zlib.decompress(counts.as_py()), np.int64)
                sums[segment] = sums.get(segment, 0) + part
        yield from packed(iter(sums.items()))

    schema = "segment int, counts binary"
    sums = rows.mapInArrow(count, schema).repartition(SEGMENTS, "segment").mapInArrow(add, schema)
    table = np.zeros((SEGMENTS, width), np.int64)
    for row in sums.collect():
        table[row.segment] = np.frombuffer(zlib.decompress(row.counts), np.int64)
    return table.reshape(-1)
