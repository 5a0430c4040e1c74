"""Compare the rows that share a key, however many there are, in blocks spread over tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = "tile"


def in_tiles(rows: DataFrame, key: list[str], item: str, block: int) -> DataFrame:
    """``rows`` dealt so that any two of equal ``key`` meet in one run, with the run's number in ``tile``.

    A run is sorted within its partition and has up to about twice ``block`` rows. Keys with
    more rows are cut into blocks by a hash of ``item``, and each block meets every other one in a run of its own.
    """
    long_keys = rows.groupBy(*key).agg(F.ceil(F.count("*") / block).alias("blocks")).filter("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64(item), blocks)
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: F.least(k, own) * (1 << 31) + F.greatest(k, own))
    dealt = rows.join(long_keys, key, "left").select(*rows.columns, F.explode(tiles).alias(TILE))
    return dealt.repartition(*key, TILE).sortWithinPartitions(*key, TILE)


def whole_runs(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that never end within a run, each with the place of every row in its run, counted from 0."""
    rest: pa.RecordBatch | None = None
    for batch in and_end(batches):
        rows = pa.concat_batches([b for b in (rest, batch) if b is not None]) if rest or batch else None
        if not rows:
            continue
        runs = np.stack([rows.column(c).to_numpy() for c in (*key, TILE)])
        begin = np.flatnonzero(np.append(True, (runs[:, 1:] != runs[:, :-1]).any(axis=0)))
        end = len(rows) if batch is None else int(begin[-1])
        begin = begin[begin < end]
        rest = rows.slice(end)
        if end:
            yield rows.slice(0, end), np.arange(end) - np.repeat(begin, np.diff(begin, append=end))


def and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def earlier_in_run(place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of rows of a run once: rows, and for each one an earlier row."""
    at, back = np.flatnonzero(place >= 1), 1
    while len(at):
        yield at, at - back
        back += 1
        at = at[place[at] >= back]
