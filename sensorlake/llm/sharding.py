"""Split a corpus into shards of near equal bytes with one exchange.

A histogram sort: rows have a place in a fixed order, and the boundaries between
shards are found by counting. Every round counts the exact bytes below some
candidate boundaries on the executors and narrows the search around each wanted
boundary. Only then do rows move, once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.session import fresh_dir
from sensorlake.sources.tables import read_table

SHARDS = 16
PROBES = 8192
RANGE_ROWS = 2_000_000
KEY_BYTES = 16
END = 1 << (8 * KEY_BYTES)


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    """Rows' places in the order as byte strings that compare like the numbers (major, minor)."""
    parts = [batch.column(c).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for c in ("major", "minor")]
    return np.stack(parts, axis=1).astype(">u8").reshape(-1).view(f"S{KEY_BYTES}")


def _written(keys: list[int]) -> np.ndarray:
    return np.frombuffer(b"".join(k.to_bytes(KEY_BYTES, "big") for k in keys), f"S{KEY_BYTES}")


def below(rows: DataFrame, probes: list[int]) -> list[tuple[int, int]]:
    """Exact bytes and rows below each of the sorted ``probes``, counted where the rows are."""
    cuts = _written(probes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(cuts) + 1), np.int64)
        for batch in batches:
            part = np.searchsorted(cuts, _keys(batch), "right")
            np.add.at(total[0], part, batch.column("size").to_numpy())
            total[1] += np.bincount(part, minlength=len(cuts) + 1)
        held = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[0][held]), pa.array(total[1][held])], names=["part", "bytes", "rows"])

    counted = rows.select("major", "minor", "size").mapInArrow(count, "part long, bytes long, rows long")
    table = np.zeros((len(cuts) + 1, 2), np.int64)
    for part, size, number in counted.groupBy("part").agg(F.sum("bytes"), F.sum("rows")).collect():
        table[part] = size, number
    return [(int(b), int(n)) for b, n in np.cumsum(table, axis=0)[:-1]]


def splitters(rows: DataFrame, parts: int, size: int, number: int, tolerance: float) -> list[tuple[int, int]]:
    """Keys that cut ``rows`` into ``parts`` of near equal bytes, each with the rows below it.

    A key is settled when the bytes below it are within ``tolerance`` of a
    part's share, or no row is left between its bounds.
    """
    wanted = [size * k // parts for k in range(1, parts)]
    low, high = [(0, 0, 0)] * len(wanted), [(END, size, number)] * len(wanted)

    def nearest(k: int) -> tuple[int, int, int]:
        return min(low[k], high[k], key=lambda x: abs(x[1] - wanted[k]))

    while True:
        left = [
            k for k in range(len(wanted))
            if abs(nearest(k)[1] - wanted[k]) > tolerance * size / parts
            and high[k][2] - low[k][2] > 1 and high[k][0] - low[k][0] > 1
        ]
        if not left:
            return [(nearest(k)[0], nearest(k)[2]) for k in range(len(wanted))]
        gaps = {(low[k][0], high[k][0]) for k in left}
        each = max(1, PROBES // len(gaps))
        probes = sorted({a + (b - a) * i // (each + 1) for a, b in gaps for i in range(1, each + 1)} - {0})
        counted = below(rows, probes)
        found = [(key, *count) for key, count in zip(probes, counted, strict=True)]
        sizes = [size_below for size_below, _ in counted]
        for k in left:
            # Bytes below a key grow with the key, so the wanted number lies between two neighbouring probes.
            after = bisect_right(sizes, wanted[k])
            low[k] = max([low[k], *found[max(after - 1, 0) : after]])
            high[k] = min([high[k], *found[after : after + 1]])


def assign_shards(rows: DataFrame, shards: int = SHARDS, tolerance: float = 0.05) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: shards of near equal ``size``, slots counting from 0 in each.

    ``rows`` has ``major`` and ``minor`` (long), its place in the order, and a
    positive ``size``; it is read several times, so it should be a stored table.
    Rows of equal ``major`` stay together but where a boundary must cut them.
    Null places come as if 0. Rows of equal place can't be parted and get slots
    in any order; an empty table has no shards. Columns named ``range``, ``shard`` or ``slot`` are replaced.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    # Every shard is sorted as many ranges of its own, so no task holds a whole shard.
    ranges = max(32, -(-total[1] // (shards * RANGE_ROWS)))
    found = splitters(rows, shards * ranges, total[0], total[1], tolerance)
    cuts = _written([min(key, END - 1) for key, _ in found])
    starts = [0, *(number for _, number in found)]
    offsets = [starts[k] - starts[k - k % ranges] for k in range(len(starts))]
    names = [c for c in rows.columns if c not in ("range", "shard", "slot")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.searchsorted(cuts, _keys(batch), "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(part)], names=[*names, "range"])

    placed = rows.mapInArrow(place, T.StructType([*(rows.schema[c] for c in names), T.StructField("range", T.IntegerType())]))
    order = Window.partitionBy("range").orderBy("major", "minor")
    return placed.select(
        *names,
        F.floor(F.col("range") / ranges).cast("int").alias("shard"),
        (F.get(F.lit(offsets), F.col("range")) + F.row_number().over(order) - 1).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with equal texts next to each other."""
    text = F.coalesce("text", F.lit(""))
    path = fresh_dir(spark, "shard-keys")
    read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("major"),
        F.xxhash64("doc_id").alias("minor"),
    ).write.parquet(path)
    return assign_shards(spark.read.parquet(path)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
