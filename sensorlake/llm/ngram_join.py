"""Join documents whose sets of word n-grams are nearly equal.

Two sets that overlap enough share an n-gram among their rarest few, so only
those prefixes are joined. Length and position bounds drop most of the remaining
pairs. In place of a suffix filter, profiles of the whole sets, their n-grams
counted in a few groups, bound how much two sets can share. Each pair left is
verified once on the whole texts.

Documents with the same set are one: only different sets are compared. Among
those, neighbours come first, then every set beside the best linked ones that
share an n-gram with it. What these links already connect needs no further
comparison, which keeps large groups of near copies from being paired out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.arrays import PLACES, SPACED, blocks, mixed, texts, windows, words
from sensorlake.llm.components import connected_components
from sensorlake.llm.counting import hashed_counts
from sensorlake.llm.runs import and_end, earlier_in_run, in_tiles, whole_runs
from sensorlake.session import fresh_dir
from sensorlake.sources.tables import read_table

SIZE = 5
PERCENT = 75
COUNT_BITS = 22
ID_BITS = 22
PROFILE = 64
# N-grams put sets of equal size in one of so many orders, so that each set has different neighbours.
ORDERS = 4
# So many well linked sets of each n-gram are compared with all others of it.
HUBS = 4
# Documents that share an n-gram are compared in blocks of about this many.
BLOCK = 1024
MOST_COUNTED = (1 << 16) - 1


def ngram_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each row: row and fingerprint, sorted by row, and each row's range."""
    found = words(texts(column), SPACED)
    first, code = windows(found, size, short=True)
    row = np.searchsorted(found.bounds, first, "right") - 1
    key = mixed(code + row.astype(np.uint64) * PLACES[0])
    _, once = np.unique(key, return_index=True)
    once.sort()
    row, code = row[once], code[once]
    return row, code, np.searchsorted(row, np.arange(len(column) + 1))


def _codes(size: int):
    def codes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in blocks(iter([batch])):
            yield ngram_sets(part.column("text"), size)[1]

    return codes


def set_names(code: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One fingerprint for each whole set of n-grams; equal sets have equal ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(code), dtype=np.uint64)])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _packed(profile: np.ndarray) -> pa.Array:
    """Rows of counts as binary values."""
    held = np.minimum(profile, MOST_COUNTED).astype(np.uint16)
    ends = np.arange(len(held) + 1, dtype=np.int32) * (2 * PROFILE)
    return pa.Array.from_buffers(pa.binary(), len(held), [None, pa.py_buffer(ends), pa.py_buffer(held.tobytes())])


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, PROFILE)


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document the name ``node`` of its set, the set's size and profile, and its prefix of n-grams, rarest first.

    How often n-grams occur is counted over all documents in a table of fixed
    size; equal counts are ordered by fingerprint, so all documents agree.
    The profile counts the set's n-grams in ``PROFILE`` groups.
    """
    counts = np.log2(hashed_counts(docs.select("text"), _codes(size), COUNT_BITS) + 1)
    # Eighths of a doubling are fine enough to tell rare from common.
    level = np.round(counts * 8).astype(np.uint16)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            row, code, bounds = ngram_sets(batch.column("text"), size)
            order = np.lexsort((code, level[(code & np.uint64(len(level) - 1)).astype(np.int64)], row))
            n = np.diff(bounds)
            held = np.arange(len(code)) - np.repeat(bounds[:-1], n) < np.repeat(n - (percent * n + 99) // 100 + 1, n)
            profile = np.bincount(row * PROFILE + (code >> np.uint64(58)).astype(np.int64), minlength=len(n) * PROFILE)
            ends = np.searchsorted(row[held], np.arange(len(n) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(set_names(code, bounds)), pa.array(n), _packed(profile.reshape(-1, PROFILE)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(code[order][held].view(np.int64)))],
                names=["doc_id", "node", "n", "profile", "prefix"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, node long, n long, profile binary, prefix array<bigint>")


def _may_overlap(percent: int, a: str, b: str, most: Column) -> Column:
    """Whether sets of sizes ``a`` and ``b`` that share at most ``most`` n-grams can be similar enough."""
    return (100 + percent) * most >= percent * (F.col(a) + F.col(b))


def _profiles_near(percent: int, n_a: np.ndarray, n_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the profiles ``a`` and ``b`` of sets allow them to be similar enough."""
    shared = np.minimum(a, b).sum(axis=1, dtype=np.int64)
    return ((100 + percent) * shared >= percent * (n_a + n_b)) | (np.minimum(n_a, n_b) >= MOST_COUNTED)


def neighbours(entries: DataFrame) -> DataFrame:
    """Every set beside the one before it that has the same n-gram; the first of an n-gram is beside itself.

    Entries are dealt by n-gram and sorted by size. Equal sets count once, and n-grams of
    one set are left out. ``more`` says that an n-gram has over two sets. Only the
    last few entries are remembered, however many share an n-gram.
    """
    names = ["token", "node", "n", "pos"]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, told = np.zeros((4, 0), np.int64), 0
        for batch in and_end(batches):
            rows = last if batch is None else np.concatenate([last, np.stack([batch.column(c).to_numpy() for c in names])], axis=1)
            if not rows.shape[1]:
                continue
            rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))]
            first = np.append(True, rows[0, 1:] != rows[0, :-1])
            begin = np.flatnonzero(first)
            length = np.diff(begin, append=len(first))
            # The last n-gram waits until it has three sets or ends.
            end = len(first) if batch is None or length[-1] > 2 else begin[-1]
            length = np.repeat(length, length)
            at = np.arange(told, end)
            at = at[length[at] > 1]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x) for x in rows[:, at]), *(pa.array(x) for x in rows[1:, at - ~first[at]]), pa.array(length[at] > 2)],
                names=[*names, "node_b", "n_b", "pos_b", "more"],
            )
            last, told = (rows[:, -3:], 3) if length[-1] > 2 else (rows[:, begin[-1] :], 0)

    order = F.xxhash64("node", F.pmod("token", F.lit(ORDERS)))
    dealt = entries.select("token", "node", "n", F.col("pos").cast("long")).repartition("token").sortWithinPartitions("token", "n", order)
    return dealt.mapInArrow(follow, "token long, node long, n long, pos long, node_b long, n_b long, pos_b long, more boolean")


def apart(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets of different components that share an n-gram and may be similar.

    ``entries`` also have their ``component`` and ``profile``. Length, position and profile bounds are applied where the
    sets meet, so only pairs that pass them ever become rows.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, place in whole_runs(batches, ["token"]):
            node, n, pos, component = (batch.column(c).to_numpy() for c in ("node", "n", "pos", "component"))
            profile = _unpacked(batch.column("profile"))
            found = [np.zeros((2, 0), np.int64)]
            for at, before in earlier_in_run(place):
                need = percent * (n[at] + n[before])
                near = (component[at] != component[before]) & ((100 + percent) * np.minimum(n[at] - pos[at], n[before] - pos[before]) >= need)
                at, before = at[near], before[near]
                near = _profiles_near(percent, n[at], n[before], profile[at], profile[before])
                found.append(np.sort([node[at[near]], node[before[near]]], axis=0))
            low, high = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], names=["a", "b"])

    return in_tiles(entries, ["token"], "node", BLOCK).mapInArrow(meet, "a long, b long").distinct()


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) of ``sets`` with ``linked``: whether the whole sets are similar enough.

    Pairs whose profiles already differ too much are settled without their
    texts. Before the texts move, a table of fixed size drops most documents
    that are in no pair.
    """
    spark = docs.sparkSession

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            found = _profiles_near(percent, n_a, n_b, *(_unpacked(batch.column(c)) for c in ("profile_a", "profile_b")))
            yield batch.select(["a", "b", "doc_a", "doc_b"]).filter(pa.array(found))

    known = sets.select("node", "doc_id", "n", "profile")
    both = pairs.join(known.toDF("a", "doc_a", "n_a", "profile_a"), "a").join(known.toDF("b", "doc_b", "n_b", "profile_b"), "b")
    path = fresh_dir(spark, "candidate-pairs")
    both.mapInArrow(near, "a long, b long, doc_a long, doc_b long").write.parquet(path)
    close = spark.read.parquet(path)

    def ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield mixed(batch.column(0).to_numpy().view(np.uint64))

    wanted = np.packbits(hashed_counts(close.select("doc_a").union(close.select("doc_b")), ids, ID_BITS) > 0)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = (next(ids(batch)) & np.uint64((1 << ID_BITS) - 1)).astype(np.int64)
            yield batch.filter(pa.array((wanted[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)))

    held = docs.select("doc_id", "text").mapInArrow(drop, "doc_id long, text string")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(iter([whole]), "text_a"):
                (row_a, code_a, ends_a), (row_b, code_b, ends_b) = (ngram_sets(batch.column(c), size) for c in ("text_a", "text_b"))
                key_a, key_b = (mixed(c + r.astype(np.uint64) * PLACES[0]) for r, c in ((row_a, code_a), (row_b, code_b)))
                common = np.bincount(row_a[np.isin(key_a, key_b, assume_unique=True)], minlength=len(batch))
                linked = (100 + percent) * common >= percent * (np.diff(ends_a) + np.diff(ends_b))
                # An id that repeats also brings texts with other sets.
                meant = (set_names(code_a, ends_a) == batch.column("a").to_numpy()) & (set_names(code_b, ends_b) == batch.column("b").to_numpy())
                found = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked & (common > 0))], names=["a", "b", "linked"])
                yield found.filter(pa.array(meant))

    joined = close.join(held.toDF("doc_a", "text_a"), "doc_a").join(held.toDF("doc_b", "text_b"), "doc_b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, linked boolean")


def near_duplicates(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """Per document (``doc_id``, ``text``): ``n_shingles`` and ``component_id``.

    Documents link when their sets of ``size``-word n-grams have a Jaccard
    similarity of ``percent`` per cent or more. A component is named by the
    smallest document reachable through links.

    A text of fewer words is one n-gram. Null and empty texts have none and link
    with nothing. Rows without an id take part in no link and get a null
    component; rows that repeat an id share its component. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "near-duplicates")
    named = docs.filter(F.col("doc_id").isNotNull())
    prefixes(docs, size, percent).write.parquet(f"{path}/documents")
    each = spark.read.parquet(f"{path}/documents")
    full = each.filter(F.col("doc_id").isNotNull() & (F.col("n") > 0))
    # The smallest document with a set stands for it.
    full.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("profile").alias("profile")).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    neighbours(full.select("node", "n", F.posexplode("prefix").alias("pos", "token"))).write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")

    def verify(pairs: DataFrame, turn: int) -> DataFrame:
        """All pairs verified so far, with those of ``pairs`` that are new."""
        if turn:
            pairs = pairs.join(spark.read.parquet(f"{path}/pairs"), ["a", "b"], "left_anti")
        verified(pairs, sets, named, size, percent).write.parquet(f"{path}/pairs/turn={turn}")
        return spark.read.parquet(f"{path}/pairs").drop("turn")

    def hopeful(found: DataFrame) -> DataFrame:
        """Pairs that their sizes and positions allow to be similar."""
        rest = F.least(F.col("n") - F.col("pos"), F.col("n_b") - F.col("pos_b"))
        found = found.filter((F.col("node") != F.col("node_b")) & _may_overlap(percent, "n", "n_b", rest))
        return found.select(F.greatest("node", "node_b").alias("a"), F.least("node", "node_b").alias("b")).distinct()

    def left(done: DataFrame) -> DataFrame:
        """Entries of the n-grams that still occur in several components. Those of two sets are settled by now."""
        joined = connected_components(done.filter("linked"))
        known = shared.filter("more").select("token", "node", "n", "pos").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
        split = known.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
        return known.join(split.select("token"), "token", "left_semi")

    done = verify(hopeful(shared), 0)
    links = done.filter("linked").select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    left(done).join(links, "node", "left").write.parquet(f"{path}/split")
    split = spark.read.parquet(f"{path}/split")
    # Equally well linked sets take turns, so that many different pairs get tried.
    best = F.max(F.struct(F.coalesce("links", F.lit(0)), F.xxhash64("token", "node"), F.col("node").alias("node_b"), F.col("n").alias("n_b"), F.col("pos").alias("pos_b"), F.col("component").alias("component_b")))
    beside = split.join(split.groupBy("token", F.pmod(F.xxhash64("node"), F.lit(HUBS))).agg(best.alias("best")).select("token", "best.*"), "token").filter("component != component_b")
    done = verify(hopeful(beside), 1)
    done = verify(apart(left(done).join(sets.select("node", "profile"), "node"), percent), 2)

    first = sets.select("node", "doc_id")
    linked = done.filter("linked").join(first.toDF("a", "doc_a"), "a").join(first.toDF("b", "doc_b"), "b").select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))
    copies = full.select("node", F.col("doc_id").alias("a")).join(first.toDF("node", "b"), "node").filter("a != b").select("a", "b")
    found = connected_components(linked.union(copies)).withColumnRenamed("node", "doc_id")
    return each.select("doc_id", F.col("n").alias("n_shingles")).join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates and the first of each group, with their own columns."""
    found = near_duplicates(docs.select("doc_id", "text"))
    copies = found.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select([F.col(f"`{c}`") for c in docs.columns])
