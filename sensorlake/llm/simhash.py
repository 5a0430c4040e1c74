"""Group documents whose SimHash fingerprints differ in at most a few bits.

A fingerprint is cut into segments that lie on a ring. If two fingerprints differ
in few bits in all, some segment starts a chain along which the differences never
run ahead of their proportional budget: after l of m segments, at most l/m of the
allowed bits. Most segments of such a chain are therefore equal, and only
fingerprints that agree in those segments are brought together. The chain's exact
budgets then drop most of the pairs before whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.arrays import blocks
from sensorlake.llm.components import connected_components
from sensorlake.llm.runs import earlier_in_run, in_tiles, whole_runs
from sensorlake.session import fresh_dir
from sensorlake.sources.tables import read_table

BITS = 64
SIZE = 4
DIFFERENCES = 4
SEGMENTS = 6
CHAIN = 4
SEED = 42
# Fingerprints that share their key segments are compared in blocks of about this many.
BLOCK = 1024


class Rule(NamedTuple):
    """Segments in which two fingerprints must agree, and the budgets of the chain they belong to."""

    equal: int
    chain: tuple[tuple[int, int], ...]


def chain_rules(segments: int, differences: int, chain: int) -> list[Rule]:
    """Every way in which ``chain`` segments can keep within their budgets, as masks of bits.

    Two fingerprints with at most ``differences`` differing bits follow at least
    one rule: they agree in its ``equal`` bits, and within each mask of its
    ``chain`` they differ in no more bits than the number beside it.
    """
    ends = [BITS * k // segments for k in range(segments + 1)]
    masks = [(1 << ends[k + 1]) - (1 << ends[k]) for k in range(segments)]
    budget = [length * differences // segments for length in range(chain + 1)]
    rules = []
    for start in range(segments):
        ring = [masks[(start + k) % segments] for k in range(chain)]
        for equal in combinations(range(chain), chain - budget[chain]):
            if all(sum(k < length for k in equal) >= length - budget[length] for length in range(1, chain + 1)):
                limits = tuple((sum(ring[:length]), budget[length]) for length in range(1, chain + 1))
                rules.append(Rule(sum(ring[k] for k in equal), limits))
    return rules


def fingerprints(column: pa.Array, size: int = SIZE) -> np.ndarray:
    """The SimHash of each text: a bit is set if over half of the text's shingles have it set.

    Shingles are runs of ``size`` words, repeats included, with A-Z lower-cased and single spaces between; a
    shorter text is one shingle. Null texts and texts without words give 0.
    """
    codes, number = [], np.zeros(len(column), np.int64)
    for k, text in enumerate(column.cast(pa.large_binary()).to_pylist()):
        found = (text or b"").lower().split()
        if not found:
            continue
        joined = b" ".join(found)
        length = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.cumsum(length + 1) - 1
        last = ends[min(size, len(found)) - 1 :]
        first = (ends - length)[: len(last)]
        number[k] = len(last)
        codes.extend([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)])
    out = np.zeros(len(column), np.uint64)
    if codes:
        bits = np.unpackbits(np.array(codes, "<u8")[:, None].view(np.uint8), axis=1, bitorder="little")
        held = number > 0
        count = np.add.reduceat(bits, (np.cumsum(number) - number)[held], axis=0, dtype=np.int64)
        out[held] = np.packbits(2 * count > number[held, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``size`` items' group, where ``a`` and ``b`` are linked items."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked(prints: np.ndarray, rule: np.ndarray, place: np.ndarray, rules: list[Rule], differences: int) -> np.ndarray:
    """Each item's group of links within its run; ``place`` counts the items of a run from 0."""
    limits = [
        (np.array([r.chain[k][0] for r in rules], np.uint64), rules[0].chain[k][1]) for k in range(1, len(rules[0].chain))
    ]
    items = np.arange(len(prints))
    pairs, held, root = [(items[:0], items[:0])], 0, items

    def joined() -> np.ndarray:
        a, b = (np.concatenate(side) for side in zip(*pairs, (items, root), strict=True))
        return forest(len(prints), a, b)

    for at, before in earlier_in_run(place):
        differing = prints[at] ^ prints[before]
        near = np.arange(len(at))
        for masks, most in limits:
            near = near[np.bitwise_count(differing[near] & masks[rule[at[near]]]) <= most]
        near = near[np.bitwise_count(differing[near]) <= differences]
        pairs.append((at[near], before[near]))
        held += len(near)
        if held > 1_000_000:
            root, pairs, held = joined(), pairs[:1], 0
    return joined()


def links(prints: DataFrame, differences: int = DIFFERENCES, segments: int = SEGMENTS, chain: int = CHAIN) -> DataFrame:
    """Links that connect all distinct ``fingerprint``s which differ in at most ``differences`` bits.

    ``prints`` also has ``first``, a number that is carried along. Returned are ``a``
    and ``b``, structs of ``first`` and ``fingerprint``. Within a group of similar
    fingerprints, only as many links come out as connect it, never all pairs. A
    run of fingerprints that agree in a rule's segments is compared in blocks,
    spread over tasks, if it is long.
    """
    rules = chain_rules(segments, differences, chain)
    signed = [r.equal - (1 << BITS) if r.equal >> (BITS - 1) else r.equal for r in rules]
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in signed])
    entries = prints.select("first", "fingerprint", F.posexplode(keys).alias("rule", "part"))
    run = ["rule", "part"]
    schema = "a_first long, a long, b_first long, b long"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, place in whole_runs(batches, run):
            first, prints = (batch.column(c).to_numpy() for c in ("first", "fingerprint"))
            root = _linked(prints.view(np.uint64), batch.column("rule").to_numpy(), place, rules, differences)
            at = np.flatnonzero(root != np.arange(len(root)))
            columns = first[at], prints[at], first[root[at]], prints[root[at]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a_first", "a", "b_first", "b"])

    found = in_tiles(entries, run, "fingerprint", BLOCK).mapInArrow(compare, schema)
    ends = [F.struct(F.col(f"{c}_first").alias("first"), F.col(c).alias("fingerprint")).alias(c) for c in "ab"]
    return found.distinct().select(*ends)


def similar_fingerprints(docs: DataFrame, size: int = SIZE, differences: int = DIFFERENCES) -> DataFrame:
    """Per document (``doc_id``, ``text``): its ``fingerprint`` and ``component_id``.

    Documents link when their fingerprints differ in at most ``differences``
    bits; a component is named by the smallest document reachable through links.
    Null and empty texts have fingerprint 0 and link like any other. Rows without an id
    link nothing and get a null component. Rows that repeat an id are compared
    each by its own text. Other columns are ignored; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "simhash")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = fingerprints(batch.column("text"), size).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "fingerprint"])

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(take, "doc_id long, fingerprint long").write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    # Equal fingerprints stand as one, so copies are never compared with each other.
    rows.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    links(distinct, differences).write.parquet(f"{path}/links")
    groups = connected_components(spark.read.parquet(f"{path}/links")).select(
        F.col("node.fingerprint").alias("fingerprint"), F.col("component.first").alias("group")
    )
    named = distinct.join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("group", "first").alias("component_id"))
    return rows.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, as hexadecimal text, and near-duplicate group of every document."""
    found = similar_fingerprints(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0"))
