"""A Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Rows are the leaves of one tree for each group, in the order of a key; the groups'
top digests are the leaves of a last tree. Every node knows its sibling. To give
each leaf all siblings on its way to the root, nodes jump: a node that holds the
siblings up to some ancestor takes over what that ancestor holds, which doubles
its reach. A few self-joins so reach the root from any depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators.indexing import index_within_groups
from sensorlake.session import fresh_dir

# A task builds this many levels of a run of neighbouring nodes at a time.
LEVELS = 12
# One step of a proof: where the sibling stands, then its digest; a node without sibling is hashed alone.
LEFT, RIGHT, ALONE = b"<", b">", b"-"
DIGEST = 32


class Manifest(NamedTuple):
    """``root``, the digest of the whole dataset, and ``rows`` with ``leaf``, ``subroot`` and ``proof``."""

    root: str
    rows: DataFrame


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: each column as the UTF-8 length of its text, a colon and the text; ``-`` for a null."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _height(leaves: int) -> int:
    return max(leaves - 1, 0).bit_length()


def _parent(*nodes: bytes) -> bytes:
    return hashlib.sha256(b"".join(n.hex().encode() for n in nodes)).digest()


def _grow(level: int, schema: T.StructType):
    """Build ``LEVELS`` levels over runs of neighbouring nodes of ``level``, which come sorted by tree and place.

    Each node comes out with the step towards its parent; the topmost nodes of a
    run also with their ``digest``. Rows of the first level keep their columns.
    """
    own = ["tree", "at", "size", "digest"]
    kept = [f.name for f in schema if f.name not in ("level", "step", *own)]

    def steps(run: list[dict]) -> Iterator[dict]:
        tree, at, size = (run[0][c] for c in own[:3])
        digests, rows = [r["digest"] for r in run], run
        for up in range(LEVELS + 1):
            top = up == LEVELS or (size - 1) >> (level + up) == 0
            for k, digest in enumerate(digests):
                row = {**rows[k]} if up == 0 else {"tree": tree, "at": (at >> up) + k, "size": size}
                # Runs begin at an even place, so a sibling is never in another run.
                beside = b"" if top else ALONE if k == len(digests) - 1 and k % 2 == 0 else LEFT + digests[k - 1] if k % 2 else RIGHT + digests[k + 1]
                yield {**row, "level": level + up, "digest": digest if top else None, "step": beside}
            if top:
                return
            digests = [_parent(*digests[k : k + 2]) for k in range(0, len(digests), 2)]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, out, arrow = [], [], None
        for batch in batches:
            arrow = arrow or pa.schema(
                [("level", pa.int32()), ("step", pa.binary()), ("tree", pa.int64()), ("at", pa.int64()), ("size", pa.int64()), ("digest", pa.binary())]
                + [(c, batch.schema.field(c).type) for c in kept]
            )
            for row in batch.to_pylist():
                if run and (row["tree"], row["at"] >> LEVELS) != (run[0]["tree"], run[0]["at"] >> LEVELS):
                    out.extend(steps(run))
                    run = []
                run.append(row)
            if len(out) > 10_000:
                yield pa.RecordBatch.from_pylist(out, arrow)
                out = []
        if run:
            yield pa.RecordBatch.from_pylist([*out, *steps(run)], arrow)

    return grow


def _build(leaves: DataFrame, path: str, most: int) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree``, ``at``, ``size``, ``digest``), none with over ``most`` leaves.

    ``level`` counts from the leaves; ``step`` leads to the parent and is empty at
    the top of a tree, whose ``digest`` is kept.
    """
    spark = leaves.sparkSession
    extra = [f for f in leaves.schema if f.name not in ("tree", "at", "size", "digest")]
    schema = T.StructType([
        T.StructField("level", T.IntegerType()), T.StructField("step", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("tree", "at", "size")),
        T.StructField("digest", T.BinaryType()), *extra,
    ])
    nodes, level = leaves, 0
    while True:
        runs = nodes.repartition("tree", F.shiftright("at", LEVELS)).sortWithinPartitions("tree", "at")
        runs.mapInArrow(_grow(level, schema), schema).write.parquet(f"{path}/from={level}")
        built = spark.read.schema(schema).parquet(f"{path}/from={level}")
        level += LEVELS
        if _height(most) <= level:
            every = spark.read.schema(schema).parquet(*[f"{path}/from={k}" for k in range(0, level, LEVELS)])
            # The top of one pass is the bottom of the next, which knows its step.
            return every.filter(F.col("digest").isNull() | (_shifted(F.col("size") - 1, F.col("level")) == 0))
        nodes = built.filter((F.col("level") == level) & (F.shiftright(F.col("size") - 1, level) > 0)).drop("level", "step")


def manifest(rows: DataFrame, columns: list[str], group: str, key: str, keep: tuple[str, ...] = ()) -> Manifest:
    """The Merkle manifest of ``rows``: digests of ``columns``, one tree for each ``group``, leaves in order of ``key``.

    Two neighbours are hashed together, and a last node without neighbour alone,
    until one node is left; the groups' top nodes, in order of ``group``, are
    joined in the same way. Digests are SHA-256 over the hexadecimal text of the
    nodes below. ``proof`` holds the steps from leaf to root; ``fold`` follows them.

    ``rows`` of the result has ``key``, ``group`` and the columns to ``keep``, then ``leaf``,
    ``subroot`` and ``proof``. Nulls are a value of their own and come first, both as
    group and as key. Rows of equal key come in order of their digests, so
    repeated rows give the same root in any order. Further columns are ignored.
    The root of an empty table is the digest of nothing.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "merkle")
    named = {c: F.col(f"`{c}`") for c in (key, group, *keep)}
    leaves = rows.select(
        named[group].alias("part"), named[key].alias("key"), row_digest([f"`{c}`" for c in columns]).alias("leaf"), F.struct(*named.values()).alias("row")
    )
    placed = index_within_groups(leaves, ["part"], ["key", "leaf"], "at")
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"))
    index_within_groups(sizes.withColumn("all", F.lit(0)), ["all"], ["part"], "tree").write.parquet(f"{path}/trees")
    trees = spark.read.parquet(f"{path}/trees").select(F.col("part").alias("its_part"), "size", "tree")
    number, most = trees.agg(F.count("*"), F.max("size")).first()
    if not number:
        nothing = leaves.select("row.*", "leaf", F.lit("").alias("subroot"), F.lit(b"").alias("proof"))
        return Manifest(hashlib.sha256().hexdigest(), nothing)

    located = placed.join(trees, F.col("part").eqNullSafe(F.col("its_part")))
    nodes = _build(located.select("tree", "at", "size", F.unhex("leaf").alias("digest"), "leaf", "row"), f"{path}/groups", most)
    tops = nodes.filter(F.col("digest").isNotNull())
    leaves_above = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(number).cast("long").alias("size"), "digest")
    above = _build(leaves_above, f"{path}/top", number)
    root = above.filter(F.col("digest").isNotNull()).first().digest.hex()

    # All leaves get the same depth: a low tree's top is repeated, without a step, up to the level where the last tree begins.
    low = max(_height(most), 1)
    begin = F.greatest("level", F.lit(1))
    raised = tops.filter(begin < low).select(F.explode(F.sequence(begin, F.lit(low - 1))), "tree", F.lit(0).cast("long"), "step")
    inner = nodes.filter((F.col("level") > 0) & F.col("digest").isNull()).select("level", "tree", "at", "step")
    over = above.filter(F.col("digest").isNull()).select(F.col("level") + low, "at", F.lit(0).cast("long"), "step")
    held = inner.union(raised).union(over).toDF("level", "tree", "at", "steps")
    proofs = nodes.filter("level = 0").select("tree", "at", "leaf", "row", F.col("step").alias("proof"))
    reach = 1
    while reach < low + _height(number):
        held.write.parquet(f"{path}/reach={reach}")
        held = spark.read.parquet(f"{path}/reach={reach}")
        ahead = held.toDF("up_level", "up_tree", "up_at", "more")
        proofs = proofs.join(ahead, _ancestor(F.lit(0), reach, low)).select("tree", "at", "leaf", "row", F.concat("proof", "more").alias("proof"))
        held = held.filter(F.col("level") % (2 * reach) == 0).join(ahead, _ancestor(F.col("level"), reach, low), "left").select(
            "level", "tree", "at", F.concat("steps", F.coalesce("more", F.lit(b""))).alias("steps")
        )
        reach *= 2
    # A table of its own, so that Spark sees how small it is where one group holds most rows.
    tops.select(F.col("tree").alias("its_tree"), F.lower(F.hex("digest")).alias("subroot")).write.parquet(f"{path}/subroots")
    subroots = spark.read.parquet(f"{path}/subroots")
    return Manifest(root, proofs.join(subroots, F.col("tree") == F.col("its_tree")).select("row.*", "leaf", "subroot", "proof"))


def _ancestor(level: Column, reach: int, low: int) -> Column:
    """Whether node ``up_...`` is the ancestor ``reach`` levels over a node; from level ``low`` on, each tree is one node of the last tree."""
    passed = F.greatest(level + reach - low, F.lit(0)) - F.greatest(level - low, F.lit(0))
    at = F.when(level + reach >= low, F.lit(0).cast("long")).otherwise(F.shiftright("at", reach))
    return (F.col("up_level") == level + reach) & (F.col("up_tree") == _shifted("tree", passed)) & (F.col("up_at") == at)


def _shifted(column: str | Column, places: Column) -> Column:
    return F.call_function("shiftright", F.col(column) if isinstance(column, str) else column, places)


def siblings(proof: bytes) -> list[tuple[bytes, bytes]]:
    """The steps of a proof: the side of each sibling and its digest, which is empty for a node hashed alone."""
    steps, at = [], 0
    while at < len(proof):
        side = proof[at : at + 1]
        length = 0 if side == ALONE else DIGEST
        steps.append((side, proof[at + 1 : at + 1 + length]))
        at += 1 + length
    return steps


def fold(leaf: str, proof: bytes) -> str:
    """The root that ``leaf`` leads to by ``proof``; it equals the manifest's root only if the row is unchanged."""
    node = bytes.fromhex(leaf)
    for side, other in siblings(proof):
        node = _parent(other, node) if side == LEFT else _parent(node, other) if side == RIGHT else _parent(node)
    return node.hex()


def check_proofs(rows: DataFrame, leaf: str = "leaf", proof: str = "proof") -> DataFrame:
    """``rows`` with ``folded_root``, where its ``leaf`` leads by its ``proof``, and ``proof_sha256``, a digest of all siblings.

    Columns of these two names are replaced. A null leaf or proof gives nulls.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("folded_root", "proof_sha256")]
    whole = rows.select(F.struct(*kept).alias("row"), F.col(leaf).alias("leaf"), F.col(proof).alias("proof"))
    added = [T.StructField(c, T.StringType()) for c in ("folded_root", "proof_sha256")]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(batch.column("leaf").to_pylist(), batch.column("proof").to_pylist(), strict=True))
            roots = [None if a is None or b is None else fold(a, b) for a, b in pairs]
            digests = [None if b is None else hashlib.sha256(b"".join(d.hex().encode() for _, d in siblings(b))).hexdigest() for _, b in pairs]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(roots, pa.string()), pa.array(digests, pa.string())], names=["row", "folded_root", "proof_sha256"])

    return whole.mapInArrow(follow, T.StructType([whole.schema["row"], *added])).select("row.*", "folded_root", "proof_sha256")
