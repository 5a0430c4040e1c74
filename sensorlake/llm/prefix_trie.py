"""A trie of conversations by their first turns, to see what a cache of common beginnings would save.

Conversations are sorted by their turns and cut into shards. Each shard writes its
part of the trie as balanced parentheses: an opening one where a node begins in
depth-first order and a closing one where its subtree ends. Positions then answer
everything: a node's subtree lies between its parentheses, leaves are the places
"()" between them, and differences of running sums give totals of a subtree.

Only nodes on the first and the last path of a shard can have members in another
one. These shared spines are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import fresh_dir

WORDS = r"[^\x20\x09-\x0D]+"
# Bytes that name a turn by its role and text.
TURN = 16
# A shard has about this many turns.
SHARD_TURNS = 400_000
NO_ENDS = hashlib.sha256().hexdigest()

NUMBERS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
SPINE = ["node", "parent", "shard", "place", "n_words", "ends"]


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation ``path``, the digests of its turns in order, and ``n_words`` of each turn.

    Texts stay where they are: only a digest and a word count of each turn are gathered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    one = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("n_words"))
    rows = turns.select(F.col("conv_id").cast("long"), one.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.n_words").alias("n_words"))


def find_close(excess: np.ndarray, opened: np.ndarray) -> np.ndarray:
    """Where each parenthesis ``opened`` is closed; ``excess`` counts those open after each place.

    It is the next place with less excess. Blocks that double in size know their
    smallest excess, so a search skips what can't hold the place and then narrows down.
    """
    size = 1 << max(len(excess) - 1, 1).bit_length()
    least = np.full(2 * size, -1, excess.dtype)
    least[size : size + len(excess)] = excess
    half = size
    while half > 1:
        least[half // 2 : half] = np.minimum(least[half : 2 * half : 2], least[half + 1 : 2 * half : 2])
        half //= 2
    wanted, block = excess[opened] - 1, opened + size + 1
    while len(left := np.flatnonzero(least[block] > wanted)):
        block[left] += 1
        even = left[block[left] % 2 == 0]
        block[even] //= 2
    while len(left := np.flatnonzero(block < size)):
        block[left] *= 2
        block[left] += least[block[left]] > wanted[left]
    return block - size


class Shard:
    """The trie of sorted sequences, written as parentheses while they pass by."""

    def __init__(self) -> None:
        self.open, self.stack, self.path = [True], [0], b""
        self.words, self.parent, self.low, self.ends = [0], [-1], [None], {}
        self.first_path: list[int] | None = None

    def add(self, path: bytes, words: list[int], conversation: int) -> None:
        """The next conversation; they come in order of path and number."""
        if path != self.path:
            same, most = 0, min(len(path), len(self.path))
            while same < most and path[same : same + TURN] == self.path[same : same + TURN]:
                same += TURN
            self._close(same // TURN + 1)
            for count in words[same // TURN :]:
                self.open.append(True)
                self.parent.append(self.stack[-1])
                self.stack.append(len(self.words))
                self.words.append(count)
                self.low.append(None)
            self.path = path
        if self.first_path is None:
            self.first_path, self.first_turns = list(self.stack), path
        node = self.stack[-1]
        self.ends.setdefault(node, []).append(conversation)
        if self.low[node] is None or conversation < self.low[node]:
            self.low[node] = conversation

    def _close(self, depth: int) -> None:
        while len(self.stack) > depth:
            node = self.stack.pop()
            self.open.append(False)
            above = self.stack[-1] if self.stack else None
            if above is not None and (self.low[above] is None or self.low[node] < self.low[above]):
                self.low[above] = self.low[node]

    def spines(self) -> dict[int, bytes]:
        """Names of the nodes on the first and the last path, the same in every shard."""
        found = {}
        for nodes, turns in ((self.first_path, self.first_turns), (self.last_path, self.path)):
            name = hashlib.md5()
            for depth, node in enumerate(nodes):
                name.update(turns[(depth - 1) * TURN : depth * TURN] if depth else b"")
                found[node] = name.copy().digest()
        return found

    def rows(self, shard: int) -> Iterator[dict]:
        """A row for each node; those on a spine hold what this shard alone knows of them."""
        self.last_path = list(self.stack)
        self._close(0)
        opens = np.array(self.open)
        excess = np.cumsum(np.where(opens, 1, -1))
        at = np.flatnonzero(opens)
        last = (find_close(excess, at) - at + 1) // 2 + np.arange(len(at))
        words, parent, low = np.array(self.words), np.array(self.parent), np.array(self.low)

        def below(values: np.ndarray) -> np.ndarray:
            """Sums over whole subtrees: a node's begins with itself and ends before node ``last``."""
            total = np.concatenate([[0], np.cumsum(values)])
            return total[last] - total[:-1]

        ended = np.zeros(len(at), np.int64)
        ended[list(self.ends)] = [len(c) for c in self.ends.values()]
        leaf = np.zeros(len(at), bool)
        leaf[:] = ~opens[at + 1]
        convs, depth, children = below(ended), excess[at] - 1, np.bincount(parent[1:], minlength=len(at))
        names = self.spines()
        spine = np.zeros(len(at), bool)
        spine[list(names)] = True
        saved = np.where(spine, 0, (convs - 1) * words)
        leaves, saved = below(leaf & ~spine), below(saved)
        # What hangs below a spine's next node belongs to that node, which is merged by itself.
        for node in names:
            if node:
                above = parent[node]
                children[above] -= 1
        own_leaves, own_saved = leaves.copy(), saved.copy()
        for node in names:
            if node:
                own_leaves[parent[node]] -= leaves[node]
                own_saved[parent[node]] -= saved[node]
        for node in range(len(at)):
            above, ids = int(parent[node]), self.ends.get(node)
            text = ",".join(map(str, ids)).encode() if ids else b""
            shared = node in names
            yield {
                "conv_id": int(low[node]), "depth": int(depth[node]), "n_convs": int(convs[node]), "n_children": int(children[node]),
                "parent_conv_id": None if shared or above in names else int(low[above]),
                "n_leaves": int(own_leaves[node]), "saved_tokens": int(own_saved[node]),
                "ends_sha256": None if shared else hashlib.sha256(text).hexdigest(),
                "node": names.get(node), "parent": names.get(above), "shard": shard, "place": node,
                "n_words": int(words[node]), "ends": text if shared else None,
            }


SCHEMA = pa.schema(
    [(c, pa.int64()) for c in NUMBERS]
    + [("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary()), *((c, pa.int64()) for c in ("shard", "place", "n_words")), ("ends", pa.binary())]
)
COLUMNS = ", ".join(f"{f.name} {({pa.int64(): 'long', pa.string(): 'string'}).get(f.type, 'binary')}" for f in SCHEMA)


def _batches(rows: Iterator[dict], most: int = 20_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_pylist(held, SCHEMA)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, SCHEMA)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = Shard()
    for batch in batches:
        for path, words, conversation in zip(*(batch.column(c).to_pylist() for c in ("path", "n_words", "conv_id")), strict=True):
            shard.add(path, words, conversation)
    if shard.first_path is not None:
        yield from _batches(shard.rows(TaskContext.get().partitionId()))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the shared spines, whose parts come in order of shard and place."""
    nodes: dict[bytes, dict] = {}
    digests: dict[bytes, hashlib._Hash] = {}
    for batch in batches:
        for part in batch.to_pylist():
            name, text = part["node"], part.pop("ends")
            if name not in nodes:
                nodes[name] = part
            else:
                node = nodes[name]
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[c] += part[c]
            if text:
                if name in digests:
                    digests[name].update(b",")
                digests.setdefault(name, hashlib.sha256()).update(text)
    # Parents come before their children, so totals are complete when they are handed up.
    for name, node in reversed(nodes.items()):
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["n_words"]
        node["ends_sha256"] = digests[name].hexdigest() if name in digests else NO_ENDS
        if node["parent"] is not None:
            above = nodes[node["parent"]]
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    yield from _batches(iter(nodes.values()))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is named by its smallest member ``conv_id`` and its ``depth``: the first ``depth``
    turns of that conversation. The root has none. Of each node come the parent's
    ``conv_id``, the conversations that begin with it, its children, the leaves of its
    subtree, and ``saved_tokens``: how many words of the subtree's nodes would not be read again if each were
    read once for all its conversations. ``ends_sha256`` fingerprints the numbers of those that end there.

    Turns follow their number, null first, then their content; a null role or text is empty. Repeated
    turns count as often as they occur. ``conversations`` (``conv_id``) adds conversations without turns. Rows without a
    ``conv_id`` are left out, further columns ignored; without any conversation there is no root. Of one
    conversation, a task holds a digest and a count of each turn.
    """
    spark = turns.sparkSession
    path = fresh_dir(spark, "prefix-trie")
    if conversations is not None:
        conversations = conversations.filter("conv_id is not null")
    sequences(turns.filter("conv_id is not null"), conversations).write.parquet(f"{path}/sequences")
    found = spark.read.parquet(f"{path}/sequences")
    size = found.agg(F.coalesce(F.sum(F.size("n_words") + 1), F.lit(0))).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // shard_turns))
    ordered = found.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    ordered.mapInArrow(_shards, COLUMNS).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    # Spines hold two paths a shard: their number follows that of the shards, not of the conversations.
    parts = nodes.filter("node is not null").repartition(1).sortWithinPartitions("shard", "place")
    parts.mapInArrow(_merge, COLUMNS).write.parquet(f"{path}/spines")
    spines = spark.read.parquet(f"{path}/spines")
    above = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("spine_conv_id"))
    columns = [*NUMBERS, "ends_sha256"]
    inner = nodes.filter("node is null").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "spine_conv_id"))
    return inner.select(columns).union(spines.select(columns))
