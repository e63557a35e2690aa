"""Prefix trie of conversations: which openings they share, and what encoding each opening once saves.

A node stands for a distinct sequence of first turns; the root for no turn at all. A prefix is
known by the XOR of two 64-bit hashes of each of its turns, seeded with the turn's position.

Conversations are cut into pieces of ``PIECE`` turns, and every task puts its pieces into a Z-fast
trie of its own: unbranched stretches are one edge, a hash table finds an edge by its prefix at
the two-fattest depth, and a conversation finds where it leaves the trie by fat binary search. Full
tries and those of other tasks are expanded to one row per node and merged by a grouped sum, so a
common opening, or a common conversation, costs each task one node and never meets in one task.

Turns are in order of ``turn``, nulls first, then of role and text. A null role or text is like an
empty one; repeated rows are turns of their own; rows without ``conv_id`` and other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalign.llm.tables import write_and_reread

PIECE = 512
#: Turns of the edges that a task holds before it passes its trie on.
MOST_HELD = 500_000
KEY = 16


def numbered_turns(turns: DataFrame, **columns: Column) -> DataFrame:
    """``(conv_id, position, ...)``: turns counted from 0 within their conversation.

    ``columns`` are made from ``role`` and ``text`` once rows are sorted. Turns are dealt to sorted
    ranges, and a conversation that spans several goes on counting, so no task needs a whole one.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                    *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in order[2:]))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select("conv_id", F.monotonically_increasing_id().alias("at"),
                    *(made.alias(name) for name, made in columns.items())))
    rows = write_and_reread(rows.withColumn("range", F.shiftright("at", 33)), "turns")
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("conv_id", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("conv_id", "range", (F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("start")))
    return (rows.join(starts, ["conv_id", "range"])
            .select("conv_id", (F.col("at") - F.col("start")).alias("position"), *columns))


def fattest(low: int, high: int) -> int:
    """The number in ``(low, high]`` that most powers of two divide."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """An edge and its lower end: the prefixes of ``path`` of more than ``low`` and up to ``high`` turns."""

    __slots__ = ("parent", "low", "high", "path", "sizes", "n", "conv", "spent", "total", "leaves")

    def __init__(self, parent: Node | None, low: int, high: int, path: bytes, sizes: np.ndarray):
        self.parent, self.low, self.high, self.path, self.sizes = parent, low, high, path, sizes
        self.n, self.conv, self.spent, self.total, self.leaves = 0, None, 0, 0, 0

    def key(self, depth: int) -> bytes:
        return self.path[KEY * depth:KEY * depth + KEY]

    def add(self, n: int, conv: int, spent: int, total: int, leaves: int) -> None:
        """Count members below; ``spent`` belongs to the smallest of them."""
        if self.conv is None or conv < self.conv:
            self.conv, self.spent = conv, spent
        self.n += n
        self.total += total
        self.leaves += leaves


class FatTrie:
    """A Z-fast trie of sequences, each given by the keys of all its prefixes, the start included."""

    def __init__(self) -> None:
        self.roots: dict[bytes, Node] = {}
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}
        self.held = 0

    def _link(self, node: Node) -> None:
        self.handles[node.key(fattest(node.low, node.high))] = node
        self.edges[node.key(node.low + 1)] = node

    def _exit(self, root: Node, new: Node) -> tuple[Node, Node | None]:
        """The deepest node that ``new`` passes whole, and the one it leaves or ends within, if any."""
        node, low, high = root, 0, new.high
        while low < high:
            at = fattest(low, high)
            found = self.handles.get(new.key(at))
            if found is None:
                high = at - 1
            elif found.high <= new.high and found.key(found.high) == new.key(found.high):
                node, low = found, found.high
            else:
                return found.parent, found
        return node, self.edges.get(new.key(node.high + 1)) if node.high < new.high else None

    def insert(self, path: bytes, sizes: np.ndarray, values: tuple[int, int, int, int, int]) -> None:
        new = Node(None, 0, len(path) // KEY - 1, path, sizes)
        root = self.roots.setdefault(new.key(0), Node(None, 0, 0, path, sizes))
        node, within = self._exit(root, new)
        if within:
            same, differ = within.low + 1, min(within.high, new.high) + 1
            while differ - same > 1:
                middle = (same + differ) // 2
                same, differ = (middle, differ) if within.key(middle) == new.key(middle) else (same, middle)
            del self.handles[within.key(fattest(within.low, within.high))]
            node = Node(node, within.low, same, within.path, within.sizes)
            within.parent, within.low = node, same
            self._link(node)
            self._link(within)
        if node.high < new.high:
            new.parent, new.low = node, node.high
            self._link(new)
            self.held += new.high - new.low
            node = new
        node.add(*values)

    def expanded(self) -> pa.RecordBatch:
        """A row for every prefix on every edge, with the figures of all members below."""
        nodes = sorted(self.edges.values(), key=lambda x: -x.high)
        for x in nodes:
            x.parent.add(x.n, x.conv, x.spent, x.total, x.leaves)
        nodes += [r for r in self.roots.values() if not any(r.key(0))]
        first = [x.low + 1 if x.high else 0 for x in nodes]
        count = [x.high - f + 1 for x, f in zip(nodes, first, strict=True)]
        keys = b"".join(x.path[KEY * f:KEY * x.high + KEY] for x, f in zip(nodes, first, strict=True))
        above = b"".join(x.path[KEY * f - KEY:KEY * x.high] if f else x.key(0) for x, f in zip(nodes, first, strict=True))
        keys, above = (np.frombuffer(k, np.int64).reshape(-1, 2) for k in (keys, above))
        sizes = np.concatenate([x.sizes[f:x.high + 1] for x, f in zip(nodes, first, strict=True)])
        figures = np.repeat(np.array([(x.n, x.conv, x.spent, x.total, x.leaves) for x in nodes], np.int64), count, axis=0)
        return pa.record_batch([pa.array(np.ascontiguousarray(c)) for t in (keys, above, sizes, figures) for c in t.T], NODE)


NODE = ["a", "b", "above_a", "above_b", "depth", "before", "n", "conv", "spent", "total", "leaves"]


def _task_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = FatTrie()
    for batch in batches:
        conv, depth, a, b, before, spent, leaves = (batch.column(i).to_pylist() for i in range(7))
        turns = batch.column(7)
        ends = np.cumsum([0, *turns.value_lengths().to_pylist()])
        codes = turns.flatten()
        code_a, code_b, chars = (codes.field(i).to_numpy() for i in (1, 2, 3))
        for i, (low, high) in enumerate(zip(ends, ends[1:], strict=False)):
            path = np.empty((high - low + 1, 2), np.int64)
            path[0] = a[i], b[i]
            path[1:, 0], path[1:, 1] = code_a[low:high], code_b[low:high]
            sizes = np.zeros((high - low + 1, 2), np.int64)
            sizes[:, 0] = depth[i] + np.arange(high - low + 1)
            sizes[1:, 1] = before[i] + np.cumsum(chars[low:high]) - chars[low:high]
            trie.insert(np.bitwise_xor.accumulate(path).tobytes(), sizes, (1, conv[i], spent[i], spent[i], leaves[i]))
            if trie.held > MOST_HELD:
                yield trie.expanded()
                trie = FatTrie()
    if trie.roots:
        yield trie.expanded()


def _nodes(pieces: DataFrame) -> DataFrame:
    """All nodes of all conversations, with their figures over members: ``n``, the smallest member
    ``conv`` and its ``spent``, and the sums ``total`` of ``spent`` and ``leaves``."""
    parts = (pieces.select("conv_id", "depth", "a", "b", "before", "spent", "leaves", "turns")
             .mapInArrow(_task_tries, ", ".join(f"{c} long" for c in NODE)))
    least = F.min(F.struct("conv", "spent"))
    return (parts.groupBy("a", "b")
            .agg(*(F.min(c).alias(c) for c in NODE[2:6]), F.sum("n").alias("n"), least.alias("least"),
                 F.sum("total").alias("total"), F.sum("leaves").alias("leaves"))
            .select(*NODE[:7], "least.*", "total", "leaves"))


def _pieces(codes: DataFrame, members: DataFrame) -> DataFrame:
    """Up to ``PIECE`` turns a row, with the key and the characters of all turns before them."""
    earlier = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    pieces = (codes.groupBy("conv_id", (F.col("position") - F.col("position") % PIECE).alias("depth"))
              .agg(F.sort_array(F.collect_list(F.struct("position", "a", "b", "chars"))).alias("turns"),
                   F.bit_xor("a").alias("xa"), F.bit_xor("b").alias("xb"), F.sum("chars").alias("size")))
    none = F.lit(0).cast("long")
    return members.join(pieces, "conv_id", "left").select(
        "conv_id", F.coalesce("depth", none).alias("depth"),
        F.coalesce("turns", F.expr("cast(array() as array<struct<position:long,a:long,b:long,chars:long>>)")).alias("turns"),
        F.coalesce(F.bit_xor("xa").over(earlier), none).alias("a"),
        F.coalesce(F.bit_xor("xb").over(earlier), none).alias("b"),
        F.coalesce(F.sum("size").over(earlier), none).alias("before"),
        F.coalesce(F.bit_xor("xa").over(whole), none).alias("end_a"),
        F.coalesce(F.bit_xor("xb").over(whole), none).alias("end_b"),
        F.coalesce(F.sum("size").over(whole), none).alias("chars"))


def id_list_digests(ends: DataFrame) -> DataFrame:
    """``(a, b, ends_sha256)``: for each key the SHA-256 of its ``conv_id`` in ascending order, comma-joined.

    Sorted ids are first joined to long strings wherever they lie; only those strings are brought
    together by key, and they pass through the hash one by one.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch.column(0), batch.column(1)])
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else np.array([], int)
            ids = batch.column(2).to_pylist()
            texts = [",".join(map(str, ids[i:j])) for i, j in zip(starts, [*starts[1:], len(ids)], strict=True)]
            yield pa.record_batch([*(c.take(pa.array(starts)) for c in batch.columns), pa.array(texts, pa.string())],
                                  ["a", "b", "conv_id", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, sha256()
        for batch in batches:
            done = []
            for *now, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), strict=True):
                if now == key:
                    digest.update(b",")
                else:
                    done += [(*key, digest.hexdigest())] if key else []
                    key, digest = now, sha256()
                digest.update(ids.encode())
            yield rows(done)
        if key:
            yield rows([(*key, digest.hexdigest())])

    def rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        a, b, text = zip(*done, strict=True) if done else ([], [], [])
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())],
                               ["a", "b", "ends_sha256"])

    order = ["a", "b", "conv_id"]
    return (ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(joined, "a long, b long, conv_id long, ids string")
            .repartition("a", "b").sortWithinPartitions(*order).mapInArrow(hashed, "a long, b long, ends_sha256 string"))


def prefix_nodes(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns(conv_id, turn, role, text)``.

    ``members`` may list the conversations by ``conv_id``, for those without a turn. Returns
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (in the whole subtree, in characters: texts that members
    repeat), and ``ends_sha256`` over the members that end at the node.

    The smallest member of a node is also that of all nodes further along it, so every conversation
    owns one last stretch of its path. What it spends on the turns before that, ``spent``, others
    have paid for; the sum over members gives a subtree's savings without visiting the subtree.
    """
    codes = numbered_turns(turns, chars=F.char_length("text").cast("long"),
                           a=F.xxhash64(F.lit(1), "role", "text"), b=F.xxhash64(F.lit(2), "role", "text"))
    codes = codes.select("conv_id", "position", F.xxhash64("position", "a").alias("a"),
                         F.xxhash64("position", "b").alias("b"), "chars")
    if members is None:
        members = codes
    members = members.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    pieces = write_and_reread(_pieces(codes, members), "pieces")

    nodes = _nodes(pieces.withColumns({"spent": F.lit(0).cast("long"), "leaves": F.lit(0).cast("long")}))
    nodes = write_and_reread(nodes.select(*NODE[:8]), "nodes")
    children = (nodes.where("depth > 0").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b"))
                .agg(F.count("*").alias("n_children")))
    owned = (nodes.join(children, ["a", "b"], "left").groupBy(F.col("conv").alias("conv_id"))
             .agg(F.min("before").alias("spent"), F.count_if(F.col("n_children").isNull()).alias("leaves")))
    shares = pieces.join(owned, "conv_id", "left").withColumns(
        {"spent": F.coalesce("spent", "chars"), "leaves": F.coalesce("leaves", F.lit(0))})
    digests = id_list_digests(pieces.where("depth = 0").select(F.col("end_a").alias("a"), F.col("end_b").alias("b"), "conv_id"))
    parents = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv").alias("parent"))
    full = write_and_reread(_nodes(shares).join(children, ["a", "b"], "left").join(digests, ["a", "b"], "left"), "nodes")
    return full.join(parents, ["above_a", "above_b"], "left").select(
        F.col("conv").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("total") - F.col("spent") - (F.col("n") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
