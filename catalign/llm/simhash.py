"""Near-duplicate documents by SimHash, found with a vantage-point tree.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints are
partitioned by their Hamming distance to vantage points. A pair within ``bits``
that a split separates has its inner member within ``bits`` of the boundary, so
only those members are also sent across; all other branches are pruned. Every
shard is then searched the same way in memory, and only the links that hold its
members together leave it.

Any table with the id and text columns works; other columns are ignored. A null
or empty text has fingerprint zero, and such documents link with each other.
Texts are read whole. Ids must be integers; rows that repeat an id repeat in the
result. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from catalign.llm.blocks import comparison_blocks
from catalign.llm.components import block_roots, connected_components
from catalign.llm.tables import hash_sample, utf8, words, write_and_reread

SEED = 42
SHARD_ROWS = 2048
SAMPLE_PER_SHARD = 32
MOST_SAMPLED = 200_000
LEAF_ROWS = 128
_PLACES = 256 * np.arange(8)
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(tokens: list[bytes], shingle: int) -> int:
    """64 bits, each set if it is set in over half of the shingles' XXH64 values."""
    if not tokens:
        return 0
    width = min(shingle, len(tokens))
    n = len(tokens) - width + 1
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    per_byte = np.bincount((hashes.view(np.uint8).reshape(n, 8) + _PLACES).ravel(), minlength=2048)
    ones = per_byte.reshape(8, 256) @ _ONES
    return int.from_bytes(np.packbits(2 * ones.ravel() > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, fp)``: the fingerprint of each text, A-Z lower-cased, as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(words(t and t.lower()), shingle) for t in utf8(batch.column(1))]
            yield pa.record_batch([batch.column(0), np.array(fps, np.uint64).view(np.int64)], ["doc_id", "fp"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, fp long")


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


def build_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a complete tree: node i has children 2i+1 (inside) and 2i+2."""
    points, radii = np.zeros(2**depth - 1, np.uint64), np.full(2**depth - 1, 32, np.int16)
    below = {0: sample}
    for node in range(len(points)):
        here = below.pop(node)
        if len(here):
            points[node] = here[0]
            d = distance(here, here[0])
            radii[node] = np.sort(d)[(len(d) - 1) // 2]
            below[2 * node + 1], below[2 * node + 2] = here[d <= radii[node]], here[d > radii[node]]
        else:
            below[2 * node + 1] = below[2 * node + 2] = here
    return points, radii


def route(fps: np.ndarray, points: np.ndarray, radii: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, shard, resident)``: each fingerprint's own shard and those it must also be compared in."""
    row, node, resident = np.arange(len(fps)), np.zeros(len(fps), np.int64), np.ones(len(fps), bool)
    for _ in range(int(np.log2(len(points) + 1))):
        d, r = distance(fps[row], points[node]), radii[node]
        home = d <= r
        inward = np.where(resident, home, d - bits <= r)
        outward = np.where(resident, ~home, d + bits > r)
        across = resident & home & (d + bits > r)
        row = np.concatenate([row[inward], row[outward], row[across]])
        node = np.concatenate([2 * node[inward] + 1, 2 * node[outward] + 2, 2 * node[across] + 2])
        resident = np.concatenate([resident[inward], resident[outward], np.zeros(across.sum(), bool)])
    return row, node - len(points), resident


def near_pairs(targets: np.ndarray, queries: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(target, query)`` within ``bits``, in parts, by descending a vantage-point tree."""
    todo = [(np.arange(len(targets)), np.arange(len(queries)))]
    while todo:
        t, q = todo.pop()
        if not len(t) or not len(q):
            continue
        d = distance(targets[t], targets[t[0]])
        r = np.sort(d)[(len(d) - 1) // 2]
        if len(t) <= LEAF_ROWS or r == d.max():
            for start in range(0, len(q), 4096):
                part = q[start:start + 4096]
                for low in range(0, len(t), LEAF_ROWS):
                    own = t[low:low + LEAF_ROWS]
                    i, j = np.nonzero(distance(targets[own][:, None], queries[part][None]) <= bits)
                    yield own[i], part[j]
        else:
            e = distance(queries[q], targets[t[0]])
            todo += [(t[d <= r], q[e - bits <= r]), (t[d > r], q[e + bits > r])]


def _links_in_block(bits: int):
    def run(key: tuple, block: pa.Table) -> pa.Table:
        node, fp = block["node"].to_numpy(), block["fp"].to_numpy().view(np.uint64)
        target = block["is_target"].to_numpy()
        t, q = np.flatnonzero(target), np.flatnonzero(~target)
        order = np.argsort(node, kind="stable")
        names, place = np.unique(node[order], return_inverse=True)
        at = np.empty(len(node), np.int64)
        at[order] = place
        root = np.arange(len(names))
        for i, j in near_pairs(fp[t], fp[q], bits):
            a, b = root[at[t[i]]], root[at[q[j]]]
            if (a != b).any():
                root = block_roots(len(names), a, b)[root]
        linked = root != np.arange(len(names))
        return pa.table({"a": names[linked], "b": names[root[linked]]})
    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per document.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the smallest
    id reachable over links of at most ``bits`` differing bits. The tree is fitted
    to at most ``MOST_SAMPLED`` fingerprints; every fingerprint is searched.
    """
    spark = docs.sparkSession
    prints = write_and_reread(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    distinct = write_and_reread(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    total = distinct.count()
    shards = max(1, total / SHARD_ROWS)
    size = int(min(MOST_SAMPLED, SAMPLE_PER_SHARD * shards))
    depth = int(np.ceil(np.log2(min(shards, MOST_SAMPLED / SAMPLE_PER_SHARD))))
    sample = hash_sample(distinct.select("fp"), "fp", size, total).toArrow()["fp"].to_numpy()
    tree = spark.sparkContext.broadcast(build_tree(sample.view(np.uint64), depth))

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp, node = (batch.column(c).to_numpy() for c in ("fp", "node"))
            row, cell, resident = route(fp.view(np.uint64), *tree.value, bits)
            yield pa.record_batch([cell, node[row], fp[row], resident], ["cell", "node", "fp", "resident"])

    members = distinct.where("node is not null").mapInArrow(shard, "cell long, node long, fp long, resident boolean")
    blocks = comparison_blocks(members, ["cell"], "node", 4 * SHARD_ROWS)
    links = blocks.groupBy("cell", "t", "q").applyInArrow(_links_in_block(bits), "a long, b long")
    of = distinct.join(connected_components(links), "node", "left").select(
        "fp", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(of, "fp", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each linked group the one with the smallest id stays."""
    found = (near_duplicates(docs, shingle, bits).where("doc_id = component_id")
             .select(F.col("doc_id").alias("_kept_id")).distinct())
    return docs.join(found, docs["doc_id"] == found["_kept_id"], "left_semi")
