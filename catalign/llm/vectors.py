"""Near-duplicate vectors by an exact metric range join.

Unit vectors are partitioned by their nearest pivot. By the triangle inequality
two vectors at most ``r`` apart differ by at most ``2 r`` between the distances
to two pivots, so a vector is also compared in every cell whose pivot is at most
``2 r`` farther than its nearest one, and nowhere else. Cells are joined
independently, in blocks of bounded size. Equal vectors are compared once.

The fewer directions the vectors fill, the more cells the bound rules out; for
vectors spread evenly over many dimensions it rules out few, and the join costs
as much as comparing all pairs of a label.

Only vectors with an equal label that is not null are compared, and only of equal
length. A vector that is null, empty, all zero or has a null or non-finite
component links with nothing and is returned as its own component. Each row
counts as one vector, so rows that repeat an id link with each other. Other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.llm.blocks import comparison_blocks
from catalign.llm.components import block_roots, connected_components
from catalign.llm.tables import hash_sample, write_and_reread

CELL_ROWS = 4096
MOST_PIVOTS = 1024


def unit(vectors: pa.Array, width: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), width)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cells(x: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, cell, resident)``: each vector's own cell and those it must also be compared in."""
    far = np.sqrt(np.maximum(0, 2 - 2 * x @ pivots.T))
    home = far.argmin(axis=1)
    row, cell = np.nonzero(far - far[np.arange(len(x)), home][:, None] <= 2 * reach + 1e-9)
    return row, cell, cell == home[row]


def _links_in_block(threshold: float):
    def run(key: tuple, block: pa.Table) -> pa.Table:
        node, copies = block["node"].to_numpy(), block["copies"].to_numpy()
        x = unit(block["vector"].combine_chunks(), key[1].as_py())
        target = block["is_target"].to_numpy()
        t, q = np.flatnonzero(target), np.flatnonzero(~target)
        names, at = np.unique(node, return_inverse=True)
        i, j = np.nonzero((x[t] @ x[q].T >= threshold) & (node[t][:, None] != node[q][None]))
        n = np.bincount(at[q[j]], weights=copies[t[i]], minlength=len(names)).astype(np.int64)
        root = block_roots(len(names), at[t[i]], at[q[j]])
        linked = (n > 0) | (root != np.arange(len(names)))
        return pa.table({"node": names[linked], "n": n[linked], "root": names[root[linked]]})
    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, id_column: str = "vec_id",
                    vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per vector.

    Vectors link when their cosine, in double precision, is at least
    ``threshold``. ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest id reachable, and ``kept`` marks it. Pivots
    are a sample of at most ``MOST_PIVOTS`` vectors; every vector is compared.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"),
                          F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0)
    distinct = write_and_reread(
        rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("width", F.size("vector")), "distinct-vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    wanted = int(min(MOST_PIVOTS, max(1, -(-largest // CELL_ROWS))))
    chosen = hash_sample(distinct, "node", wanted).select("vector", "width").collect()
    pivots = spark.sparkContext.broadcast({w: np.array([r.vector for r in chosen if r.width == w], np.float64)
                                           for w in {r.width for r in chosen}})
    reach = float(np.sqrt(2 - 2 * threshold))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.column("width").to_numpy()
            for w in np.unique(width):
                part = batch.filter(pa.array(width == w))
                x = unit(part.column("vector"), w)
                to = pivots.value.get(w, x[:1])
                row, cell, resident = cells(x, to / np.linalg.norm(to, axis=1)[:, None], reach) if w in pivots.value \
                    else (np.arange(len(x)), np.zeros(len(x), np.int64), np.ones(len(x), bool))
                out = part.take(pa.array(row))
                yield pa.record_batch([out.column(c) for c in ("label", "width", "node", "copies", "vector")]
                                      + [pa.array(cell), pa.array(resident)],
                                      ["label", "width", "node", "copies", "vector", "cell", "resident"])

    kinds = dict(distinct.dtypes)
    members = distinct.select("label", "width", "node", "copies", "vector").mapInArrow(
        deal, f"label {kinds['label']}, width int, node long, copies long, vector {kinds['vector']}, "
              "cell long, resident boolean")
    blocks = comparison_blocks(members, ["label", "width", "cell"], "node", CELL_ROWS // 4)
    found = write_and_reread(blocks.groupBy("label", "width", "cell", "t", "q").applyInArrow(
        _links_in_block(threshold), "node long, n long, root long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = (distinct.join(counts, "node", "left").join(components, "node", "left")
               .select("label", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                       F.coalesce("component_id", "node").alias("component_id")))
    return rows.join(classes, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
