"""Connected components of a link table, on the cluster and within one block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.llm.tables import write_and_reread


def block_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 with links (a[i], b[i]): the smallest node each can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node of ``links(a, b)``.

    ``component_id`` is the smallest node reachable. Each round points all larger
    neighbours of a node at its smallest neighbour, then does the same downwards,
    until every component is a star around its smallest node. A hub's links are
    joined, not gathered, so no task holds one node's neighbours. Links to
    oneself are ignored; an empty table gives an empty result.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = write_and_reread(links.distinct(), "links")
    before = _signature(links)
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outward = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .distinct())
        low = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = (outward.join(low, "a")
                  .select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("x"))
                  .select(F.col("x.b").alias("a"), F.col("x.low").alias("b")).where("a <> b").distinct())
        links = write_and_reread(inward, "links")
        now = _signature(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
        links.select("b", "b").distinct())
