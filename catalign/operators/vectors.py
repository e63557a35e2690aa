"""Exact cosine top-1 search of query vectors against a catalog of vectors.

The catalog (one vector per catalog title) is size-checked, collected once and
shipped to executors as a broadcast index (``balls``); a catalog over the bound
is searched in bounded blocks whose winners are merged. Query vectors stay
distributed; each task multiplies its queries only by the groups of catalog rows
that may still hold the best one, and keeps that one, so no pair table is ever
materialized. Ties go to the catalog row that sorts first by the order column; a
zero vector has cosine 0 with everything.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.operators.balls import BallIndex
from catalign.operators.blocks import bounded_blocks
from catalign.operators.joins import keep

MAX_CATALOG_BYTES_CONF = "catalign.cosine.maxCatalogBytes"
DEFAULT_MAX_CATALOG_BYTES = 512 * 1024 ** 2
# Tasks for the search stage. Query vectors are small next to the work they
# cause (one catalog pass each), so the count is set explicitly rather than
# left to adaptive execution, which would merge them by size.
PARTITIONS_CONF = "catalign.cosine.partitions"


def _checked(vector, width: int) -> np.ndarray:
    if len(vector) != width:
        raise ValueError(f"a vector has {len(vector)} components, the catalog's have {width}")
    return np.asarray(vector, dtype=np.float64)


def _catalog_index(rows, id_col: str, vec_col: str, d: int) -> tuple[np.ndarray, np.ndarray, BallIndex]:
    ids = np.array([r[id_col] for r in rows], dtype=np.int64)
    orders = np.array([r["_order"] for r in rows], dtype=np.int64)
    mat = np.zeros((len(rows), d), dtype=np.float64)
    for i, r in enumerate(rows):
        if r[vec_col] is not None:
            mat[i] = _checked(r[vec_col], d)
    return ids, orders, BallIndex(mat)


def _searcher(bc, query_key: str, query_vec: str, with_vector: bool):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, orders, index = bc.value
        for pdf in batches:
            q = np.zeros((len(pdf), index.width), dtype=np.float64)
            for i, v in enumerate(pdf[query_vec] if len(ids) else ()):
                if v is not None and len(v):
                    q[i] = _checked(v, index.width)
            row, cosine = index.best(q)
            hit = row >= 0
            out = {query_key: pdf[query_key]} | ({"_vector": pdf[query_vec]} if with_vector else {})
            for name, values in (("best_id", ids), ("_best_order", orders)):
                out[name] = pd.Series(values[row] if len(ids) else 0, index=pdf.index, dtype="Int64").where(hit)
            yield pd.DataFrame(out | {"similitud": np.where(hit, cosine, np.nan)})
    return search


def cosine_top1(queries: DataFrame, query_key: str, query_vec: str,
                catalog: DataFrame, catalog_id: str, catalog_vec: str,
                catalog_order: str | None = None) -> DataFrame:
    """For each query row: ``<query_key>, best_id, similitud`` with the catalog
    row of highest cosine (dot product over the product of norms), ties to the
    lowest ``catalog_order`` (default: the id). An empty catalog gives NULLs; a
    query vector as wide as no catalog vector fails the job.

    A catalog matrix over ``catalign.cosine.maxCatalogBytes`` is split into
    hash blocks within that bound (``bounded_blocks``); each block is
    broadcast and searched in turn and the per-block winners are merged by a
    grouped ``max_by`` (highest cosine, then lowest order), the same answer as
    one search.
    """
    spark = queries.sparkSession
    order = catalog_order or catalog_id
    limit = int(spark.conf.get(MAX_CATALOG_BYTES_CONF, str(DEFAULT_MAX_CATALOG_BYTES)))
    parts = int(spark.conf.get(PARTITIONS_CONF, "0")) or 2 * spark.sparkContext.defaultParallelism
    cat = catalog.select(F.col(catalog_id), F.col(catalog_vec), F.col(order).alias("_order"))
    stats = cat.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.max(F.size(catalog_vec)), F.lit(0)).alias("d")).collect()[0]
    n, d = int(stats["n"]), int(stats["d"])
    blocks = bounded_blocks(cat, catalog_id, limit // (max(d, 1) * 8), total=n)
    key_type = queries.schema[query_key].dataType.simpleString()
    spread = queries.select(query_key, query_vec).repartition(parts, query_key)
    if len(blocks) > 1:
        spread = keep(spread)
    vec_type = queries.schema[query_vec].dataType.simpleString()
    several = len(blocks) > 1  # the winners of several blocks are told apart by query vector
    schema = (f"`{query_key}` {key_type}, " + f"_vector {vec_type}, " * several
              + "best_id bigint, _best_order bigint, similitud double")
    found = []
    for cond in blocks:
        rows = cat.filter(cond).orderBy("_order", catalog_id).collect()
        bc = spark.sparkContext.broadcast(_catalog_index(rows, catalog_id, catalog_vec, d))
        found.append(spread.mapInPandas(_searcher(bc, query_key, query_vec, several), schema))
    if not several:
        return found[0].drop("_best_order")
    merged = functools.reduce(DataFrame.unionByName, found).filter(F.col("best_id").isNotNull())
    best = F.max_by(F.struct("best_id", "similitud"),
                    F.struct(F.col("similitud"), -F.col("_best_order")))
    won = merged.groupBy(query_key, "_vector").agg(best.alias("_b")).select(
        F.col(query_key).alias("_key"), "_vector", F.col("_b.best_id").alias("best_id"), F.col("_b.similitud").alias("similitud"))
    # every query row keeps its own answer, also where rows share a key
    same = F.col(query_key).eqNullSafe(F.col("_key")) & F.col(query_vec).eqNullSafe(F.col("_vector"))
    return spread.join(won, same, "left").select(query_key, "best_id", "similitud")
