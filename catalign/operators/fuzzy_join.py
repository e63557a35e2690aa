"""Best fuzzy candidate per distinct key, as a Spark job.

Distinct keys stay distributed across tasks; the candidate names (a catalog,
bounded and size-checked) are shipped once per executor as a broadcast
variable and indexed once per Python worker. Each task searches its keys
against the index, which scores only candidates whose character-count bound
can still win, and emits the best one per key, so no pair table is ever
materialized.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.operators.blocks import bounded_blocks
from catalign.operators.fuzzy import CandidateIndex
from catalign.operators.joins import keep

MAX_CANDIDATES_CONF = "catalign.fuzzy.maxCandidates"
DEFAULT_MAX_CANDIDATES = 200_000
# Tasks for the scoring stage. Distinct keys are few bytes but costly to
# score, so adaptive execution would merge them into one task by size; an
# explicit count keeps the work spread over the cluster.
PARTITIONS_CONF = "catalign.fuzzy.partitions"

# Candidate indexes built in this Python worker, by the broadcast list they
# came from; workers are reused across tasks, so an executor indexes a list
# once. A few are kept because blocked searches alternate between lists.
_INDEXES: dict[int, tuple[list, CandidateIndex]] = {}
_KEEP_INDEXES = 4


def _index_for(bc) -> tuple[CandidateIndex, list[int]]:
    names, orders = bc.value
    hit = _INDEXES.get(id(names))
    if hit is None or hit[0] is not names:
        if len(_INDEXES) >= _KEEP_INDEXES:
            _INDEXES.clear()
        hit = _INDEXES[id(names)] = (names, CandidateIndex(names))
    return hit[1], orders


def fuzzy_best(keys: DataFrame, key: str, candidates: DataFrame, name: str, order: str,
               threshold: float) -> DataFrame:
    """For each distinct ``key`` find the candidate ``name`` with the best
    weighted fuzzy score (lowest ``order`` first among equal scores) and keep
    it when the score reaches ``threshold``.

    Returns ``key, <order>, score`` for accepted keys only.

    A candidate list longer than ``catalign.fuzzy.maxCandidates`` is split into
    hash blocks within that bound (``bounded_blocks``); each block is
    broadcast and searched in turn, and the per-block winners are merged by a
    grouped ``max_by`` (best score, then lowest ``order``), which gives the
    same answer as one search.
    """
    spark = keys.sparkSession
    limit = int(spark.conf.get(MAX_CANDIDATES_CONF, str(DEFAULT_MAX_CANDIDATES)))
    parts = int(spark.conf.get(PARTITIONS_CONF, "0")) or 2 * spark.sparkContext.defaultParallelism
    # first row per distinct name keeps "first candidate wins" semantics
    firsts = (candidates.filter(F.col(name).isNotNull())
              .groupBy(name).agg(F.min(order).alias(order)))
    blocks = bounded_blocks(firsts, name, limit)
    spread = keys.select(key).repartition(parts, key)
    if len(blocks) > 1:
        spread = keep(spread)
    threshold = float(threshold)
    schema = f"`{key}` string, `{order}` bigint, score double"
    found = []
    for cond in blocks:
        rows = firsts.filter(cond).orderBy(order).collect()
        bc = spark.sparkContext.broadcast(([r[name] for r in rows], [int(r[order]) for r in rows]))
        found.append(spread.mapInPandas(_scorer(bc, key, order, threshold), schema))
    if len(found) == 1:
        return found[0]
    merged = functools.reduce(DataFrame.unionByName, found)
    best = F.max_by(F.struct(F.col(order), F.col("score")), F.struct(F.col("score"), -F.col(order)))
    return (merged.groupBy(key).agg(best.alias("_b"))
            .select(key, F.col(f"_b.{order}").alias(order), F.col("_b.score").alias("score")))


def _scorer(bc, key: str, order: str, threshold: float):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, cand_orders = _index_for(bc)
        for pdf in batches:
            out_k, out_o, out_s = [], [], []
            for k in pdf[key]:
                if not isinstance(k, str):
                    continue
                i, s = index.best(k, threshold)
                if i >= 0 and s >= threshold:
                    out_k.append(k)
                    out_o.append(cand_orders[i])
                    out_s.append(s)
            yield pd.DataFrame({key: pd.Series(out_k, dtype=object),
                                order: pd.Series(out_o, dtype="int64"),
                                "score": pd.Series(out_s, dtype="float64")})
    return score
