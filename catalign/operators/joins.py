"""Join helpers that keep record-side shuffles out of the plan.

Matching runs on distinct typed values; the result (one row per value) is joined
back to the records. When that mapping is proven small it is broadcast, so the records
are never shuffled; beyond the bound the join is a plain shuffle join, where
adaptive execution splits skewed record partitions (a hot key).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

MAX_BROADCAST_ROWS_CONF = "catalign.broadcast.maxRows"
MAX_BROADCAST_BYTES_CONF = "catalign.broadcast.maxBytes"
DEFAULT_MAX_BROADCAST_ROWS = 5_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
ROW_OVERHEAD_BYTES = 96
NUMBER_BYTES = 8


def _limits(df: DataFrame) -> tuple[int, int]:
    conf = df.sparkSession.conf
    rows = int(conf.get(MAX_BROADCAST_ROWS_CONF, str(DEFAULT_MAX_BROADCAST_ROWS)))
    size = int(conf.get(MAX_BROADCAST_BYTES_CONF, str(DEFAULT_MAX_BROADCAST_BYTES)))
    return rows, size


def measured(df: DataFrame, text_cols: tuple[str, ...] = ()) -> tuple[int, int]:
    """(rows, estimated bytes) of ``df``, in one aggregate job. ``text_cols`` are
    the columns of varying length: texts, or arrays of numbers."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in text_cols:
        array = isinstance(df.schema[c].dataType, ArrayType)
        size = F.size(c) * NUMBER_BYTES if array else F.octet_length(c)
        aggs.append(F.coalesce(F.sum(size), F.lit(0)).alias(f"b_{c}"))
    row = df.agg(*aggs).collect()[0]
    n = int(row["n"])
    text_bytes = sum(int(row[f"b_{c}"]) for c in text_cols)
    return n, n * ROW_OVERHEAD_BYTES + text_bytes


def broadcast_if_small(df: DataFrame, text_cols: tuple[str, ...] = ()) -> DataFrame:
    """``broadcast(df)`` when its measured size is within the configured bounds,
    else ``df`` unchanged (the join then shuffles both sides)."""
    max_rows, max_bytes = _limits(df)
    n, size = measured(df, text_cols)
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df


_KEPT: ContextVar[list[DataFrame] | None] = ContextVar("kept tables", default=None)


def keep(df: DataFrame) -> DataFrame:
    """Keep a small derived table (a key mapping) for reuse by the size check
    and the join. Lost blocks are recomputed from lineage."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _KEPT.get() is not None:
        _KEPT.get().append(df)
    return df


@contextmanager
def released_after() -> Iterator[None]:
    """Release the tables kept within the block, or the decorated function, when it ends.

    For jobs whose result is written by then, so that a long-running session or stream
    doesn't fill up.
    """
    before = _KEPT.set([])
    try:
        yield
    finally:
        for df in _KEPT.get():
            df.unpersist()
        _KEPT.reset(before)


def folded_values(source: DataFrame, column: str, typed: str, key: str, fold: Callable[[str], Column]) -> DataFrame:
    """``typed, key``: every distinct text of ``column`` as typed, and folded by ``fold``.

    Folding costs far more than telling equal texts apart, so it is done once for each
    text. The table is kept, as filters on ``key`` would otherwise move to the
    records and fold each of them.
    """
    parts = 2 * source.sparkSession.sparkContext.defaultParallelism
    texts = source.select(F.col(column).cast("string").alias(typed)).filter(F.col(typed).isNotNull()).distinct()
    return keep(texts.repartition(parts, typed).withColumn(key, fold(typed)))


def attach_mapping(records: DataFrame, mapping: DataFrame, key: str,
                   text_cols: tuple[str, ...] | None = None) -> DataFrame:
    """Left-join a one-row-per-key mapping onto the records by ``key``.

    The record row count is kept because the mapping is unique per key.
    """
    mapping = keep(mapping)
    side = broadcast_if_small(mapping, text_cols if text_cols is not None else (key,))
    return records.join(side, on=key, how="left")
