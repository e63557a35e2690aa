"""Written intermediate tables, and the word rule every text operator shares.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
``bytes.split()`` splits UTF-8 text at exactly those, so words are kept as
bytes and never decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.session import scratch_path

SLICE_ROWS = 256


def write_and_reread(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, key: str, most: int, total: int | None = None) -> DataFrame:
    """The ``most`` rows with the lowest hash of ``key``, in that order.

    Rows above a hash that enough others are certain to lie below are left out first,
    so about as many rows as are wanted meet in one task, however many partitions there are.
    """
    total = df.count() if total is None else total
    share = (most + 8 * most**0.5 + 32) / max(total, 1)
    if share < 1:
        df = df.where(F.xxhash64(key) < F.lit(int(share * 2**64) - 2**63))
    return df.orderBy(F.xxhash64(key), key).limit(most)


def utf8(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes, a few rows in memory at a time."""
    for start in range(0, len(column), SLICE_ROWS):
        yield from column.slice(start, SLICE_ROWS).cast(pa.binary()).to_pylist()


def words(text: bytes | None) -> list[bytes]:
    return text.split() if text else []


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where the table has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
