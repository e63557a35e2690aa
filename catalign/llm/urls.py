"""Allow and block rules for URLs: a blocked Bloom filter ahead of an exact join.

A rule names a host and a path. It fits a URL on that host or a subdomain whose
path starts with the rule's; the longest fitting rule decides. Every rule that
could fit a URL is one of its host's endings joined to one of its path's
beginnings. Those keys are tested against a Bloom filter of the listed rules,
whose size is fixed; only possible hits are joined to the rules, which removes
the false positives. The list may therefore be large, and most URLs never reach
the join.

A URL that is null or has no ``://`` has an empty host and path. A URL that no rule
fits is allowed. Rows may repeat; other columns are ignored; an empty table gives an
empty result, an empty list allows everything.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 2**14
WORDS = 4
BITS_PER_WORD = 2


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"\A[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _masks(h: Column) -> list[Column]:
    """The bits that a key sets in each word of its block: six hash bits name one."""
    mixed = F.xxhash64(h)
    def bit(i: int) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(mixed, 6 * i).bitwiseAND(63).cast("int"))
    return [bit(BITS_PER_WORD * w).bitwiseOR(bit(BITS_PER_WORD * w + 1)) for w in range(WORDS)]


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """Blocks of ``WORDS`` longs; a key sets its bits in one block. At most ``BLOCKS`` rows are collected."""
    h = F.xxhash64("key")
    parts = keys.select(F.pmod(h, F.lit(BLOCKS)).alias("block"), *(m.alias(f"w{i}") for i, m in enumerate(_masks(h))))
    filled = parts.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS))).toPandas()
    out = np.zeros((BLOCKS, WORDS), np.int64)
    out[filled["block"].to_numpy(np.int64)] = filled[[f"w{i}" for i in range(WORDS)]].to_numpy(np.int64)
    return out


def judge(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). Of equally
    long rules the one with the longer host decides, then allow before block.
    """
    spark = pages.sparkSession
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict", F.length("path").alias("n"),
                          F.length("host").alias("host_length")).where("key is not null")
    listed = listed.groupBy("key", "n", "host_length").agg(F.min("verdict").alias("verdict"))
    bloom = spark.sparkContext.broadcast(bloom_filter(listed))
    lengths = F.broadcast(listed.agg(F.sort_array(F.collect_set("n")).alias("lengths")))

    @F.pandas_udf("boolean")
    def possible(block: pd.Series, w0: pd.Series, w1: pd.Series, w2: pd.Series, w3: pd.Series) -> pd.Series:
        wanted = np.stack([w0, w1, w2, w3], axis=1)
        return pd.Series((bloom.value[block.to_numpy()] & wanted == wanted).all(axis=1))

    host, path = host_and_path("url")
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).cast("string").alias("url")).select(
        "page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    places = rows.select("host", "path").where("host <> ''").distinct().crossJoin(lengths)
    keys = (places.withColumn("ending", F.explode(endings))
            .withColumn("n", F.explode(F.filter("lengths", lambda n: n <= F.length("path"))))
            .select("host", "path", F.concat("ending", F.expr("left(path, n)")).alias("key")))
    h = F.xxhash64("key")
    hits = keys.where(possible(F.pmod(h, F.lit(BLOCKS)), *_masks(h)))
    best = F.struct(F.length("key"), "host_length", F.when(F.col("verdict") == "allow", 1).otherwise(0))
    fitting = hits.join(listed, "key").groupBy("host", "path").agg(
        F.max_by(F.struct("key", "verdict"), best).alias("hit"))
    return rows.join(fitting, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("hit.key").alias("rule"), F.coalesce("hit.verdict", F.lit("allow")).alias("verdict"))
