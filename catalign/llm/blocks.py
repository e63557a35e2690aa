"""Compare the members of each cell in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_blocks(members: DataFrame, cell: Sequence[str], node: str, rows: int) -> DataFrame:
    """Deal cell members to blocks that together compare every member with every resident.

    ``members`` has the ``cell`` columns, a ``node`` id and a boolean ``resident``.
    The result adds ``t`` and ``q``, which with the cell name a block, and
    ``is_target``: a block holds about ``rows`` residents as targets and about
    ``rows`` members as queries, however large the cell is.
    """
    sizes = members.groupBy(*cell).agg(
        F.ceil(F.sum(F.col("resident").cast("long")) / rows).alias("targets"),
        F.ceil(F.count("*") / rows).alias("queries"))
    dealt = members.join(sizes, list(cell)).where("targets > 0")
    place = F.xxhash64(node)
    as_target = dealt.where("resident").select(
        *members.columns, F.pmod(place, "targets").alias("t"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("queries") - 1)).alias("q"), F.lit(True).alias("is_target"))
    as_query = dealt.select(
        *members.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("targets") - 1)).alias("t"),
        F.pmod(place, "queries").alias("q"), F.lit(False).alias("is_target"))
    return as_target.union(as_query)
