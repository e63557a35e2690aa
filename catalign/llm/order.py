"""Positions and running totals over a whole sorted table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalign.llm.tables import write_and_reread


def running_total(df: DataFrame, order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ``order``.

    Rows are dealt to sorted ranges; each range sums its own rows and adds the
    total of the ranges before it. Only one row per range meets in one task.
    """
    ranges = write_and_reread(
        df.withColumn("_value", value).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("_range").agg(F.sum("_value").alias("_total"))
              .select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_start") + F.col("_within"))
            .select(*df.columns, name))
