"""Reading the raw input tables of a standardization run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORDS = "seeker_records"
OCCUPATION_SHEET = "occupation_sheet"
GAZETTEER_SHEET = "gazetteer_sheet"
TEXT_VECTORS = "text_vectors"
SCHOOLING_RULES = "schooling_rules"
PLACE_ALIASES = "place_aliases"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; filters and projections applied later are
    pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
