"""A stored register with each job seeker's latest standardized record.

Uploads are merged one by one. The latest record of an ID is the one registered
last; ties go to the later load, then to the greater file name, row and typed
values, so the register doesn't depend on how records are cut into uploads or on
the order in which they arrive, and merging an upload twice changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalign.operators.joins import released_after
from catalign.plans.standardize import Inputs, Options, standardize
from catalign.session import scratch_path
from catalign.sinks.writers import write_dataset
from catalign.sources.filesystem import current, point_to, remove_own

ORDER = ("fecha_registro", "fecha_carga", "archivo", "fila", "ocupacion", "nivel_escolaridad", "municipio", "edad",
         "genero", "ID")
RANK = "_typed"


def latest_by_id(rows: DataFrame, key: str, rank: Column) -> DataFrame:
    """Of each ``key`` the row with the greatest ``rank``, NULL being lowest.

    Few rows share a key, so rows move to their key's task as they are and are only sorted there.
    """
    moved = rows.withColumn("_id", F.col(key)).repartition("_id")
    return moved.groupBy("_id").agg(F.max_by(F.struct(*rows.columns), rank).alias("row")).select("row.*")


@released_after()
def merge_upload(spark: SparkSession, inputs: Inputs, folder: str, options: Options = Options(fuzzy=False)) -> DataFrame:
    """Merge ``inputs.records`` into the register under ``folder`` and return the new register.

    Only the upload's latest record of each ID is standardized; these are written
    first, as matching reads them several times. The register is written as a new
    version and then switched to in one step.
    """
    latest = scratch_path(spark, "upload")
    latest_by_id(inputs.records, "ID", F.struct(*ORDER)).write.parquet(latest)
    upload = spark.read.schema(inputs.records.schema).parquet(latest).withColumn(RANK, F.struct(*ORDER))
    register = standardize(replace(inputs, records=upload), options).withColumn("ID", F.col(f"{RANK}.ID"))
    stored = current(spark, folder)
    if stored:
        register = latest_by_id(spark.read.parquet(stored).unionByName(register), f"{RANK}.ID", F.col(RANK))
    version = f"version_{uuid.uuid4().hex}"
    path = f"{folder.rstrip('/')}/{version}"
    write_dataset(register, path)
    point_to(spark, folder, version)
    remove_own(spark, latest)
    return spark.read.parquet(path)
