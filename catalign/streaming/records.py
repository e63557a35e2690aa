"""Incremental standardization as upload files arrive.

Both jobs read a folder of record files as a Structured Streaming file source
(files are taken in arrival order, late rows included) and process each
micro-batch with the batch code in ``foreachBatch``. Exactly-once results come
from idempotent writes keyed by the batch id: a replayed batch overwrites its
own output instead of appending twice, and the checkpoint lets a restarted
query resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalign.functions.values import missing_tokens_to_null
from catalign.operators.education import LEVEL_COL, METHOD_COL, standardize_education
from catalign.operators.joins import released_after
from catalign.plans.standardize import Inputs, Options, standardize
from catalign.sources.filesystem import hadoop_fs


def record_stream(spark: SparkSession, source: str, schema: StructType,
                  files_per_batch: int = 64) -> DataFrame:
    """The record files under ``source`` as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source))


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
         timeout_s: float | None = None) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        if not query.awaitTermination(timeout_s) and timeout_s is not None:
            query.stop()
            raise TimeoutError(f"the stream was stopped after {timeout_s} s; a restart resumes it")
    else:
        query.processAllAvailable()
        query.stop()


def standardize_records_stream(spark: SparkSession, source: str, schema: StructType,
                               reference: Inputs, output: str, checkpoint: str,
                               options: Options = Options(), files_per_batch: int = 64,
                               timeout_s: float | None = None) -> DataFrame:
    """Standardize every arriving record and append it to ``output`` (one
    folder per batch id, overwritten on replay). Returns the table so far.

    ``reference`` supplies the catalogs and rules (its ``records`` are not used).
    """

    @released_after()
    def handle(batch: DataFrame, batch_id: int) -> None:
        inputs = Inputs(batch, reference.occupation_sheet, reference.gazetteer_sheet,
                        reference.vectors, reference.schooling_rules, reference.place_aliases)
        (standardize(inputs, options).write.mode("overwrite")
         .parquet(f"{output.rstrip('/')}/lote={batch_id}"))

    _run(record_stream(spark, source, schema, files_per_batch), handle, checkpoint, True, timeout_s)
    return spark.read.parquet(output).drop("lote")


def _versions(spark: SparkSession, folder: str) -> list[int]:
    fs, p, _ = hadoop_fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def education_summary_stream(spark: SparkSession, source: str, schema: StructType,
                             rules: DataFrame, output: str, checkpoint: str,
                             column: str = "nivel_escolaridad", files_per_batch: int = 64,
                             timeout_s: float | None = None) -> DataFrame:
    """Keep per-(level, method) education counts current as records arrive.

    Batch ``n`` writes summary version ``v=n`` = version before ``n`` plus the
    batch's counts; a replayed batch rewrites the same version. The summary
    holds one row per (level, method), so each update is small. Returns the
    newest version.
    """
    base = output.rstrip("/")

    @released_after()
    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = missing_tokens_to_null(batch.select(column))
        part = (standardize_education(recs, rules, column, fuzzy=False)
                .filter(F.col(LEVEL_COL).isNotNull())
                .groupBy(LEVEL_COL, METHOD_COL).agg(F.count(F.lit(1)).alias("registros")))
        earlier = [v for v in _versions(spark, base) if v < batch_id]
        if earlier:
            part = part.unionByName(spark.read.parquet(f"{base}/v={earlier[-1]}"))
        total = part.groupBy(LEVEL_COL, METHOD_COL).agg(F.sum("registros").cast("bigint").alias("registros"))
        total.coalesce(1).write.mode("overwrite").parquet(f"{base}/v={batch_id}")

    _run(record_stream(spark, source, schema, files_per_batch), handle, checkpoint, True, timeout_s)
    versions = _versions(spark, base)
    if not versions:
        return spark.createDataFrame([], f"{LEVEL_COL} string, {METHOD_COL} string, registros bigint")
    return (spark.read.parquet(f"{base}/v={versions[-1]}")
            .orderBy(F.col("registros").desc(), F.col(LEVEL_COL), F.col(METHOD_COL)))
