"""Streaming jobs must give the batch result however often they are stopped."""

import os

import pytest
from pyspark.sql import functions as F

from catalign import jobs
from catalign.operators.education import education_summary, standardize_education
from catalign.streaming import records as streams


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path)


def _arrive(recs, folder, months):
    for m in months:
        recs.filter(F.date_format("fecha_carga", "yyyy-MM") == m).coalesce(1) \
            .write.mode("append").parquet(folder)


def test_education_summary_stream_resumes(spark, sf0001, landing):
    recs = spark.read.parquet(os.path.join(sf0001, "seeker_records.parquet"))
    rules = spark.read.parquet(os.path.join(sf0001, "schooling_rules.parquet"))
    months = sorted(r[0] for r in recs.select(F.date_format("fecha_carga", "yyyy-MM")).distinct().collect())
    src, out, ckpt = f"{landing}/in", f"{landing}/out", f"{landing}/ckpt"
    _arrive(recs, src, months[: len(months) // 2])
    streams.education_summary_stream(spark, src, recs.schema, rules, out, ckpt, files_per_batch=3)
    _arrive(recs, src, months[len(months) // 2:])
    got = streams.education_summary_stream(spark, src, recs.schema, rules, out, ckpt, files_per_batch=3)
    want = education_summary(standardize_education(recs, rules, fuzzy=False))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_record_stream_equals_batch(spark, sf0001, landing):
    recs = spark.read.parquet(os.path.join(sf0001, "seeker_records.parquet"))
    months = sorted(r[0] for r in recs.select(F.date_format("fecha_carga", "yyyy-MM")).distinct().collect())
    src, out, ckpt = f"{landing}/in", f"{landing}/out", f"{landing}/ckpt"
    ref = jobs.inputs(spark, sf0001)
    _arrive(recs, src, months[:3])
    streams.standardize_records_stream(spark, src, recs.schema, ref, out, ckpt, jobs.Options(fuzzy=False))
    _arrive(recs, src, months[3:])
    got = streams.standardize_records_stream(spark, src, recs.schema, ref, out, ckpt,
                                             jobs.Options(fuzzy=False))
    cols = ["ID", "archivo", "fila", "cuoc_imputado", "divipola_codigo_municipio", "nivel_educativo_norm",
            "rango_edad"]
    want = jobs.standardized_table(spark, sf0001).select(*cols)
    assert got.count() == recs.count()
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)
