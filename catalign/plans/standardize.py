"""The standardization job: raw records in, standardized table and deliverables out.

``standardize`` chains the three matchers as ``DataFrame`` transforms over the
same record rows (the row count is kept, every input column passes through)
and then overwrites the typed occupation and education with their standard
values, turns age into a number and derives the age band. A stage is skipped
when its column is absent.

``run_standardization`` materializes that table once, as the audit snapshot,
and feeds every other sink from the written table, so no matcher runs twice. All
deliverables of a run are one set in a folder of its own; a pointer file is
switched to the set when it is complete, so readers never mix two runs.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalign.functions.values import age_band, coerce_numeric, missing_tokens_to_null
from catalign.operators.education import standardize_education
from catalign.operators.joins import released_after
from catalign.operators.municipality import standardize_municipality
from catalign.operators.occupation import DEFAULT_ENCODER, THRESHOLD, standardize_occupation
from catalign.plans import quality
from catalign.session import scratch_path
from catalign.sinks import writers
from catalign.sinks.workbooks import write_workbooks
from catalign.sources.catalogs import build_municipality_catalog, build_occupation_catalog
from catalign.sources.filesystem import next_version, point_to, remove_own
from catalign.sources.uploads import read_uploads

FORMATS = ("parquet", "csv", "xlsx")


@dataclass(frozen=True)
class Inputs:
    """Raw inputs of one run: the records and the four reference tables."""

    records: DataFrame
    occupation_sheet: DataFrame
    gazetteer_sheet: DataFrame
    vectors: DataFrame
    schooling_rules: DataFrame
    place_aliases: DataFrame


@dataclass(frozen=True)
class Options:
    occupation_column: str = "ocupacion"
    municipality_column: str = "municipio"
    education_column: str = "nivel_escolaridad"
    age_column: str = "edad"
    threshold: float = THRESHOLD
    encoder_id: str = DEFAULT_ENCODER
    fuzzy: bool = True
    municipality_threshold: float = 80.0
    education_threshold: float = 75.0
    keep_raw: bool = False


def apply_standard_values(df: DataFrame, options: Options = Options()) -> DataFrame:
    """Overwrite the typed occupation with the accepted catalog title and the
    typed education with its official level (NULL when unclassified); the
    municipality stays as typed. ``keep_raw`` keeps ``<column>_raw`` copies."""
    cols = {}
    occ, edu = options.occupation_column, options.education_column
    if options.keep_raw:
        if occ in df.columns:
            df = df.withColumn(f"{occ}_raw", F.col(occ))
        if edu in df.columns:
            df = df.withColumn(f"{edu}_raw", F.col(edu))
    if "cuoc_imputado" in df.columns:
        cols[occ] = F.when(F.col("cuoc_imputado"), F.col("cuoc_nombre_denominacion")).otherwise(F.col(occ))
    if "nivel_educativo_norm" in df.columns:
        cols[edu] = F.col("nivel_educativo_norm")
    return df.withColumns(cols) if cols else df


@contextmanager
def _timed(seconds: dict[str, float] | None, stage: str) -> Iterator[None]:
    started = time.monotonic()
    yield
    if seconds is not None:
        seconds[stage] = round(time.monotonic() - started, 2)


def standardize(inputs: Inputs, options: Options = Options(), seconds: dict[str, float] | None = None) -> DataFrame:
    """The standardized table: one row per input record.

    ``seconds`` gets the time that matching each column took. The distinct values
    are matched at once, to see whether the result is small enough to broadcast;
    joining it to the records is left for when the table is read.
    """
    recs = missing_tokens_to_null(inputs.records)
    cols = set(recs.columns)
    out = recs
    if options.occupation_column in cols:
        with _timed(seconds, "t_cuoc_seg"):
            out = standardize_occupation(out, build_occupation_catalog(inputs.occupation_sheet),
                                         inputs.vectors, options.occupation_column,
                                         options.encoder_id, options.threshold, key_source=recs)
    if options.municipality_column in cols:
        with _timed(seconds, "t_divipola_seg"):
            out = standardize_municipality(out, build_municipality_catalog(inputs.gazetteer_sheet),
                                           inputs.place_aliases, options.municipality_column,
                                           fuzzy=options.fuzzy, threshold=options.municipality_threshold,
                                           key_source=recs)
    if options.education_column in cols:
        with _timed(seconds, "t_educacion_seg"):
            out = standardize_education(out, inputs.schooling_rules, options.education_column,
                                        fuzzy=options.fuzzy, threshold=options.education_threshold,
                                        key_source=recs)
    out = apply_standard_values(out, options)
    if options.age_column in cols:
        out = out.withColumn(options.age_column, coerce_numeric(options.age_column))
        out = out.withColumn("rango_edad", age_band(options.age_column))
    return out


def run_metrics(raw_records: DataFrame, std: DataFrame, stamp: str, seconds: float,
                occupation_column: str = "ocupacion", stages: dict[str, float] | None = None) -> DataFrame:
    """One row of run metrics: stamp, row counts, distinct occupations before
    and after, the four KPIs, the wall time and, where given, that of each stage."""
    kpis = quality.quality_kpis(missing_tokens_to_null(raw_records), std, raw_col=occupation_column)
    return kpis.select(
        F.lit(stamp).alias("fecha_ejecucion"), "registros_entrada", "registros_salida",
        "ocupaciones_unicas_antes", "ocupaciones_unicas_despues",
        "kpi1_n_homologados", "kpi1_pct_cuoc_homologado", "kpi2_pct_reduccion_categorias",
        "kpi3_n_validados", "kpi3_pct_municipios_validados",
        "kpi4_n_normalizados", "kpi4_pct_educacion_normalizada",
        F.lit(float(seconds)).alias("t_total_seg"),
        *(F.lit(float(t)).alias(stage) for stage, t in (stages or {}).items()))


@released_after()
def run_standardization(spark: SparkSession, inputs: Inputs, out_base: str,
                        options: Options = Options(), stamp: str | None = None,
                        fmt: str = "parquet", name: str = "resultados_completos",
                        extract_seconds: float = 0.0) -> DataFrame:
    """Run the whole job and replace the deliverables of the last run under ``out_base``.

    Writes the audit snapshot (all columns), the analysis snapshot, the quality
    report and the run metrics as one set and switches readers to it
    (``catalign.sources.snapshots.read_latest``), then publishes the analysis
    table in its fixed folder. The full result also goes to ``name`` in the set as
    ``csv`` or ``xlsx`` where ``fmt`` asks for it; as ``parquet`` it is the audit
    snapshot itself. The set of the run before stays for readers that still
    have it open, until the next run. Returns the standardized table.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format {fmt!r} is none of {', '.join(FORMATS)}")
    started = time.monotonic() - extract_seconds
    stamp, stages = stamp or writers.run_stamp(), {"t_extract_seg": round(extract_seconds, 2)}
    version = next_version(spark, out_base)
    folder = f"{out_base.rstrip('/')}/{version}"
    about = spark.createDataFrame([(stamp, name, fmt)], "fecha_ejecucion string, resultado string, formato string")
    about.coalesce(1).write.mode("overwrite").json(folder)  # replaces the whole set of the run before last
    std = standardize(inputs, options, stages)
    stages["t_transform_seg"] = round(sum(stages.values()) - stages["t_extract_seg"], 2)
    with _timed(stages, "t_load_seg"):
        audit = writers.write_audit_snapshot(std, folder).first()["ruta"]
        table = spark.read.parquet(audit)
        if fmt == "csv":
            writers.write_csv(table, folder, name)
        elif fmt == "xlsx":
            write_workbooks(table, f"{folder}/{name}")
        elif name != "resultados_completos":
            writers.write_parquet(table, folder, name)
        analysis = writers.write_analysis_snapshot(table, folder).first()["ruta"]
        writers.write_quality_report(table, folder)
    metrics = run_metrics(inputs.records, table, stamp, time.monotonic() - started,
                          options.occupation_column, stages)
    writers.write_run_metrics(metrics, folder)
    point_to(spark, out_base, version)
    writers.publish_current(spark.read.parquet(analysis), out_base)
    return table


def standardize_files(spark: SparkSession, path: str, reference: Inputs, out_base: str,
                      options: Options = Options(), name: str = "resultados_completos",
                      fmt: str = "parquet") -> DataFrame:
    """Run the whole job on an uploaded file or a folder of them (``read_uploads``).

    ``reference`` gives the catalogs and rules; its records are ignored. The
    files are parsed once, into a scratch table that goes when the run ends. A file
    type or format that isn't supported fails before anything is written.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format {fmt!r} is none of {', '.join(FORMATS)}")
    started = time.monotonic()
    uploads = read_uploads(spark, path)
    parsed = scratch_path(spark, "uploads")
    uploads.write.parquet(parsed)
    try:
        return run_standardization(spark, replace(reference, records=spark.read.schema(uploads.schema).parquet(parsed)),
                                   out_base, options, fmt=fmt, name=name, extract_seconds=time.monotonic() - started)
    finally:
        remove_own(spark, parsed)
