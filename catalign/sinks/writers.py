"""Deliverable writers: stamped snapshots, the published table, CSV, Parquet,
the quality report and run metrics.

Every writer is a distributed ``DataFrame.write``; each task writes its own
files and Spark's commit protocol marks a finished dataset with ``_SUCCESS``.
One run stamp (``YYYYmmdd_HHMMSS``) is injected and shared by all sinks of a
run. Each writer returns a small DataFrame describing what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from catalign.plans import quality
from catalign.sources.filesystem import next_version, point_to

STAMP_FORMAT = "%Y%m%d_%H%M%S"
BOM = "﻿"

# The analysis projection: these columns, in this order, when present.
ANALYSIS_COLUMNS: tuple[str, ...] = (
    "ID", "ocupacion", "cuoc_codigo_ocupacion", "cuoc_nombre_ocupacion",
    "cuoc_area_cualificacion", "cuoc_similitud", "nivel_escolaridad", "edad", "rango_edad",
    "genero", "municipio", "divipola_nombre_municipio", "divipola_nombre_departamento",
    "divipola_codigo_municipio", "longitud", "latitud",
)


def run_stamp(now: datetime | None = None) -> str:
    return (now or datetime.now(timezone.utc)).strftime(STAMP_FORMAT)


def target_path(base: str, name: str, stamp: str | None) -> str:
    """``<base>/<name>_<stamp>``, or ``<base>/<name>`` when ``stamp`` is None."""
    return f"{base.rstrip('/')}/{name}_{stamp}" if stamp else f"{base.rstrip('/')}/{name}"


def analysis_projection(df: DataFrame, columns: Sequence[str] = ANALYSIS_COLUMNS) -> DataFrame:
    """The analysis columns that exist in ``df``, in their fixed order."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in columns if c in present])


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return ``ruta, registros``."""
    return _counted(df, path, lambda counted: counted.write.mode("overwrite").format(fmt).save(path))


def _counted(df: DataFrame, path: str, write: Callable[[DataFrame], None]) -> DataFrame:
    """Write ``df`` and return ``ruta, registros``, with the rows counted as they are written."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("n")))
    return df.sparkSession.createDataFrame([(path, int(seen.get["n"]))], "ruta string, registros bigint")


def write_audit_snapshot(df: DataFrame, base: str, name: str = "resultados_completos",
                         stamp: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Every column of the standardized table as a run-stamped dataset."""
    return write_dataset(df, target_path(base, name, stamp), fmt)


def write_analysis_snapshot(df: DataFrame, base: str, name: str = "resultados_analisis",
                            stamp: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The analysis projection as a run-stamped dataset."""
    return write_dataset(analysis_projection(df), target_path(base, name, stamp), fmt)


def publish_current(df: DataFrame, base: str, name: str = "resultados_finales",
                    fmt: str = "parquet") -> DataFrame:
    """Replace the published analysis table in the fixed folder ``<base>/<name>``.

    The new table is written beside the current one, and a small pointer file is
    switched to it in one step. Readers that follow the pointer, as
    ``read_published`` and ``read_latest`` do, see either the old or the new
    table; one that is still reading the old table can finish, as it is only
    overwritten by the publication after this one. Returns the table's path.
    """
    folder = target_path(base, name, None)
    version = next_version(df.sparkSession, folder)
    written = write_dataset(analysis_projection(df), f"{folder}/{version}", fmt)
    point_to(df.sparkSession, folder, version)
    return written


def write_csv(df: DataFrame, base: str, name: str, stamp: str | None = None) -> DataFrame:
    """Semicolon-separated UTF-8 text with a header and a byte-order mark.

    Fields holding ``;``, quotes or line breaks are double-quoted with quotes
    doubled; NULL is an empty field. The byte-order mark is written as the first
    character of the header line of every part file.
    """
    path = target_path(base, name, stamp)
    cols = df.columns
    out = df.select(*[F.col(f"`{c}`").cast("string").alias(BOM + c if i == 0 else c)
                      for i, c in enumerate(cols)])
    return _counted(out, path, lambda counted: (
        counted.write.mode("overwrite").option("header", True).option("sep", ";")
        .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
        .option("nullValue", "").option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)))


def write_parquet(df: DataFrame, base: str, name: str, stamp: str | None = None) -> DataFrame:
    """All columns as Parquet, optionally run-stamped."""
    return write_dataset(df, target_path(base, name, stamp), "parquet")


def write_quality_report(std: DataFrame, base: str, stamp: str | None = None,
                         name: str = "reporte_calidad") -> DataFrame:
    """One dataset per report sheet under one run-stamped folder: occupation
    summary, the review queue when it has rows, and the municipality and
    education summaries when their stage ran. Returns ``hoja, registros``."""
    from catalign.operators.education import education_summary
    folder = target_path(base, name, stamp)
    cols = set(std.columns)
    sheets: list[tuple[str, DataFrame]] = []
    if "cuoc_imputado" in cols:
        sheets.append(("resumen_ocupacion", quality.occupation_summary(std)))
        sheets.append(("no_imputados_ocupacion", quality.unmatched_review_queue(std)))
    if "divipola_metodo" in cols:
        sheets.append(("resumen_municipio", quality.municipality_summary(std)))
    if "nivel_educativo_metodo" in cols:
        sheets.append(("resumen_educacion", education_summary(std)))
    written = []
    for sheet, frame in sheets:
        if sheet == "no_imputados_ocupacion" and frame.isEmpty():
            continue
        frame.write.mode("overwrite").parquet(f"{folder}/{sheet}")
        n = std.sparkSession.read.parquet(f"{folder}/{sheet}").count()
        written.append((sheet, int(n)))
    return std.sparkSession.createDataFrame(written, "hoja string, registros bigint")


def write_run_metrics(metrics: DataFrame, base: str, name: str = "metricas_pipeline") -> DataFrame:
    """Save the one-row run metrics as JSON at ``<base>/<name>``, replacing the
    previous run's file."""
    path = target_path(base, name, None)
    metrics.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return metrics.sparkSession.read.schema(metrics.schema).json(path)
