"""Locating and loading the deliverables of earlier standardization runs.

A dataset counts as finished only when Spark's commit marker ``_SUCCESS`` is
present, so a run that is still writing (or died while writing) is ignored.
Single snapshots are ordered by the ``YYYYmmdd_HHMMSS`` stamp in their folder name.
The deliverables of a whole run are one set, which the run's pointer names.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from catalign.sources.filesystem import current, hadoop_fs

_STAMP = re.compile(r"_(\d{8}_\d{6})$")


@dataclass(frozen=True)
class Snapshot:
    table: DataFrame
    table_path: str
    audit: DataFrame | None
    metrics: DataFrame | None


def finished(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = hadoop_fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def newest_finished(spark: SparkSession, base: str, name: str) -> str | None:
    """Path of the newest finished ``<base>/<name>_<stamp>`` dataset, if any."""
    fs, p, jvm = hadoop_fs(spark, base)
    if not fs.exists(p):
        return None
    best: tuple[str, str] | None = None
    for st in fs.listStatus(p):
        child = st.getPath().getName()
        if not st.isDirectory() or not child.startswith(name + "_"):
            continue
        m = _STAMP.search(child)
        if not m or child[: m.start()] != name:
            continue
        path = st.getPath().toString()
        if finished(spark, path) and (best is None or m.group(1) > best[0]):
            best = (m.group(1), path)
    return best[1] if best else None


def read_published(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The table that ``publish_current`` has last put in ``folder``."""
    path = current(spark, folder)
    if path is None:
        raise FileNotFoundError(f"nothing published in {folder}")
    return spark.read.format(fmt).load(path)


def read_latest(spark: SparkSession, base: str, published: str = "resultados_finales",
                analysis: str = "resultados_analisis", audit: str = "resultados_completos",
                metrics: str = "metricas_pipeline", fmt: str = "parquet") -> Snapshot:
    """The deliverables under ``base``: those of the last whole run, all from that run.

    Where no whole run has finished: the published analysis table, else the
    newest finished analysis snapshot, plus the newest audit snapshot and the run
    metrics when present. Fails when neither table exists.
    """
    run = current(spark, base)
    if run:
        table_path, audit_path = f"{run}/{analysis}", f"{run}/{audit}"
    else:
        table_path = current(spark, f"{base.rstrip('/')}/{published}") or newest_finished(spark, base, analysis)
        audit_path = newest_finished(spark, base, audit)
    if table_path is None:
        raise FileNotFoundError(f"no published table or finished analysis snapshot under {base}")
    met_path = f"{run or base.rstrip('/')}/{metrics}"
    return Snapshot(
        table=spark.read.format(fmt).load(table_path),
        table_path=table_path,
        audit=spark.read.format(fmt).load(audit_path) if audit_path else None,
        metrics=spark.read.json(met_path) if finished(spark, met_path) else None,
    )
