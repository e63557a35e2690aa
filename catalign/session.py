"""Session helpers: a configured SparkSession and the shared working folders."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "catalign.output.dir"


def build_session(master: str = "local[*]", app_name: str = "catalign",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and Arrow enabled.

    On a cluster the master and sizes come from ``spark-submit``; this helper is
    for local runs and tests.
    """
    pkg_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.executorEnv.PYTHONPATH", pkg_root)
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Where none is set, a single-machine session gets a new temporary folder and
    a cluster session an error: on a cluster, lineage is cut only in shared
    storage.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        spark.sparkContext.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='catalign-')}")
        d = spark.sparkContext.getCheckpointDir()
    return d


def output_root(spark: SparkSession) -> str:
    """Folder for deliverables: ``catalign.output.dir`` when set, else a
    ``catalign`` folder in the shared checkpoint folder, else in the session's
    warehouse folder."""
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    if d:
        return d.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/catalign"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/catalign"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str) -> str:
    """``<output root>/<job>``: where a job keeps its deliverables."""
    return f"{output_root(spark)}/{job}"
