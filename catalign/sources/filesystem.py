"""Listing and probing files through Hadoop's FileSystem, so local paths,
HDFS and object stores are handled alike. Only metadata and header lines are
read on the driver; data is always read by Spark tasks."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """(FileSystem, Path, JVM view) for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


POINTER = "_current"
VERSIONS = ("version_a", "version_b")


def point_to(spark: SparkSession, folder: str, version: str) -> None:
    """Make ``version`` the current sub-folder of ``folder``, in one rename."""
    fs, p, jvm = hadoop_fs(spark, folder)
    draft = jvm.org.apache.hadoop.fs.Path(p, f"{POINTER}_{version}")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(version.encode()))
    finally:
        out.close()
    options = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(options, 1)
    how[0] = options.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(draft), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(p, POINTER)), how)


def current(spark: SparkSession, folder: str) -> str | None:
    """The current sub-folder of ``folder``, or None where nothing was published."""
    fs, p, jvm = hadoop_fs(spark, folder)
    pointer = jvm.org.apache.hadoop.fs.Path(p, POINTER)
    if not fs.exists(pointer):
        return None
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(pointer), "UTF-8"))
    try:
        return f"{folder.rstrip('/')}/{reader.readLine()}"
    finally:
        reader.close()


def next_version(spark: SparkSession, folder: str) -> str:
    """The name of the sub-folder that the next version of ``folder`` is written to.

    Two take turns: the current one stays as it is, and the one before it is
    overwritten. Only one writer at a time may use a folder.
    """
    return VERSIONS[(current(spark, folder) or "").endswith(VERSIONS[0])]


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the caller has made in this run."""
    fs, p, _ = hadoop_fs(spark, path)
    fs.delete(p, True)
