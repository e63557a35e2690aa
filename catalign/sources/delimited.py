"""Reading delimited text files of records as all-text columns.

The delimiter of each file is detected from its header line (comma, semicolon,
tab or pipe: the one occurring most often outside quotes, earlier candidates
winning ties). Only header lines are read on the driver; files with the same
header line are one distributed ``spark.read.csv`` with every column as text, so
files may order their columns differently. Fields equal to a missing-value token become NULL.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalign.functions.values import MISSING_TOKENS, missing_tokens_to_null
from catalign.sources.filesystem import hadoop_fs

DELIMITERS = (",", ";", "\t", "|")
BOM = "﻿"


def sniff_delimiter(header: str, candidates: tuple[str, ...] = DELIMITERS) -> str:
    """The candidate occurring most often outside double quotes in ``header``."""
    counts = dict.fromkeys(candidates, 0)
    quoted = False
    for ch in header:
        if ch == '"':
            quoted = not quoted
        elif not quoted and ch in counts:
            counts[ch] += 1
    best = max(candidates, key=lambda c: (counts[c], -candidates.index(c)))
    return best


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path`` (a file or a folder), hidden files skipped."""
    fs, p, _ = hadoop_fs(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(path)
    if fs.getFileStatus(p).isFile():
        return [p.toString()]
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return sorted(out)


def header_line(spark: SparkSession, file_path: str) -> str:
    """The first line of a file, read through the Hadoop file system."""
    fs, p, jvm = hadoop_fs(spark, file_path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return (line or "").rstrip("\r")


def read_csv_records(spark: SparkSession, path: str, tokens: tuple[str, ...] = MISSING_TOKENS,
                     multi_line: bool = True) -> DataFrame:
    """Read delimited text records under ``path`` as text columns.

    ``path`` is a ``.csv`` file or a folder of them (the extension compares
    in any case; any other file type fails the job). ``multi_line`` allows quoted line
    breaks inside fields (each file is then read by one task).
    """
    files = list_files(spark, path) if not path.lower().endswith((".txt", ".xls")) else [path]
    wrong = [f for f in files if not f.lower().endswith(".csv")]
    if wrong or not files:
        raise ValueError(f"unsupported file type (expected .csv): {wrong[0] if wrong else path}")
    return read_csv_files(spark, files, tokens, multi_line)


def read_csv_files(spark: SparkSession, files: list[str], tokens: tuple[str, ...] = MISSING_TOKENS,
                   multi_line: bool = True) -> DataFrame:
    """Read the given delimited files, each by its own header, as one table of text columns."""
    groups: dict[str, list[str]] = defaultdict(list)
    for f in files:
        groups[header_line(spark, f)].append(f)
    frames = []
    for header, files in groups.items():
        sep = sniff_delimiter(header)
        df = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
              .option("escape", '"').option("multiLine", multi_line).option("encoding", "UTF-8")
              .option("inferSchema", False).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(files))
        first = df.columns[0]
        if first.startswith(BOM):
            df = df.withColumnRenamed(first, first[len(BOM):])
        frames.append(df)
    if not frames:
        raise ValueError("no files to read")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    out = out.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in out.columns])
    return missing_tokens_to_null(out, tokens)
