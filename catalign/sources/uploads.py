"""Uploaded record files of several types in one folder, read as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalign.sources.delimited import list_files, read_csv_files
from catalign.sources.workbooks import read_workbook_records

DELIMITED = (".csv",)
WORKBOOKS = (".xlsx", ".xlsm")


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """The records of a file or of all files in a folder, as text columns.

    The extension, in any case, picks the reader; workbooks are read from their
    first sheet, with the header in row 1. Columns are matched by name and NULL where
    a file lacks them. An unsupported extension fails before anything is read.
    """
    files = list_files(spark, path)
    wrong = [f for f in files if not f.lower().endswith(DELIMITED + WORKBOOKS)]
    if wrong:
        raise ValueError(f"unsupported file type: {wrong[0]}")
    if not files:
        raise FileNotFoundError(f"no data files under {path}")
    delimited = [f for f in files if f.lower().endswith(DELIMITED)]
    workbooks = [f for f in files if f.lower().endswith(WORKBOOKS)]
    tables = []
    if delimited:
        tables.append(read_csv_files(spark, delimited))
    if workbooks:
        tables.append(read_workbook_records(spark, workbooks).drop("archivo_origen", "fila_hoja"))
    return tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1], allowMissingColumns=True)
