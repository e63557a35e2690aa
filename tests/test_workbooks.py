"""Workbooks: exact text, empty tables, and jobs that fail or run twice."""

import os
import tracemalloc

import pytest
from pyspark.sql import functions as F

from catalign.sinks.workbooks import register_workbooks, write_workbooks
from catalign.sources.workbooks import iter_sheet_rows, read_workbook_records

TEXTS = ["a\r\nb", "a\nb", "\r", "bell\x07", "\x01", "_x000D_", "_x005F_x000D_", "_xZZZZ_", "__x0041__", " a ", "\t", "<&>\"'", "ñ😀", "￿",
         "\x0b\x0c", "0042", "1e5", "=1+1"]


def test_all_text_comes_back_exactly(spark, tmp_path):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(TEXTS)], "ID string, `  te\rxto_x0041_` string").repartition(3)
    write_workbooks(df, str(tmp_path / "b"))
    back = read_workbook_records(spark, str(tmp_path / "b"))
    assert back.columns[2:] == df.columns
    assert {int(r[2]): r[3] for r in back.collect()} == dict(enumerate(TEXTS))


def test_an_empty_table_gives_a_header(spark, tmp_path):
    df = spark.createDataFrame([], "ID string, edad string")
    assert [tuple(r) for r in write_workbooks(df, str(tmp_path / "b")).collect()] == [("parte-00000-000.xlsx", 0)]
    back = read_workbook_records(spark, str(tmp_path / "b"))
    assert back.columns == ["archivo_origen", "fila_hoja", "ID", "edad"] and back.count() == 0


def test_a_failed_job_leaves_nothing(spark, tmp_path):
    register_workbooks(spark)
    df = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken row"):
        df.write.format("xlsx").mode("append").save(f"file://{tmp_path}")
    assert os.listdir(tmp_path) == []


def test_workbooks_are_never_overwritten(spark, tmp_path):
    df = spark.range(3).coalesce(1)
    write_workbooks(df, str(tmp_path))
    with pytest.raises(Exception, match="parte-00000-000.xlsx"):
        write_workbooks(df, str(tmp_path))
    write_workbooks(df, str(tmp_path), prefix="mas")
    assert sorted(os.listdir(tmp_path)) == ["mas-00000-000.xlsx", "parte-00000-000.xlsx"]
    assert read_workbook_records(spark, str(tmp_path)).count() == 6


def test_columns_of_several_workbooks_in_first_seen_order(spark, tmp_path):
    for prefix, columns in {"a": "b string, c string", "b": "d string, b string, a string"}.items():
        n = columns.count(",") + 1
        write_workbooks(spark.createDataFrame([tuple(f"{prefix}{i}" for i in range(n)), (None,) * n], columns).coalesce(1),
                        str(tmp_path), prefix=prefix)
    back = read_workbook_records(spark, str(tmp_path))
    assert back.columns[2:] == ["b", "c", "d", "a"]
    assert sorted(tuple(r)[1:] for r in back.collect()) == [(2, "a0", "a1", None, None), (2, "b1", None, "b0", "b2")]


def test_long_sheets_take_no_more_memory(spark, tmp_path):
    def peak(rows: int) -> int:
        write_workbooks(spark.range(rows).coalesce(1), str(tmp_path / str(rows)))
        data = (tmp_path / str(rows) / "parte-00000-000.xlsx").read_bytes()
        tracemalloc.start()
        try:
            assert sum(1 for _ in iter_sheet_rows(data)) == rows + 1
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(40_000) < 1.5 * peak(10_000)
