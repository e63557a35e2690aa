"""Reading a folder of uploaded files of several types."""
import shutil

import pytest

from catalign.sinks.workbooks import write_workbooks
from catalign.sources.uploads import read_uploads


def test_extension_picks_the_reader(spark, tmp_path):
    uploads, books = tmp_path / "uploads", tmp_path / "books"
    uploads.mkdir()
    (uploads / "a.CSV").write_text("edad;ID\n40;002\nNA;003\n", encoding="utf-8")
    rows = spark.createDataFrame([("001", "Cali"), ("001", "Cali")], "ID string, municipio string").coalesce(1)
    name = write_workbooks(rows, str(books)).first()["archivo"]
    shutil.copy(books / name, uploads / "b.XLSM")
    got = read_uploads(spark, str(uploads)).select("ID", "edad", "municipio").collect()
    assert sorted(map(tuple, got), key=str) == [
        ("001", None, "Cali"), ("001", None, "Cali"), ("002", "40", None), ("003", None, None)]


def test_unsupported_extension_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ID\n1\n", encoding="utf-8")
    (tmp_path / "b.pdf").write_text("x", encoding="utf-8")
    with pytest.raises(ValueError, match="b.pdf"):
        read_uploads(spark, str(tmp_path))
