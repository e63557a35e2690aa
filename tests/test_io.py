"""Round trips through the file sources and sinks, on rows built here."""

import os

import pytest

from catalign.operators.joins import measured
from catalign.sinks import writers
from catalign.sinks.workbooks import write_workbooks
from catalign.sources.delimited import read_csv_records, sniff_delimiter
from catalign.sources.snapshots import read_latest
from catalign.sources.workbooks import read_workbook_records

ROWS = [
    ("0000000000123", "Técnico en diseño; gráfico", "Bachiller", "BOGOTÁ", " 33 ", "F", 'dice "hola"\ny más'),
    ("0000000000456", None, "NA", "Medellín", "25d", None, None),
    ("0000000000456", None, "NA", "Medellín", "25d", None, None),
    ("0000000000789", "  ÑANDÚ  ", "", "pie de oro", "1e1", "M", "a,b|c\td"),
]
SCHEMA = ("ID string, ocupacion string, nivel_escolaridad string, municipio string, edad string, "
          "genero string, observaciones string")


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def test_sniff_delimiter():
    assert sniff_delimiter("a;b;c") == ";"
    assert sniff_delimiter('"a,b";c;d') == ";"
    assert sniff_delimiter("a\tb|c\td") == "\t"
    assert sniff_delimiter("abc") == ","


def test_csv_round_trip(spark, folder):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = writers.write_csv(df, folder, "registros", stamp="20250101_120000").first()
    assert out.ruta.endswith("registros_20250101_120000") and out.registros == 4
    with open([os.path.join(out.ruta, f) for f in os.listdir(out.ruta) if f.endswith(".csv")][0], "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = read_csv_records(spark, out.ruta)
    expected = sorted(tuple(None if v in ("", "NA") else v for v in r) for r in ROWS)
    assert sorted(tuple(r) for r in back.collect()) == expected
    assert back.columns == ["ID", "ocupacion", "nivel_escolaridad", "municipio", "edad", "genero",
                            "observaciones"]


def test_csv_rejects_other_extensions(spark, folder):
    with pytest.raises(ValueError):
        read_csv_records(spark, os.path.join(folder, "registros.txt"))
    os.makedirs(os.path.join(folder, "otros"))
    with open(os.path.join(folder, "otros", "a.json"), "w") as fh:
        fh.write("{}")
    with pytest.raises(ValueError):
        read_csv_records(spark, os.path.join(folder, "otros"))


def test_workbook_round_trip(spark, folder):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(2)
    written = write_workbooks(df, f"file://{folder}/libros", "datos_completos", max_rows=1)
    files = {f for f in os.listdir(os.path.join(folder, "libros")) if not f.startswith(".")}
    books = written.collect()
    assert {b.archivo for b in books} == files
    assert [b.registros for b in books] == [1] * 4
    back = read_workbook_records(spark, os.path.join(folder, "libros"), sheet="datos_completos")
    assert back.columns[:2] == ["archivo_origen", "fila_hoja"]
    got = sorted(tuple(r)[2:] for r in back.collect())
    expected = sorted(tuple(None if v in ("", "NA") else v for v in r) for r in ROWS)
    assert got == expected
    assert {r.fila_hoja for r in back.collect()} == {2}


def test_workbooks_on_an_unknown_file_system_fail(spark):
    with pytest.raises(Exception, match="nowhere"):
        write_workbooks(spark.createDataFrame(ROWS, SCHEMA), "nowhere://host/libros")


def test_measured_size_counts_vectors(spark):
    df = spark.createDataFrame([("ab", [1.0] * 384), ("c", None)], "texto string, vector array<float>")
    rows, size = measured(df, ("texto", "vector"))
    assert rows == 2 and 3 + 384 * 4 <= size <= 4096


def test_snapshots_pick_published_then_newest_finished(spark, folder):
    df = spark.createDataFrame([("1", "a"), ("2", "b")], "ID string, ocupacion string")
    with pytest.raises(FileNotFoundError):
        read_latest(spark, folder)
    writers.write_analysis_snapshot(df, folder, stamp="20250101_000000")
    writers.write_analysis_snapshot(df.limit(1), folder, stamp="20250102_000000")
    os.makedirs(os.path.join(folder, "resultados_analisis_20250103_000000"))
    snap = read_latest(spark, folder)
    assert snap.table_path.endswith("20250102_000000") and snap.table.count() == 1
    assert snap.metrics is None
    writers.publish_current(df, folder)
    writers.publish_current(df, folder)
    metrics = spark.createDataFrame([("20250102_000000", 2)], "fecha_ejecucion string, registros_entrada long")
    writers.write_run_metrics(metrics, folder)
    snap = read_latest(spark, folder)
    assert "/resultados_finales/" in snap.table_path and snap.table.count() == 2
    assert snap.metrics.first().registros_entrada == 2


def test_audit_snapshot_keeps_values(spark, folder):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = writers.write_audit_snapshot(df, folder, stamp="20250101_000000").first()
    back = spark.read.parquet(out.ruta)
    assert sorted(map(tuple, back.collect())) == sorted(ROWS)
