"""Inputs on which a wrong answer would go unnoticed; expected values are worked out by hand."""

import io
import os
import uuid
import zipfile

import numpy as np
import pytest

from catalign.operators import vectors
from catalign.operators.joins import attach_mapping, released_after
from catalign.operators.municipality import standardize_municipality
from catalign.plans.standardize import Inputs, Options, run_standardization
from catalign.sinks import writers
from catalign.sources.catalogs import build_municipality_catalog
from catalign.sources.delimited import read_csv_records
from catalign.sources.snapshots import read_latest
from catalign.sources.tables import read_table
from catalign.sources.workbooks import iter_sheet_rows


def test_vectors_of_another_width_fail(spark):
    catalog = spark.createDataFrame([(1, [1.0, 0.0])], "id long, v array<double>")
    queries = spark.createDataFrame([("a", [3.0, 0.0, 4.0])], "k string, q array<double>")
    with pytest.raises(Exception, match="3 components, the catalog's have 2"):
        vectors.cosine_top1(queries, "k", "q", catalog, "id", "v").collect()


@pytest.mark.parametrize("most_bytes", [10**9, 40])
def test_repeated_query_keys_keep_their_own_answers(spark, most_bytes):
    rng = np.random.default_rng(1)
    catalog = [(i, [float(x) for x in rng.normal(size=2)]) for i in range(12)]
    queries = [("same", [1.0, 0.0]), ("same", [0.0, 1.0]), ("same", [0.0, 1.0]), (None, [1.0, 1.0])]
    def best(q):
        return max(catalog, key=lambda c: np.dot(q, c[1]) / np.linalg.norm(c[1]))[0]
    spark.conf.set(vectors.MAX_CATALOG_BYTES_CONF, str(most_bytes))
    try:
        got = vectors.cosine_top1(spark.createDataFrame(queries, "k string, q array<double>"), "k", "q",
                                  spark.createDataFrame(catalog, "id long, v array<double>"), "id", "v").collect()
    finally:
        spark.conf.unset(vectors.MAX_CATALOG_BYTES_CONF)
    assert sorted((str(r.k), r.best_id) for r in got) == sorted((str(k), best(q)) for k, q in queries)


def test_sheet_rows_without_numbers_are_numbered():
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cell = '<c t="inlineStr"><is><t>{}</t></is></c>'
    rows = f"<row>{cell.format('ID')}</row><row>{cell.format('1')}</row><row r='7'>{cell.format('2')}</row><row>{cell.format('3')}</row>"
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="a" r:id="x"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="x" Target="s.xml"/></Relationships>')
        z.writestr("xl/s.xml", f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>')
    assert list(iter_sheet_rows(data.getvalue())) == [(1, {0: "ID"}), (2, {0: "1"}), (7, {0: "2"}), (8, {0: "3"})]


def test_files_keep_their_own_column_order(spark, tmp_path):
    for name, text in {"a": "ID,edad\n1,30\n", "b": "edad,ID\n40,2\n", "c": "edad;ID;extra\n50;3;x\n"}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    got = read_csv_records(spark, str(tmp_path)).collect()
    assert sorted((r.ID, r.edad, r.extra) for r in got) == [("1", "30", None), ("2", "40", None), ("3", "50", "x")]


@pytest.mark.parametrize("column", ["municipio", "nivel_escolaridad", "ocupacion", "renamed"])
def test_job_finishes_without_a_column(spark, sf0001, tmp_path, column):
    names = ("occupation_sheet", "gazetteer_sheet", "text_vectors", "schooling_rules", "place_aliases")
    records = read_table(spark, sf0001, "seeker_records").limit(60)
    records = records.withColumnRenamed("ocupacion", "cargo") if column == "renamed" else records.drop(column)
    options = Options(fuzzy=False, occupation_column="cargo" if column == "renamed" else "ocupacion")
    base = str(tmp_path / "out")
    table = run_standardization(spark, Inputs(records, *(read_table(spark, sf0001, n) for n in names)), base, options)
    assert table.count() == 60
    metrics = read_latest(spark, base).metrics.first().asDict()
    missing = {"municipio": "kpi3_n_validados", "nivel_escolaridad": "kpi4_n_normalizados", "ocupacion": "kpi1_n_homologados"}
    assert {k for k in missing.values() if metrics[k] is None} == ({missing[column]} if column in missing else set())


def test_readers_see_one_whole_published_table(spark):
    base = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    writers.publish_current(spark.createDataFrame([("1", "a")], "ID string, genero string"), base)
    before = read_latest(spark, base)
    written = writers.publish_current(spark.createDataFrame([("2", "b"), ("3", "c")], "ID string, genero string"), base).first()
    assert [r.ID for r in before.table.collect()] == ["1"]
    after = read_latest(spark, base)
    assert written.registros == 2 and os.path.basename(after.table_path) == os.path.basename(written.ruta)
    assert sorted(r.ID for r in after.table.collect()) == ["2", "3"]


def test_columns_named_like_the_matchers_own_pass_through(spark, sf0001):
    records = spark.createDataFrame([("CALI", "a", "b", "c", "d")], "municipio string, clave string, clave_final string, alias string, por_alias string")
    out = standardize_municipality(records, build_municipality_catalog(read_table(spark, sf0001, "gazetteer_sheet")),
                                   read_table(spark, sf0001, "place_aliases"))
    assert tuple(out.select(records.columns).first()) == ("CALI", "a", "b", "c", "d")


def test_finished_jobs_keep_nothing_in_memory(spark):
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with released_after():
        left = attach_mapping(spark.range(5), spark.range(3).selectExpr("id", "id * 2 as twice"), "id", ())
        assert left.where("twice = 4").count() == 1
        assert set(spark.sparkContext._jsc.getPersistentRDDs()) > before
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) == before
