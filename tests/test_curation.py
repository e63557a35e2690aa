"""Worklist, catalog comparison and register, with expected rows worked out by hand."""

import itertools
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from catalign.plans.curation import catalog_update_impact, matching_worklist
from catalign.plans.register import latest_by_id, merge_upload
from catalign.plans.standardize import Inputs
from catalign.sources.catalogs import build_municipality_catalog
from catalign.sources.tables import read_table

RECORD = ("ID string, fecha_registro timestamp, fecha_carga timestamp, archivo string, fila long, ocupacion string, "
          "nivel_escolaridad string, municipio string, edad string, genero string")


def test_worklist_counts_values_without_an_exact_match(spark):
    rows = [("Peón ", False, "Bogota", "exacto", "BOGOTA", "x", "exacto", "Bachiller"),
            ("PEON", False, " Kali", "fuzzy", "CALI", "Bachi", "parcial", "Bachiller"),
            ("chef", True, "kali", "fuzzy", "CALI", None, "no_clasificado", None),
            (None, False, "zzz", "no_encontrado", None, "  ", "no_clasificado", None)]
    std = spark.createDataFrame(rows, "ocupacion_raw string, cuoc_imputado boolean, municipio string, divipola_metodo string, "
                                "divipola_nombre_municipio string, nivel_escolaridad_raw string, "
                                "nivel_educativo_metodo string, nivel_educativo_norm string")
    assert [tuple(r) for r in matching_worklist(std).collect()] == [
        ("municipio", "KALI", "fuzzy", "CALI", 2), ("ocupacion", "peon", None, None, 2),
        ("municipio", "ZZZ", "no_encontrado", None, 1), ("nivel_escolaridad", "bachi", "parcial", "Bachiller", 1)]


def test_catalog_editions_differ_only_where_a_place_is_missing(spark, sf0001):
    sheet, gazetteer, vectors, aliases = (
        read_table(spark, sf0001, n) for n in ("occupation_sheet", "gazetteer_sheet", "text_vectors", "place_aliases"))
    names = build_municipality_catalog(gazetteer).groupBy("nombre_municipio").agg(
        F.count("*").alias("n"), F.min("codigo_municipio").alias("code")).where("n = 1").orderBy("code").limit(2).collect()
    records = spark.createDataFrame([("a", names[0][0]), ("b", names[0][0]), ("c", names[1][0]), ("d", None)],
                                    "ocupacion string, municipio string")
    fewer = gazetteer.where(~F.trim("codigo_municipio").eqNullSafe(names[0].code))
    def impact(old, new):
        return [tuple(r) for r in catalog_update_impact(records, sheet, sheet, old, new, vectors, aliases).collect()]
    assert impact(gazetteer, gazetteer) == []
    assert impact(gazetteer, fewer) == [("municipio", names[0].code, None, 2)]
    assert impact(fewer, gazetteer) == [("municipio", None, names[0].code, 2)]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_register_keeps_the_latest_record_whatever_the_order(spark, sf0001, order):
    def day(n):
        return datetime(2024, 1, n)
    uploads = [[("1", day(5), day(6), "a", 1, "x", None, None, "30", "F"), ("2", day(1), day(6), "a", 2, "x", None, None, "20", "M")],
               [("1", day(2), day(9), "b", 1, "x", None, None, "29", "F"), ("2", day(3), day(9), "b", 2, "x", None, None, None, None)],
               [("2", day(3), day(9), "b", 2, None, None, None, "50", "M"), ("3", day(1), day(2), "c", 1, None, None, None, "70", None)]]
    tables = [read_table(spark, sf0001, n) for n in
              ("occupation_sheet", "gazetteer_sheet", "text_vectors", "schooling_rules", "place_aliases")]
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    for i in (*order, order[0]):
        register = merge_upload(spark, Inputs(spark.createDataFrame(uploads[i], RECORD), *tables), folder)
    assert sorted((r.ID, r.archivo, r.edad, r.genero) for r in register.collect()) == [
        ("1", "a", 30.0, "F"), ("2", "b", None, None), ("3", "c", 70.0, None)]


def test_finding_the_latest_rows_moves_and_sorts_them_once(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), ("b", None, "y")], "ID string, n int, t string")
    latest = latest_by_id(rows, "ID", F.struct("n"))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert sorted(map(tuple, latest.collect())) == [("a", 2, None), ("b", None, "y")]
