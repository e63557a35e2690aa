"""Every report and analysis on eight invented records, with results worked out by hand."""

import hashlib
import os

import pytest

from catalign.operators.embedding import catalog_embedding_table, embed_text_column
from catalign.plans import profiling, quality
from catalign.plans.standardize import Options, apply_standard_values, run_metrics
from catalign.sinks import writers
from catalign.sources.catalogs import map_headers

SCHEMA = ("ID string, ocupacion string, cuoc_similitud double, cuoc_imputado boolean, cuoc_nombre_ocupacion string, "
          "cuoc_area_cualificacion string, divipola_metodo string, divipola_nombre_municipio string, "
          "divipola_nombre_departamento string, nivel_escolaridad string, nivel_educativo_metodo string, rango_edad string")
YOUNG, MIDDLE, OLDER, OLD = "18 a 28 años", "29 a 40 años", "41 a 50 años", "51 en adelante"
ROWS = [
    ("1", "chef", 0.95, True, "Cocineros", "Gastronomía", "exacto", "CALI", "VALLE", "Bachiller", "exacto", YOUNG),
    ("2", "Chef", 0.85, True, "Cocineros", "Gastronomía", "alias", "CALI", "VALLE", "Doctorado", "parcial", MIDDLE),
    ("3", "CHEF", 0.75, True, "Cocineros", "Gastronomía", "exacto", "CALI", "VALLE", "Bachiller", "exacto", YOUNG),
    ("4", "sastre", 0.9, True, "Sastres", "Confección", "exacto", "BUGA", "VALLE", None, "no_clasificado", YOUNG),
    ("5", "sastre", 0.9, True, "Sastres", "Confección", "no_encontrado", None, None, "Bachiller", "exacto", None),
    ("6", "xx", 0.15, False, None, None, "exacto", "BUGA", "VALLE", "Bachiller", "exacto", OLDER),
    ("7", None, 0.0, False, None, None, "exacto", "PASTO", "NARIÑO", None, "no_clasificado", YOUNG),
    ("8", "abogada", 1.0, True, "Abogados", "Derecho", "fuzzy", "PASTO", "NARIÑO", "Universitario", "exacto", MIDDLE),
]
LEVELS = ["Bachiller", "Universitario", "Doctorado"]


@pytest.fixture(scope="module")
def table(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.withColumn("nivel_educativo_norm", df.nivel_escolaridad).repartition(3)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rankings(table):
    assert rows(profiling.occupation_frequencies(table)) == [("Cocineros", 3), ("Sastres", 2), ("Abogados", 1)]
    assert rows(profiling.top_occupations(table, k=2)) == [("Sastres", 2), ("Cocineros", 3)]
    assert rows(profiling.top_occupations_share(table)) == [
        (1, "Cocineros", 3, "37.5%"), (2, "Sastres", 2, "25.0%"), (3, "Abogados", 1, "12.5%")]
    assert rows(profiling.top_occupations_share(table, k=1)) == [(1, "Cocineros", 3, "37.5%")]
    assert [r[:3] for r in rows(profiling.top_municipality_occupation(table))] == [
        ("CALI", "Cocineros", 3), ("BUGA", "Sastres", 1), ("PASTO", "Abogados", 1)]
    assert sorted(r.ID for r in profiling.top_n_semi_join(table, k=2).collect()) == ["1", "2", "3", "4", "6"]


def test_cross_tables(table):
    assert rows(profiling.education_by_age(table, LEVELS)) == [
        ("Bachiller", 2, 0, 1, 0), ("Universitario", 0, 1, 0, 0), ("Doctorado", 0, 1, 0, 0)]
    assert rows(profiling.education_by_top(table, profiling.MUN, LEVELS, k=2)) == [("CALI", 2, 0, 1, 3), ("BUGA", 1, 0, 0, 1)]
    assert rows(profiling.education_by_top(table, profiling.OCC, LEVELS, k=2)) == [("Cocineros", 2, 0, 1, 3), ("Sastres", 1, 0, 0, 1)]
    assert rows(profiling.education_heterogeneity(table, min_rows=2)) == [("Cocineros", 2, 3), ("Sastres", 1, 2)]
    assert rows(profiling.area_distribution(table)) == [("Derecho", 1), ("Confección", 2), ("Gastronomía", 3)]


def test_overview(table):
    assert rows(profiling.dataset_overview(table)) == [(8, 3, 3, "Cocineros", "CALI", "Bachiller", "Gastronomía")]


def test_all_analyses_come_from_one_narrow_scan(spark, table, tmp_path):
    table.write.parquet(str(tmp_path / "t"))
    grouped = profiling.grouped_counts(spark.read.parquet(str(tmp_path / "t")))
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "ID" not in plan and "cuoc_similitud" not in plan
    made = {name: rows(df) for name, df in profiling.all_analyses(grouped, LEVELS).items()}
    assert made == {name: rows(df) for name, df in {
        "frecuencia_ocupaciones": profiling.occupation_frequencies(table),
        "top_ocupaciones": profiling.top_occupations(table),
        "tabla_ocupaciones": profiling.top_occupations_share(table),
        "concentracion": profiling.top_municipality_occupation(table),
        "heterogeneidad": profiling.education_heterogeneity(table),
        "areas": profiling.area_distribution(table),
        "educacion_edad": profiling.education_by_age(table, LEVELS),
        "educacion_municipio": profiling.education_by_top(table, profiling.MUN, LEVELS),
        "educacion_ocupacion": profiling.education_by_top(table, profiling.OCC, LEVELS),
        "resumen": profiling.dataset_overview(table)}.items()}
    without = profiling.all_analyses(profiling.grouped_counts(table.drop(profiling.AREA)), LEVELS)
    assert rows(without["areas"]) == [] and rows(without["resumen"])[0][-2:] == ("Bachiller", None)


def test_kpis_and_summaries(spark, table):
    assert rows(quality.kpi_occupation_match_rate(table)) == [(5, 62.5)]
    assert rows(quality.kpi_category_reduction(table, table)) == [(6, 3, 50.0)]
    assert rows(quality.similarity_summary(table)) == [(8, 6, 2, 0.6875, 0.875, 0.0, 1.0)]
    assert rows(quality.method_distribution(table)) == [
        ("exacto", 5, 62.5), ("alias", 1, 12.5), ("fuzzy", 1, 12.5), ("no_encontrado", 1, 12.5)]
    assert rows(quality.occupation_summary(table)) == [(True, "Cocineros", 3), (True, "Sastres", 2), (True, "Abogados", 1)]
    assert rows(quality.municipality_summary(table)) == [
        ("exacto", "VALLE", 4), ("alias", "VALLE", 1), ("exacto", "NARIÑO", 1), ("fuzzy", "NARIÑO", 1)]
    assert sorted(r.ID for r in quality.unmatched_review_queue(table).collect()) == ["6", "7"]
    metrics = run_metrics(table, table, "20250101_000000", 1.5, stages={"t_load_seg": 0.5}).first().asDict()
    assert metrics == {"fecha_ejecucion": "20250101_000000", "registros_entrada": 8, "registros_salida": 8,
                       "ocupaciones_unicas_antes": 6, "ocupaciones_unicas_despues": 3, "kpi1_n_homologados": 5,
                       "kpi1_pct_cuoc_homologado": 62.5, "kpi2_pct_reduccion_categorias": 50.0, "kpi3_n_validados": 7,
                       "kpi3_pct_municipios_validados": 87.5, "kpi4_n_normalizados": 6,
                       "kpi4_pct_educacion_normalizada": 75.0, "t_total_seg": 1.5, "t_load_seg": 0.5}


def test_quality_report(spark, table, tmp_path):
    sheets = {"resumen_ocupacion": 3, "no_imputados_ocupacion": 2, "resumen_municipio": 4, "resumen_educacion": 3}
    assert dict(rows(writers.write_quality_report(table, str(tmp_path), "s"))) == sheets
    assert {s: spark.read.parquet(f"{tmp_path}/reporte_calidad_s/{s}").count() for s in sheets} == sheets
    matched = table.where("cuoc_imputado").drop("divipola_metodo")
    assert dict(rows(writers.write_quality_report(matched, str(tmp_path), "t"))) == {"resumen_ocupacion": 3, "resumen_educacion": 3}


def test_projection_and_standard_values(spark, table):
    assert writers.analysis_projection(table.select(*reversed(table.columns))).columns == [
        "ID", "ocupacion", "cuoc_nombre_ocupacion", "cuoc_area_cualificacion", "cuoc_similitud", "nivel_escolaridad",
        "rango_edad", "divipola_nombre_municipio", "divipola_nombre_departamento"]
    matched = spark.createDataFrame(
        [("chef", "Chef de cocina", True, "bachiler", "Bachiller"), ("xx", "Sastre", False, "nada", None)],
        "ocupacion string, cuoc_nombre_denominacion string, cuoc_imputado boolean, nivel_escolaridad string, nivel_educativo_norm string")
    out = apply_standard_values(matched, Options(keep_raw=True)).select(
        "ocupacion_raw", "ocupacion", "nivel_escolaridad_raw", "nivel_escolaridad")
    assert sorted(rows(out)) == [("chef", "Chef de cocina", "bachiler", "Bachiller"), ("xx", "xx", "nada", None)]


def test_headers_are_told_apart_by_their_padding(spark):
    sheet = spark.createDataFrame([(1, "05", "ANTIOQUIA", "05001", "MEDELLÍN", "05001000", "CM", "-75,5", "x")],
                                  ["fila", "Código", "Nombre", " Código ", " Nombre ", "  Código  ", "Tipo\n(CM)", "Longitud", "Otro"])
    got = map_headers(sheet)
    assert got.columns == ["fila", "codigo_departamento", "nombre_departamento", "codigo_municipio", "nombre_municipio", "tipo", "longitud"]
    assert rows(got) == [(1, "05", "ANTIOQUIA", "05001", "MEDELLÍN", "CM", "-75,5")]


@pytest.fixture(scope="module")
def length_encoder():
    return lambda: lambda texts: [[float(len(t)), 1.0] for t in texts]


def test_each_cleaned_text_is_encoded_once(spark, length_encoder):
    titles = spark.createDataFrame([("Chef",), (" CHEF",), ("chéf ",), (None,), ("",), ("sastre",)], "ocupacion string")
    got = sorted(rows(embed_text_column(titles, "ocupacion", "largo", length_encoder)))
    assert got == [("largo", "", [0.0, 1.0]), ("largo", "chef", [4.0, 1.0]), ("largo", "sastre", [6.0, 1.0])]


def files_in(folder):
    return {os.path.join(d, f): hashlib.md5(open(os.path.join(d, f), "rb").read()).hexdigest()
            for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_vector_table_is_only_appended_to(spark, tmp_path, length_encoder):
    def fails():
        raise AssertionError("nothing is left to encode")

    stored = spark.createDataFrame([("largo", "chef", [0.5, 0.5]), ("001", "sastre", [9.0, 9.0])],
                                   "encoder_id string, texto string, vector array<float>")
    catalog = spark.createDataFrame([("Chef",), ("Sastre",), ("SASTRE",)], "nombre_denominacion string")
    path = str(tmp_path / "v")
    want = [("001", "sastre", [9.0, 9.0]), ("largo", "chef", [0.5, 0.5]), ("largo", "sastre", [6.0, 1.0])]
    assert sorted(rows(catalog_embedding_table(stored, catalog, "largo", length_encoder, path))) == want
    before = files_in(path)
    assert sorted(rows(catalog_embedding_table(stored, catalog, "largo", fails, path))) == want
    assert files_in(path) == before
    more = catalog.union(spark.createDataFrame([("Abogada",)], catalog.schema))
    assert catalog_embedding_table(stored, more, "largo", length_encoder, path).count() == 4
    assert before.items() < files_in(path).items()
