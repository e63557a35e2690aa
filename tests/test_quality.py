import numpy as np
import pytest

from catalign.plans import profiling, quality

STD_SCHEMA = ("ID string, ocupacion string, cuoc_similitud double, cuoc_imputado boolean, "
              "cuoc_nombre_ocupacion string, cuoc_area_cualificacion string, divipola_metodo string, "
              "divipola_nombre_municipio string, divipola_nombre_departamento string, "
              "nivel_escolaridad string, nivel_educativo_metodo string, rango_edad string")


def std_rows():
    rows = []
    for i in range(120):
        ok = i % 4 != 0
        rows.append((str(i), "t", round(0.5 + (i % 50) / 100, 4), ok, f"occ{i % 7}" if ok else None,
                     f"area{i % 3}" if ok else None, ["exacto", "alias", "no_encontrado"][i % 3],
                     f"mun{i % 12}" if i % 3 != 2 else None, "DEP" if i % 3 != 2 else None,
                     ["Bachiller", None, "Doctorado"][i % 3], ["exacto", "no_clasificado", "parcial"][i % 3],
                     "18 a 28 años"))
    return rows


@pytest.fixture(scope="module")
def std(spark):
    return spark.createDataFrame(std_rows(), STD_SCHEMA)


def test_kpis(spark, std):
    raw = spark.createDataFrame([("a",), ("a",), ("B",), (None,)], "ocupacion string")
    row = quality.quality_kpis(raw, std).first()
    rows = std_rows()
    n1 = sum(1 for r in rows if r[3] and r[2] >= 0.8)
    assert row.kpi1_n_homologados == n1
    assert row.kpi1_pct_cuoc_homologado == round(n1 / 120 * 100, 2)
    assert row.ocupaciones_unicas_antes == 2 and row.ocupaciones_unicas_despues == 7
    assert row.kpi2_pct_reduccion_categorias == -250.0
    assert row.kpi3_n_validados == 80 and row.kpi4_n_normalizados == 80
    assert row.registros_entrada == 4 and row.registros_salida == 120


def test_kpis_of_empty_table(spark):
    empty = spark.createDataFrame([], STD_SCHEMA)
    raw = spark.createDataFrame([], "ocupacion string")
    row = quality.quality_kpis(raw, empty).first()
    assert row.kpi1_n_homologados == 0 and row.kpi1_pct_cuoc_homologado is None
    assert row.kpi2_pct_reduccion_categorias is None and row.kpi3_pct_municipios_validados is None
    s = quality.similarity_summary(empty).first()
    assert s.total_registros == 0 and s.similitud_mediana is None and s.similitud_media is None
    o = profiling.dataset_overview(empty).first()
    assert o.total == 0 and o.top_ocupacion is None


@pytest.mark.parametrize("n", [1, 2, 7, 120])
def test_exact_median_equals_numpy(spark, n):
    vals = [float(v) for v in np.random.default_rng(n).integers(0, 5, size=n)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert quality.exact_median(df, "x").first().mediana == float(np.median(vals))


def test_rankings_and_ties(spark, std):
    top = profiling.top_occupations_share(std, k=3).collect()
    assert [r.posicion for r in top] == [1, 2, 3]
    assert all(r.pct.endswith("%") for r in top)
    tops = profiling.top_n_semi_join(std, k=2)
    names = {r.divipola_nombre_municipio for r in tops.collect()}
    assert len(names) == 2
    het = profiling.education_heterogeneity(std, min_rows=10).collect()
    assert all(r.total >= 10 for r in het)
    md = quality.method_distribution(std).collect()
    assert abs(sum(r.porcentaje for r in md) - 100.0) < 0.05


def test_pair_labels_stay_separate(spark):
    df = spark.createDataFrame([("MUNICIPIO LARGO UNO", "OCUPACION A"), ("MUNICIPIO LARGO DOS", "OCUPACION A")],
                               "divipola_nombre_municipio string, cuoc_nombre_ocupacion string")
    out = profiling.top_municipality_occupation(df).collect()
    assert len(out) == 2 and out[0].combo == out[1].combo
