"""Matcher tests on small tables built here (place and title names are
invented for the tests)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalign.operators import education, municipality, occupation
from catalign.operators.vectors import cosine_top1
from catalign.sources import catalogs

LEVELS = ["Ninguna", "Básica primaria", "Básica secundaria", "Bachiller", "Técnico laboral",
          "Técnico profesional", "Tecnólogo", "Universitario", "Especialización", "Magíster",
          "Doctorado"]
SYNONYMS = [
    ("media(10-13)", "Bachiller"), ("tecnica laboral", "Técnico laboral"),
    ("profesional", "Universitario"), ("tecnologica", "Tecnólogo"),
    ("especializacion", "Especialización"), ("basica secundaria(6-9)", "Básica secundaria"),
    ("basica primaria(1-5)", "Básica primaria"), ("magister", "Magíster"),
    ("no identificado", "Ninguna"), ("sin estudio", "Ninguna"), ("ninguno", "Ninguna"),
    ("no tiene", "Ninguna"), ("analfabeta", "Ninguna"), ("primaria", "Básica primaria"),
    ("basica primaria", "Básica primaria"), ("secundaria", "Básica secundaria"),
    ("basica secundaria", "Básica secundaria"), ("bachillerato", "Bachiller"),
    ("bachiller", "Bachiller"), ("media vocacional", "Bachiller"),
    ("tecnico laboral", "Técnico laboral"), ("tecnico", "Técnico laboral"),
    ("tecnico profesional", "Técnico profesional"), ("tecnologo", "Tecnólogo"),
    ("tecnologia", "Tecnólogo"), ("universitario", "Universitario"), ("pregrado", "Universitario"),
    ("licenciatura", "Universitario"), ("universidad", "Universitario"),
    ("especialista", "Especialización"), ("posgrado", "Especialización"), ("maestria", "Magíster"),
    ("msc", "Magíster"), ("doctorado", "Doctorado"), ("phd", "Doctorado"), ("doctor", "Doctorado"),
]


@pytest.fixture(scope="module")
def rules(spark):
    rows = [(i + 1, "sinonimo", k, v, LEVELS.index(v) + 1) for i, (k, v) in enumerate(SYNONYMS)]
    rows += [(len(SYNONYMS) + j + 1, "nivel", lv, lv, j + 1) for j, lv in enumerate(LEVELS)]
    return spark.createDataFrame(rows, "regla_id long, tipo string, clave string, nivel string, nivel_orden int")


def classify(spark, rules, values, fuzzy):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, nivel_escolaridad string")
    out = education.standardize_education(df, rules, fuzzy=fuzzy).orderBy("i").collect()
    return [(r.nivel_educativo_norm, r.nivel_educativo_metodo, round(r.nivel_educativo_score, 2))
            for r in out]


def test_education_cascade(spark, rules):
    values = ["Media(10-13)", "TECNOLÓGICA", "Ninguna", "No identificado",
              "Técnico profesional en sistemas", "Técnica profesional", "maestria y primaria",
              "postdoctorado", "bachiler", "xxxx", "", None, "  media(10-13)  ", "Media(10-13)"]
    got = classify(spark, rules, values, fuzzy=True)
    assert got == [
        ("Bachiller", "exacto", 100.0), ("Tecnólogo", "exacto", 100.0), ("Ninguna", "exacto", 100.0),
        ("Ninguna", "exacto", 100.0), ("Técnico profesional", "parcial", 90.0),
        ("Universitario", "parcial", 90.0), ("Básica primaria", "parcial", 90.0),
        ("Doctorado", "parcial", 90.0), ("Bachiller", "fuzzy", 94.12),
        (None, "no_clasificado", 0.0), (None, "no_clasificado", 0.0), (None, "no_clasificado", 0.0),
        ("Bachiller", "exacto", 100.0), ("Bachiller", "exacto", 100.0),
    ]
    no_fuzzy = classify(spark, rules, ["bachiler"], fuzzy=False)
    assert no_fuzzy == [(None, "no_clasificado", 0.0)]


def test_education_keeps_rows_and_partitioning_does_not_matter(spark, rules):
    values = ["bachiller", "doctor", None, "bachiller", "x", "postdoctorado"] * 20
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, nivel_escolaridad string")
    a = education.standardize_education(df, rules, fuzzy=False)
    b = education.standardize_education(df.repartition(7), rules, fuzzy=False)
    assert a.count() == len(values)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@pytest.fixture(scope="module")
def gazetteer(spark):
    rows = [
        (1, "05", "ANTIOQUIA", "05001", "MEDELLÍN", "CM", "-75.58", "6.25"),
        (2, "05", "ANTIOQUIA", "05001", "MEDELLÍN", "CP", "-75.69", "6.34"),
        (3, "05", "ANTIOQUIA", "05400", "LA UNIÓN", "CM", "-75.36", "5.97"),
        (4, "08", "ATLÁNTICO", "08001", "BARRANQUILLA", "CM", "-74.82", "10.98"),
        (5, "11", "BOGOTÁ, D.C.", "11001", "BOGOTÁ, D.C.", "CM", "-74.11", "4.65"),
        (6, "47", "MAGDALENA", "47001", "SANTA MARTA", "CM", "-74.20", "11.20"),
        (7, "76", "VALLE DEL CAUCA", "76001", "SANTIAGO DE CALI", "CM", "-76.52", "3.41"),
        (8, "76", "VALLE DEL CAUCA", "76001", "DUPLICADO", "CM", "0", "0"),
        (9, "76", "VALLE DEL CAUCA", "76400", "LA UNIÓN ", "CM", "x", "4.53"),
        (10, "76", "VALLE DEL CAUCA", "76500", "OTRO", "cm", "1", "1"),
    ]
    sheet = spark.createDataFrame(rows, "fila long, codigo_departamento string, nombre_departamento string, "
                                        "codigo_municipio string, nombre_municipio string, tipo string, "
                                        "longitud string, latitud string")
    return catalogs.build_municipality_catalog(sheet)


@pytest.fixture(scope="module")
def aliases(spark):
    rows = [(1, "CALI", "SANTIAGO DE CALI"), (2, "BOGOTA", "BOGOTA, D.C."), (3, "BOGOTA D.C.", "BOGOTA, D.C."),
            (4, "BOGOTÁ", "BOGOTA, D.C."), (5, "BOGOTÁ D.C.", "BOGOTA, D.C."),
            (6, "CARTAGENA", "CARTAGENA DE INDIAS"), (7, "SANTA MARTA", "SANTA MARTA (DIST. ESPEC.)"),
            (8, "BARRANQUILLA", "BARRANQUILLA")]
    return spark.createDataFrame(rows, "alias_id long, alias string, nombre_oficial string")


def test_municipality_catalog(gazetteer):
    rows = {r.codigo_municipio: r for r in gazetteer.collect()}
    assert sorted(rows) == ["05001", "05400", "08001", "11001", "47001", "76001", "76400"]
    assert rows["76001"].nombre_municipio == "SANTIAGO DE CALI"
    assert rows["76400"].longitud is None and rows["76400"].latitud == 4.53
    assert rows["76400"].nombre_municipio == "LA UNIÓN"


def test_municipality_cascade(spark, gazetteer, aliases):
    names = ["medellin", "Cali", "Bogotá", "Barranquilla", "La Unión", "Medelin", "Santa Marta",
             "Pie de Oro", "zzzz", "", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i long, municipio string")
    out = municipality.standardize_municipality(df, gazetteer, aliases, fuzzy=True).orderBy("i").collect()
    got = [(r.divipola_codigo_municipio, r.divipola_metodo, round(r.divipola_score, 2)) for r in out]
    assert got == [
        ("05001", "exacto", 100.0), ("76001", "alias", 100.0), ("11001", "alias", 100.0),
        ("08001", "exacto", 100.0), ("05400", "exacto", 100.0), ("05001", "fuzzy", 93.33),
        ("47001", "fuzzy", 90.0), ("76001", "fuzzy", 85.5), (None, "no_encontrado", 0.0),
        (None, "no_encontrado", 0.0), (None, "no_encontrado", 0.0),
    ]
    strict = municipality.standardize_municipality(df, gazetteer, aliases, fuzzy=False).orderBy("i").collect()
    assert [r.divipola_metodo for r in strict][5:8] == ["no_encontrado"] * 3


def test_higher_threshold_never_adds_matches(spark, gazetteer, aliases):
    names = ["Medelin", "Santa Marta", "Pie de Oro", "Barranquila", "zzz"]
    df = spark.createDataFrame([(n,) for n in names], "municipio string")
    low = municipality.standardize_municipality(df, gazetteer, aliases, threshold=80)
    high = municipality.standardize_municipality(df, gazetteer, aliases, threshold=90)
    n_low = low.filter(F.col("divipola_metodo") == "fuzzy").count()
    n_high = high.filter(F.col("divipola_metodo") == "fuzzy").count()
    assert n_high <= n_low


def brute_top1(q, c):
    best = []
    for v in q:
        scores = [float(np.dot(v, w) / (np.linalg.norm(v) * np.linalg.norm(w)))
                  if np.linalg.norm(v) > 0 and np.linalg.norm(w) > 0 else 0.0 for w in c]
        j = int(np.argmax(scores))
        best.append((j, scores[j]))
    return best


def test_cosine_fixture_cases(spark):
    cat = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id long, v array<float>")
    qs = [(10, [2.0, 0.0]), (11, [3.0, 4.0]), (12, [3.0, 3.9995]), (13, [1.0, 1.0]), (14, [0.0, 0.0])]
    q = spark.createDataFrame(qs, "qid long, v array<float>")
    got = {r.qid: (r.best_id, r.similitud) for r in cosine_top1(q, "qid", "v", cat, "id", "v").collect()}
    assert got[10] == (1, 1.0)
    assert got[11][0] == 2 and abs(got[11][1] - 0.8) < 1e-6
    assert got[12][0] == 2 and got[12][1] < 0.8
    assert got[13][0] == 1 and abs(got[13][1] - 0.70710678) < 1e-6
    assert got[14] == (1, 0.0)


def test_cosine_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    c = rng.normal(size=(60, 8))
    c[5] = c[3]
    q = rng.normal(size=(200, 8))
    q[0] = 0
    cat = spark.createDataFrame([(i, c[i].tolist()) for i in range(len(c))], "id long, v array<double>")
    qq = spark.createDataFrame([(i, q[i].tolist()) for i in range(len(q))], "qid long, v array<double>")
    got = {r.qid: (r.best_id, r.similitud) for r in cosine_top1(qq, "qid", "v", cat, "id", "v").collect()}
    for i, (j, s) in enumerate(brute_top1(q, c)):
        assert got[i][0] == j and abs(got[i][1] - s) < 1e-9


def test_occupation_matching(spark):
    sheet = spark.createDataFrame([
        (3, "0", "01100", "Oficiales", "01100.001", "Capitán", "Seguridad"),
        (4, "3", "99999", "Chefs", "34340.001", "Chef de cocina", "Gastronomía"),
        (5, "5", "51200", "Cocineros", "51200.001", "CHEF DE COCINA", "Gastronomía"),
        (6, "5", "51200", "Cocineros", "51200", "Cocineros", "Gastronomía"),
        (7, "5", "51200", "Cocineros", "51200.002", None, "Gastronomía"),
        (8, "9", "90000", "Otros", "X.1", "Ayudante", None),
    ], "fila long, codigo_gran_grupo string, codigo_ocupacion string, nombre_ocupacion string, "
       "codigo_denominacion string, nombre_denominacion string, area_cualificacion string")
    cat = catalogs.build_occupation_catalog(sheet)
    assert [(r.ord, r.codigo_ocupacion) for r in cat.orderBy("ord").collect()] == \
        [(3, "01100"), (4, "34340"), (5, "51200"), (8, None)]
    vecs = spark.createDataFrame([
        (1, "enc-a", "capitan", [1.0, 0.0, 0.0]), (2, "enc-a", "chef de cocina", [0.0, 1.0, 0.0]),
        (3, "enc-a", "ayudante", [0.0, 0.0, 1.0]), (4, "enc-a", "chef de cocin", [0.0, 0.9, 0.1]),
        (5, "enc-b", "capitan", [0.0, 1.0, 0.0]),
    ], "vector_id long, encoder_id string, texto string, vector array<float>")
    recs = spark.createDataFrame([(i, t) for i, t in enumerate(
        ["  CHEF  de Cocina", "Chef de cocin", "Capitán", "algo raro", None, ""])], "i long, ocupacion string")
    out = occupation.standardize_occupation(recs, cat, vecs).orderBy("i").collect()
    assert out[0].cuoc_similitud == 1.0 and out[0].cuoc_imputado
    assert out[0].cuoc_codigo_denominacion == "34340.001"
    assert out[1].cuoc_imputado and out[1].cuoc_similitud == round(0.9 / np.sqrt(0.82), 4)
    assert out[2].cuoc_nombre_ocupacion == "Oficiales"
    for r in out[3:]:
        assert r.cuoc_similitud == 0.0 and not r.cuoc_imputado and r.cuoc_codigo_denominacion is None
    assert len(out) == 6


def test_cosine_blocked_search_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    c = rng.normal(size=(60, 8))
    c[5] = c[3]
    c[40] = c[3]
    q = rng.normal(size=(120, 8))
    q[0] = 0
    q[1] = 2 * c[3]
    cat = spark.createDataFrame([(i, c[i].tolist()) for i in range(len(c))], "id long, v array<double>")
    qq = spark.createDataFrame([(i, q[i].tolist()) for i in range(len(q))], "qid long, v array<double>")
    spark.conf.set("catalign.cosine.maxCatalogBytes", str(8 * 8 * 12))
    try:
        got = {r.qid: (r.best_id, r.similitud) for r in cosine_top1(qq, "qid", "v", cat, "id", "v").collect()}
    finally:
        spark.conf.unset("catalign.cosine.maxCatalogBytes")
    assert len(got) == len(q)
    for i, (j, s) in enumerate(brute_top1(q, c)):
        assert got[i][0] == j and abs(got[i][1] - s) < 1e-9
    assert got[1][0] == 3


@pytest.mark.parametrize("column", ["municipio", "nivel_escolaridad", "ocupacion"])
def test_each_spelling_is_folded_once(spark, rules, gazetteer, aliases, monkeypatch, column):
    """Folding is counted: it must grow with the different spellings, not with the records."""
    folds = spark.sparkContext.accumulator(0)

    def fold(text):
        folds.add(1)
        return (text or "").strip().upper() if column == "municipio" else (text or "").strip().lower()

    counted = F.udf(fold, "string")
    records = spark.createDataFrame([(i, ("Cali ", "bachiller", None)[i % 3]) for i in range(3000)], f"i long, {column} string")
    if column == "municipio":
        monkeypatch.setattr(municipality, "upper_match_key", counted)
        out = municipality.standardize_municipality(records, gazetteer, aliases)
        found = "divipola_metodo = 'alias'"
    elif column == "nivel_escolaridad":
        monkeypatch.setattr(education, "lower_match_key", counted)
        out = education.standardize_education(records, rules)
        found = "nivel_educativo_metodo = 'exacto'"
    else:
        monkeypatch.setattr(occupation, "clean_text", counted)
        catalog = spark.createDataFrame([(1, "1.1", "Bachiller", "1", "Otros", "Otra")],
                                        "ord long, codigo_denominacion string, nombre_denominacion string, "
                                        "codigo_ocupacion string, nombre_ocupacion string, area_cualificacion string")
        vectors = spark.createDataFrame([("enc-a", "bachiller", [1.0, 0.0])], "encoder_id string, texto string, vector array<double>")
        out = occupation.standardize_occupation(records, catalog, vectors)
        found = "cuoc_imputado"
    assert out.where(found).count() == 1000 and out.count() == 3000
    assert 0 < folds.value < 1000
