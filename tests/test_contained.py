"""The longest phrase within a text, against trying every phrase at every place."""

import random

import pytest

from catalign.operators import contained, education
from catalign.plans import curation, profiling

VECTOR = "encoder_id string, texto string, vector array<float>"


def plain_longest(text, phrases, whole_words):
    """(length, negative order) of the winner, trying everything."""
    def part(c):
        return c.isalpha() or c.isdecimal()
    found = [(len(p), -o) for o, p in phrases for i in range(len(text) - len(p) + 1) if p and text[i:i + len(p)] == p and not (
        whole_words and (i and part(text[i - 1]) or i + len(p) < len(text) and part(text[i + len(p)])))]
    return max(found, default=None)


@pytest.mark.parametrize("whole_words,most", [(False, 1000), (True, 1000), (True, 7)])
def test_equals_trying_every_phrase(spark, whole_words, most):
    rng = random.Random(most)
    phrases = [(i, "".join(rng.choices("ab 1é", k=rng.randint(0, 4)))) for i in range(40)]
    texts = ["".join(rng.choices("ab 1é.", k=rng.randint(0, 30))) for _ in range(200)] + ["x " * 50_000 + "ab1", ""]
    spark.conf.set(contained.MAX_PHRASES_CONF, str(most))
    try:
        got = contained.longest_contained(
            spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "t string"), "t",
            spark.createDataFrame([*phrases, (99, None)], "o long, p string"), "p", "o", whole_words).collect()
    finally:
        spark.conf.unset(contained.MAX_PHRASES_CONF)
    want = {t: -best[1] for t in texts if (best := plain_longest(t, phrases, whole_words))}
    assert len(got) == len(want) > 100 and {r.t: r.o for r in got} == want


def test_long_synonym_lists_have_the_same_winners(spark, monkeypatch):
    rules = spark.createDataFrame([(i, "sinonimo", k, f"N{i}", i) for i, k in enumerate(
        ["Doctor", "doctorado", "técnico", "tecnico", "post", ""])], "regla_id long, tipo string, clave string, nivel string, nivel_orden int")
    keys = spark.createDataFrame([("postdoctorado",), ("un tecnico",), ("post",), ("nada",), ("",)], "clave string")
    few = sorted(map(tuple, education.longest_substring_join(keys, rules).collect()))
    monkeypatch.setattr(education, "FEW_SYNONYMS", 2)
    assert sorted(map(tuple, education.longest_substring_join(keys, rules).collect())) == few
    assert [r[:3] for r in few] == [("post", "post", "N4"), ("postdoctorado", "doctorado", "N1"), ("un tecnico", "tecnico", "N2")]


def test_buried_titles(spark):
    fields = "ord long, codigo_denominacion string, nombre_denominacion string, codigo_ocupacion string, nombre_ocupacion string, area_cualificacion string"
    catalog = spark.createDataFrame([(3, "1.1", "Sastre", "1", "Sastres", "Ropa"), (4, "1.2", "Sastre de niños", "1", "Sastres", "Ropa"),
                                     (5, "2.1", "Chef", "2", "Cocineros", None), (6, "2.2", "SASTRE ", "2", "Cocineros", None)], fields)
    vectors = spark.createDataFrame([("enc-a", "chef", [1.0, 0.0])], VECTOR)
    typed = ["Chef", "busco empleo\tcomo SASTRE  de NIÑOS o chef " + "palabra " * 300, "sastres", "(sastre)", "chef2", None, "(sastre)"]
    records = spark.createDataFrame([(str(i), "a.csv", i, t) for i, t in enumerate(typed)], "ID string, archivo string, fila long, ocupacion string")
    got = curation.recover_buried_titles(records, catalog, vectors)
    assert sorted((r.ID, r.codigo_denominacion) for r in got.collect()) == [("1", "1.2"), ("3", "1.1"), ("6", "1.1")]


def test_cube_counts_people_once_in_every_subtotal(spark):
    rows = [("1", "x", "p"), ("1", "x", "p"), ("1", "y", "p"), ("2", "x", None), ("3", None, None), (None, "x", "q")]
    df = spark.createDataFrame(rows, "ID string, a string, b string")
    got = {(r.a, r.b): (r.registros, r.buscadores) for r in profiling.seeker_cube(df, ["a", "b"]).collect()}
    assert got == {(None, None): (6, 3), ("x", None): (4, 2), ("y", None): (1, 1), (None, "p"): (3, 1), (None, "q"): (1, 0),
                   ("x", "p"): (2, 1), ("y", "p"): (1, 1), ("x", "q"): (1, 0)}
    empty = profiling.seeker_cube(df.limit(0), ["a", "b"]).collect()
    assert [tuple(r) for r in empty] == [(None, None, 0, 0)]


def test_cube_does_not_copy_records_for_each_subtotal(spark):
    df = spark.createDataFrame([("1", "x", "p"), ("1", "y", "p")], "ID string, a string, b string")
    assert "Expand" not in profiling.seeker_cube(df, ["a", "b"])._jdf.queryExecution().optimizedPlan().toString()
