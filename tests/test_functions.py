import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalign.functions import text, values


def py_fold(t, case):
    t = unicodedata.normalize("NFD", t or "")
    t = "".join(c for c in t if unicodedata.category(c) != "Mn")
    return (t.upper() if case == "upper" else t.lower()).strip()


def py_clean(t):
    return " ".join(py_fold(t, "lower").split())


def test_fixture_examples(spark):
    rows = [(" Técnico  Diseño\t",), ("a b",), ("Bogotá, D.C.",), (None,)]
    out = spark.createDataFrame(rows, "s string").select(
        text.clean_text("s").alias("c"), text.upper_match_key("s").alias("u"),
        text.lower_match_key("s").alias("l")).collect()
    assert [tuple(r) for r in out] == [
        ("tecnico diseno", "TECNICO  DISENO", "tecnico  diseno"),
        ("a b", "A B", "a b"),
        ("bogota, d.c.", "BOGOTA, D.C.", "bogota, d.c."),
        ("", "", ""),
    ]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)),
                        max_size=25), min_size=1, max_size=40))
def test_folding_agrees_with_unicodedata(spark, strings):
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    got = df.select("s", text.clean_text("s").alias("c"), text.upper_match_key("s").alias("u"),
                    text.lower_match_key("s").alias("l")).collect()
    for r in got:
        assert r.c == py_clean(r.s)
        assert r.u == py_fold(r.s, "upper")
        assert r.l == py_fold(r.s, "lower")


def test_characters_with_several_bases_are_taken_apart(spark):
    every = [chr(c) for c in range(0x80, 0x30000) if not 0xD800 <= c <= 0xDFFF]
    several = [c for c in every if len(py_fold(c, "upper")) > 1 and unicodedata.normalize("NFD", c) != c]
    assert len(several) > 11_172
    texts = ["x" + "".join(several[i:i + 50]) + "😀" for i in range(0, len(several), 50)]
    got = spark.createDataFrame([(t,) for t in texts], "s string").select("s", text.upper_match_key("s").alias("u"))
    assert all(r.u == py_fold(r.s, "upper") for r in got.collect())
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([("  ÁRBOL  Ñandú  ",)], "s string")
    once = df.select(text.clean_text("s").alias("x"))
    twice = once.select(text.clean_text("x").alias("x"))
    assert once.first().x == twice.first().x == "arbol nandu"


def test_parent_code(spark):
    rows = [("01100.001",), ("X.1",), ("51200",), ("",), (None,), ("0012.3.4",)]
    out = [r.p for r in spark.createDataFrame(rows, "c string")
           .select(text.parent_code("c").alias("p")).collect()]
    assert out == ["01100", None, None, None, None, "0012"]


def test_coerce_numeric_and_age_band(spark):
    rows = ["-1", "17", "28", "28.5", "40", "41", "50", "51", "120", " 33 ", "1e1",
            None, "sin dato", "25d", "3,4", "NaN", "inf", "Infinity", "", ".5", "5."]
    df = spark.createDataFrame([(r,) for r in rows], "e string")
    out = df.select("e", values.coerce_numeric("e").alias("n")) \
        .select("e", "n", values.age_band("n").alias("b")).collect()
    got = {r.e: (r.n, r.b) for r in out}
    assert got["-1"] == (-1.0, "18 a 28 años")
    assert got["28"] == (28.0, "18 a 28 años")
    assert got["28.5"] == (28.5, "29 a 40 años")
    assert got["50"] == (50.0, "41 a 50 años")
    assert got["51"] == (51.0, "51 en adelante")
    assert got["120"] == (120.0, "51 en adelante")
    assert got[" 33 "] == (33.0, "29 a 40 años")
    assert got["1e1"] == (10.0, "18 a 28 años")
    assert got[".5"][0] == 0.5 and got["5."][0] == 5.0
    for bad in (None, "sin dato", "25d", "3,4", "NaN", "inf", "Infinity", ""):
        assert got[bad] == (None, None)


def test_missing_tokens(spark):
    toks = list(values.MISSING_TOKENS) + [" NA", "na", "x"]
    df = spark.createDataFrame([(t, 1) for t in toks], "s string, n int")
    out = values.missing_tokens_to_null(df).collect()
    assert [r.s for r in out] == [None] * len(values.MISSING_TOKENS) + [" NA", "na", "x"]
    assert all(r.n == 1 for r in out)


def test_half_even_rounding_and_labels(spark):
    df = spark.createDataFrame([(1.015,), (12.5,), (10.0,), (0.07,), (None,)], "x double")
    out = df.select(values.round_half_even("x", 2).alias("r")) \
        .select("r", values.percent_label("r").alias("l")).collect()
    assert [r.r for r in out] == [1.01, 12.5, 10.0, 0.07, None]
    assert [r.l for r in out] == ["1.01%", "12.5%", "10.0%", "0.07%", None]


def test_pair_label_counts_code_points(spark):
    df = spark.createDataFrame([("SANTIAGO DE CALI ÑÑÑ", "Ñoño " * 10)], "a string, b string")
    label = df.select(text.pair_label("a", "b").alias("x")).first().x
    assert label == "SANTIAGO DE CAL / " + ("Ñoño " * 10)[:25]
    assert not df.select(text.clean_text("a")).schema.simpleString().count("udf")


def test_no_python_in_folding_plan(spark):
    df = spark.createDataFrame([("x",)], "s string").select(
        text.clean_text("s"), text.upper_match_key("s"), values.coerce_numeric("s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None
