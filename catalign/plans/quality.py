"""Quality KPIs and quality-report summaries of a standardized table.

Every KPI is a count plus a share of all rows, rounded half-even to 2 decimals
(NULL for an empty input). One-row results are combined by equi-joins on a
constant key against one-row tables, which plan as broadcast hash joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from catalign.functions.values import percent, round_half_even
from catalign.operators.joins import keep

KPI_SIMILARITY_CUTOFF = 0.80
VALIDATED_METHODS = ("exacto", "alias", "fuzzy")
UNCLASSIFIED = "no_clasificado"


def side_by_side(*rows: DataFrame) -> DataFrame:
    """Join one-row DataFrames into one row (broadcast joins on a constant)."""
    out = rows[0].withColumn("_one", F.lit(1))
    for r in rows[1:]:
        out = out.join(F.broadcast(r.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def kpi_occupation_match_rate(std: DataFrame, cutoff: float = KPI_SIMILARITY_CUTOFF) -> DataFrame:
    """KPI 1: rows accepted with a stored (rounded) cosine of at least
    ``cutoff``, and their share of all rows."""
    hit = F.col("cuoc_imputado") & (F.col("cuoc_similitud") >= F.lit(cutoff))
    n = F.count_if(F.coalesce(hit, F.lit(False)))
    return std.agg(n.alias("kpi1_n_homologados"),
                   percent(n, F.count(F.lit(1))).alias("kpi1_pct_cuoc_homologado"))


def kpi_category_reduction(raw_records: DataFrame, std: DataFrame, raw_col: str = "ocupacion",
                           after_col: str = "cuoc_nombre_ocupacion") -> DataFrame:
    """KPI 2: how much the distinct occupation labels shrink from the raw typed
    titles (exact text, NULL not counted) to the matched catalog occupations."""
    before = raw_records.agg(F.count_distinct(raw_col).alias("ocupaciones_unicas_antes"))
    after = std.agg(F.count_distinct(after_col).alias("ocupaciones_unicas_despues"))
    both = side_by_side(before, after)
    a, d = F.col("ocupaciones_unicas_antes"), F.col("ocupaciones_unicas_despues")
    pct = round_half_even(F.try_divide((a - d).cast("double") * F.lit(100.0), a.cast("double")), 2)
    return both.select(a, d, pct.alias("kpi2_pct_reduccion_categorias"))


def kpi_municipality_rate(std: DataFrame) -> DataFrame:
    """KPI 3: rows whose municipality was validated (alias, exact or fuzzy)."""
    n = F.count_if(F.coalesce(F.col("divipola_metodo").isin(list(VALIDATED_METHODS)), F.lit(False)))
    return std.agg(n.alias("kpi3_n_validados"),
                   percent(n, F.count(F.lit(1))).alias("kpi3_pct_municipios_validados"))


def kpi_education_rate(std: DataFrame) -> DataFrame:
    """KPI 4: rows whose education was classified into an official level."""
    n = F.count_if(F.coalesce(F.col("nivel_educativo_metodo") != F.lit(UNCLASSIFIED), F.lit(False)))
    return std.agg(n.alias("kpi4_n_normalizados"),
                   percent(n, F.count(F.lit(1))).alias("kpi4_pct_educacion_normalizada"))


def quality_kpis(raw_records: DataFrame, std: DataFrame, cutoff: float = KPI_SIMILARITY_CUTOFF,
                 raw_col: str = "ocupacion") -> DataFrame:
    """All four KPIs in one row with input and output row counts.

    The standardized table is read in one aggregate pass and the raw records
    in another (distinct raw titles), instead of one pass per KPI. The KPIs of a
    column that was not standardized are NULL.
    """
    absent = {"cuoc_imputado": "boolean", "cuoc_similitud": "double", "cuoc_nombre_ocupacion": "string",
              "divipola_metodo": "string", "nivel_educativo_metodo": "string"}
    ran = {c: c in std.columns for c in absent}
    std = std.withColumns({c: F.lit(None).cast(t) for c, t in absent.items() if not ran[c]})
    if raw_col not in raw_records.columns:
        raw_records = raw_records.withColumn(raw_col, F.lit(None).cast("string"))
    total = F.count(F.lit(1))
    hit = F.coalesce(F.col("cuoc_imputado") & (F.col("cuoc_similitud") >= F.lit(cutoff)), F.lit(False))
    valid = F.coalesce(F.col("divipola_metodo").isin(list(VALIDATED_METHODS)), F.lit(False))
    classified = F.coalesce(F.col("nivel_educativo_metodo") != F.lit(UNCLASSIFIED), F.lit(False))
    out = std.agg(total.alias("registros_salida"), F.count_if(hit).alias("kpi1_n_homologados"),
                  F.count_distinct("cuoc_nombre_ocupacion").alias("ocupaciones_unicas_despues"),
                  F.count_if(valid).alias("kpi3_n_validados"),
                  F.count_if(classified).alias("kpi4_n_normalizados"))
    raw = raw_records.agg(F.count(F.lit(1)).alias("registros_entrada"),
                          F.count_distinct(raw_col).alias("ocupaciones_unicas_antes"))
    both = side_by_side(raw, out)
    n, a, d = F.col("registros_salida"), F.col("ocupaciones_unicas_antes"), F.col("ocupaciones_unicas_despues")
    reduction = round_half_even(F.try_divide((a - d).cast("double") * F.lit(100.0), a.cast("double")), 2)
    needs = {"kpi1": "cuoc_imputado", "kpi2": "cuoc_imputado", "ocup": "cuoc_imputado",
             "kpi3": "divipola_metodo", "kpi4": "nivel_educativo_metodo"}
    out = both.select(
        "registros_entrada", "registros_salida", "kpi1_n_homologados",
        percent(F.col("kpi1_n_homologados"), n).alias("kpi1_pct_cuoc_homologado"),
        "ocupaciones_unicas_antes", "ocupaciones_unicas_despues",
        reduction.alias("kpi2_pct_reduccion_categorias"),
        "kpi3_n_validados", percent(F.col("kpi3_n_validados"), n).alias("kpi3_pct_municipios_validados"),
        "kpi4_n_normalizados", percent(F.col("kpi4_n_normalizados"), n).alias("kpi4_pct_educacion_normalizada"))
    return out.select(*(F.col(c) if ran.get(needs.get(c[:4]), True) else F.lit(None).cast(t).alias(c)
                        for c, t in out.dtypes))


def _median_from_counts(freq: DataFrame, col: str) -> DataFrame:
    """Median from a table of (value, ``_n`` count), one row per value."""
    w = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = freq.withColumn("_upto", F.sum("_n").over(w))
    total = freq.agg(F.sum("_n").alias("_total"))
    cum = cum.withColumn("_one", F.lit(1)).join(
        F.broadcast(total.withColumn("_one", F.lit(1))), "_one").drop("_one")
    lo = F.floor((F.col("_total") - 1) / 2)
    hi = F.floor(F.col("_total") / 2)

    def first_at(pos):
        return F.min(F.when(F.col("_upto") > pos, F.col(col)))

    return cum.agg(((first_at(lo) + first_at(hi)) / 2).alias("mediana"))


def exact_median(df: DataFrame, col: str) -> DataFrame:
    """Exact median of a column whose values repeat heavily (a rounded score),
    interpolating between the two middle values of an even count.

    Computed from the value frequency table: values are counted by a grouped
    aggregate, and only that table (one row per distinct value) is ranked, so
    no task ever holds all rows. NULL for an input without non-null values.
    """
    freq = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return _median_from_counts(freq, col)


def similarity_summary(std: DataFrame) -> DataFrame:
    """Matched and unmatched counts and mean, median, min and max stored
    cosine over all rows (4 decimals, half-even; the median interpolates).

    One pass over the table builds the frequency table of (stored cosine,
    accepted); the stored cosine has at most 20,001 values, so every figure is
    then computed from that small table.
    """
    freq = keep(std.groupBy("cuoc_similitud", "cuoc_imputado").agg(F.count(F.lit(1)).alias("_n")))
    sim, n = F.col("cuoc_similitud"), F.col("_n")
    ok = F.coalesce(F.col("cuoc_imputado"), F.lit(False))
    stats = freq.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total_registros"),
        F.coalesce(F.sum(F.when(ok, n)), F.lit(0)).cast("bigint").alias("imputados"),
        F.coalesce(F.sum(F.when(~ok, n)), F.lit(0)).cast("bigint").alias("no_imputados"),
        round_half_even(F.try_divide(F.sum(sim * n), F.sum(F.when(sim.isNotNull(), n))), 4)
        .alias("similitud_media"),
        round_half_even(F.min(sim), 4).alias("similitud_min"),
        round_half_even(F.max(sim), 4).alias("similitud_max"),
    )
    values = freq.filter(sim.isNotNull()).groupBy("cuoc_similitud").agg(F.sum(n).alias("_n"))
    med = _median_from_counts(values, "cuoc_similitud")
    return side_by_side(stats, med).select(
        "total_registros", "imputados", "no_imputados", "similitud_media",
        round_half_even(F.col("mediana"), 4).alias("similitud_mediana"),
        "similitud_min", "similitud_max")


def method_distribution(std: DataFrame, method: str = "divipola_metodo") -> DataFrame:
    """Rows and share of all rows per match method, misses included, largest first."""
    counts = std.groupBy(F.col(method).alias("metodo")).agg(F.count(F.lit(1)).alias("registros"))
    return (counts.withColumn("_total", F.sum("registros").over(Window.partitionBy()))
            .select("metodo", "registros", percent(F.col("registros"), F.col("_total")).alias("porcentaje"))
            .orderBy(F.col("registros").desc(), F.col("metodo")))


def _pair_counts(std: DataFrame, a: str, b: str) -> DataFrame:
    return (std.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
            .groupBy(a, b).agg(F.count(F.lit(1)).alias("registros"))
            .orderBy(F.col("registros").desc(), F.col(a), F.col(b)))


def occupation_summary(std: DataFrame) -> DataFrame:
    """Report sheet: rows per (match outcome, matched occupation), largest first."""
    return _pair_counts(std, "cuoc_imputado", "cuoc_nombre_ocupacion")


def municipality_summary(std: DataFrame) -> DataFrame:
    """Report sheet: rows per (match method, matched department), largest first."""
    return _pair_counts(std, "divipola_metodo", "divipola_nombre_departamento")


def unmatched_review_queue(std: DataFrame) -> DataFrame:
    """Every full standardized row whose occupation match was rejected."""
    return std.filter(~F.coalesce(F.col("cuoc_imputado"), F.lit(False)))
