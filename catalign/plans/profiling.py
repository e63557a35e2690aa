"""Descriptive analyses of a standardized (or published analysis) table.

Rankings use one tie rule everywhere: count descending, then the key ascending
in binary order. ``orderBy(...).limit(k)`` plans as a partial top-k per
partition followed by a final merge, so no stage sorts the whole table.
Groups with a NULL key are left out.

Each analysis reads the table once. It also takes rows that stand for several,
with their number in ``N``: ``all_analyses`` counts every group of columns that
the analyses use in one scan and makes them all from those counts. Windows over
whole tables only see grouped rows, of which there are no more than catalog names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalign.functions.text import pair_label
from catalign.functions.values import AGE_BAND_ORDER, percent, percent_label

OCC = "cuoc_nombre_ocupacion"
MUN = "divipola_nombre_municipio"
LEVEL = "nivel_escolaridad"
AREA = "cuoc_area_cualificacion"
BAND = "rango_edad"
N = "_n"
CUBE = ("divipola_nombre_departamento", AREA, "nivel_educativo_norm", BAND)
GROUPS = ((MUN, OCC), (OCC, LEVEL), (MUN, LEVEL), (LEVEL, BAND), (AREA,))


def rows_in(df: DataFrame) -> Column:
    """The aggregate that counts the rows ``df`` stands for."""
    return F.sum(N) if N in df.columns else F.count(F.lit(1))


def grouped_counts(df: DataFrame, groups: Sequence[Sequence[str]] = GROUPS) -> DataFrame:
    """Row counts for several groups of columns from one scan; ``group_of`` picks one.

    A column that ``df`` lacks is NULL.
    """
    columns = list(dict.fromkeys(c for g in groups for c in g))
    narrow = df.select(*(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns))
    return narrow.groupingSets([[F.col(c) for c in g] for g in groups], *columns).agg(
        F.grouping_id().alias("_group"), F.count(F.lit(1)).alias(N))


def group_of(grouped: DataFrame, *columns: str) -> DataFrame:
    """The counts of one group of columns, as ``columns`` and ``N``."""
    every = [c for c in grouped.columns if c not in ("_group", N)]
    absent = int("".join(str(int(c not in columns)) for c in every), 2)
    return grouped.filter(F.col("_group") == absent).select(*columns, N)


def counts(df: DataFrame, key: str, name: str = "registros") -> DataFrame:
    """Row counts per non-null ``key``."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(rows_in(df).alias(name))


def top_k(df: DataFrame, key: str, k: int, name: str = "registros") -> DataFrame:
    """The ``k`` most frequent non-null values of ``key`` with their counts."""
    return counts(df, key, name).orderBy(F.col(name).desc(), F.col(key)).limit(k)


def occupation_frequencies(df: DataFrame, k: int = 80) -> DataFrame:
    """The most frequent matched occupation names (whole names)."""
    return top_k(df, OCC, k)


def top_occupations(df: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most frequent matched occupations, listed by count ascending."""
    top = top_k(df, OCC, k, "n")
    return top.orderBy(F.col("n").asc(), F.col(OCC).desc())


def top_occupations_share(df: DataFrame, k: int = 20) -> DataFrame:
    """Top occupations with 1-based position, count and share of all rows
    (unmatched rows included in the denominator) as a percentage label."""
    groups = df.groupBy(OCC).agg(rows_in(df).alias("registros"))
    total = groups.withColumn("_total", F.sum("registros").over(Window.partitionBy()))
    place = F.row_number().over(Window.orderBy(F.col("registros").desc(), F.col(OCC)))
    return (total.filter(F.col(OCC).isNotNull()).withColumn("posicion", place.cast("bigint"))
            .filter(F.col("posicion") <= k)
            .select("posicion", OCC, "registros",
                    percent_label(percent(F.col("registros"), F.col("_total"))).alias("pct"))
            .orderBy("posicion"))


def top_municipality_occupation(df: DataFrame, k: int = 15) -> DataFrame:
    """The largest (municipality, occupation) pairs with a short label made
    after grouping, so pairs that share a label stay separate."""
    pairs = (df.filter(F.col(MUN).isNotNull() & F.col(OCC).isNotNull())
             .groupBy(MUN, OCC).agg(rows_in(df).alias("n")))
    return (pairs.orderBy(F.col("n").desc(), F.col(MUN), F.col(OCC)).limit(k)
            .withColumn("combo", pair_label(MUN, OCC)))


def pair_labels(df: DataFrame) -> DataFrame:
    """One labelled row per distinct (municipality, occupation) pair."""
    pairs = df.filter(F.col(MUN).isNotNull() & F.col(OCC).isNotNull()).select(MUN, OCC).distinct()
    return pairs.withColumn("etiqueta", pair_label(MUN, OCC))


def top_n_semi_join(df: DataFrame, key: str = MUN, k: int = 10) -> DataFrame:
    """Rows whose ``key`` is among the ``k`` most frequent values; the top set
    has exactly ``k`` rows, so it is broadcast to a left-semi join."""
    top = top_k(df, key, k).select(key)
    return df.join(F.broadcast(top), key, "left_semi")


def education_heterogeneity(df: DataFrame, min_rows: int = 50, k: int = 15) -> DataFrame:
    """Occupations with at least ``min_rows`` rows showing the most distinct
    education levels (ties: more rows first, then name)."""
    per = (df.filter(F.col(OCC).isNotNull()).groupBy(OCC)
           .agg(F.count_distinct(LEVEL).alias("niveles_distintos"), rows_in(df).alias("total")))
    return (per.filter(F.col("total") >= min_rows)
            .orderBy(F.col("niveles_distintos").desc(), F.col("total").desc(), F.col(OCC)).limit(k))


def area_distribution(df: DataFrame) -> DataFrame:
    """Rows per qualification area, ascending."""
    return (counts(df, AREA).select(F.col(AREA).alias("area"), "registros")
            .orderBy(F.col("registros").asc(), F.col("area")))


def age_band_distribution(df: DataFrame, band: str = "rango_edad") -> DataFrame:
    """Rows per non-null age band."""
    return counts(df, band).orderBy(band)


def dataset_overview(df: DataFrame) -> DataFrame:
    """Headline figures: rows, distinct municipalities and occupations, and the
    most frequent occupation, municipality, education level and area (ties to the
    lowest value; NULL where a column has none)."""
    columns = (MUN, OCC, LEVEL, AREA)
    value = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns)))
    return _overview(df.select(value.alias("v")).groupBy("v.column", "v.value").agg(F.count(F.lit(1)).alias(N)))


def _overview(values: DataFrame) -> DataFrame:
    """``dataset_overview`` from ``(column, value, N)``, one row per value of each column."""

    def is_value(column: str) -> Column:
        return (F.col("column") == column) & F.col("value").isNotNull()

    def top(column: str) -> Column:
        return F.min(F.when(is_value(column), F.struct(-F.col(N), "value")))["value"]

    return values.agg(
        F.coalesce(F.sum(F.when(F.col("column") == MUN, F.col(N))), F.lit(0)).alias("total"),
        F.count_if(is_value(MUN)).alias("n_municipios"), F.count_if(is_value(OCC)).alias("n_ocupaciones"),
        top(OCC).alias("top_ocupacion"), top(MUN).alias("top_municipio"), top(LEVEL).alias("top_nivel"), top(AREA).alias("top_area"))


def _pivot_counts(df: DataFrame, row_key: str, col_key: str, values: Sequence[str]) -> DataFrame:
    piv = (df.filter(F.col(row_key).isNotNull()).groupBy(row_key)
           .pivot(col_key, list(values)).agg(rows_in(df)))
    return piv.fillna(0, subset=list(values))


def education_by_age(df: DataFrame, levels: Sequence[str], bands: Sequence[str] = AGE_BAND_ORDER,
                     observed_only: bool = False) -> DataFrame:
    """Level x age band counts, zero-filled; rows and columns in canonical
    order. ``observed_only`` keeps only levels and bands that occur."""
    data = df.filter(F.col(LEVEL).isNotNull() & F.col("rango_edad").isNotNull())
    piv = _pivot_counts(data, LEVEL, "rango_edad", bands)
    order = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(LEVEL))
    if not observed_only:
        all_levels = df.sparkSession.createDataFrame([(lv,) for lv in levels], f"`{LEVEL}` string")
        piv = all_levels.join(piv, LEVEL, "left").fillna(0, subset=list(bands))
    return piv.orderBy(order, F.col(LEVEL))


def education_by_top(df: DataFrame, key: str, levels: Sequence[str], k: int = 10) -> DataFrame:
    """Top-``k`` values of ``key`` (rows with a NULL level count towards the
    top) x education level, zero-filled, by row total (non-null levels)
    descending."""
    pairs = df.groupBy(key, LEVEL).agg(rows_in(df).alias(N)).filter(F.col(key).isNotNull())
    every = pairs.withColumn("_all", F.sum(N).over(Window.partitionBy(key)))
    place = F.dense_rank().over(Window.orderBy(F.col("_all").desc(), F.col(key)))
    top = every.withColumn("_place", place).filter((F.col("_place") <= k) & F.col(LEVEL).isNotNull())
    piv = _pivot_counts(top, key, LEVEL, levels)
    total = sum((F.col(f"`{lv}`") for lv in levels), F.lit(0))
    return piv.withColumn("total", total).orderBy(F.col("total").desc(), F.col(key))


def all_analyses(grouped: DataFrame, levels: Sequence[str]) -> dict[str, DataFrame]:
    """Every analysis by the name of its table, from ``grouped_counts``."""
    by_level = group_of(grouped, OCC, LEVEL)
    single = {MUN: (MUN, OCC), OCC: (MUN, OCC), LEVEL: (LEVEL, BAND), AREA: (AREA,)}
    values = [group_of(grouped, *g).groupBy(F.lit(c).alias("column"), F.col(c).alias("value")).agg(F.sum(N).alias(N))
              for c, g in single.items()]
    return {
        "frecuencia_ocupaciones": occupation_frequencies(by_level),
        "top_ocupaciones": top_occupations(by_level),
        "tabla_ocupaciones": top_occupations_share(by_level),
        "concentracion": top_municipality_occupation(group_of(grouped, MUN, OCC)),
        "heterogeneidad": education_heterogeneity(by_level),
        "areas": area_distribution(group_of(grouped, AREA)),
        "educacion_edad": education_by_age(group_of(grouped, LEVEL, BAND), levels),
        "educacion_municipio": education_by_top(group_of(grouped, MUN, LEVEL), MUN, levels),
        "educacion_ocupacion": education_by_top(by_level, OCC, levels),
        "resumen": _overview(reduce(DataFrame.union, values)),
    }


def subtotals(cells: Column, dimensions: Sequence[str]) -> Column:
    """Each combination of values that an array of them (``cells``) adds up to, once: every
    choice of ``dimensions``, with NULL for those not chosen."""
    choices = list(product((True, False), repeat=len(dimensions)))

    def of(cell: Column) -> Column:
        return F.array(*(F.struct(*((cell[d] if chosen else F.lit(None).cast("string")).alias(d)
                                    for d, chosen in zip(dimensions, choice))) for choice in choices))

    return F.array_sort(F.flatten(F.transform(cells, of)))


def seeker_cube(df: DataFrame, dimensions: Sequence[str] = CUBE) -> DataFrame:
    """Records and job seekers for every choice of ``dimensions`` and combination of their values.

    A dimension that isn't chosen is NULL; a record without a value in a chosen one is
    left out there. Seekers are distinct IDs, so one with several combinations counts once
    in what they add up to. Seekers with the same combinations are counted together, and
    subtotals are made from these counts, not from records. The row over all records always exists.
    """
    def entry(cells: Column, records: Column, seekers: Column) -> Column:
        return F.struct(cells.alias("cells"), records.alias("registros"), seekers.alias("buscadores"))

    cell = F.struct(*dimensions)
    merged = df.groupBy("ID", cell.alias("cell")).agg(F.count(F.lit(1)).alias(N))
    found = merged.groupBy("ID").agg(F.array_sort(F.collect_list(F.struct("cell", N))).alias("found"))
    none, one = F.lit(0).cast("long"), F.col("ID").isNotNull().cast("long")
    by_cell = F.transform("found", lambda f: entry(F.array(f["cell"]), f[N], none))
    single = F.array(entry(F.col("found.cell"), F.col("found")[0][N], one))
    several = F.concat(F.array(entry(F.col("found.cell"), none, one)), by_cell)
    counted = (found.select(F.inline(F.when(F.size("found") == 1, single).otherwise(several)))
               .groupBy("cells").agg(F.sum("registros").alias("registros"), F.sum("buscadores").alias("buscadores")))
    sums = counted.select(subtotals(F.col("cells"), dimensions).alias("sums"), "registros", "buscadores")
    first = F.filter("sums", lambda s, i: ~s.eqNullSafe(F.get("sums", i - 1)))
    empty = df.sparkSession.range(1).select(*(F.lit(None).cast("string").alias(d) for d in dimensions),
                                            none.alias("registros"), none.alias("buscadores"))
    return (sums.select(F.explode(first).alias("sum"), "registros", "buscadores")
            .select("sum.*", "registros", "buscadores").union(empty).groupBy(*dimensions)
            .agg(F.sum("registros").alias("registros"), F.sum("buscadores").alias("buscadores")))
