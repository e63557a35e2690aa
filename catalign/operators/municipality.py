"""Municipality standardization: alias, exact folded name, then fuzzy name.

Records are keyed by ``upper_match_key``. A known alias rewrites the key once
(``alias`` method when the key changed); the key is then looked up among the
folded catalog names, the lowest ``ord`` winning among same-named places (the
department is never consulted). Keys still unresolved may go to the fuzzy tier
(best weighted fuzzy score over all catalog names, accepted at ``threshold``).
Misses and blank keys give ``no_encontrado``, score 0 and NULL fields.

Plan shape: each distinct typed name is folded and looked up once, and only
distinct unresolved keys reach the fuzzy tier. The result, one row per typed
name, is joined back to the records, which are not shuffled when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.functions.text import upper_match_key
from catalign.operators.fuzzy_join import fuzzy_best
from catalign.operators.joins import attach_mapping, broadcast_if_small, folded_values, keep

ALIAS, EXACT, FUZZY, MISS = "alias", "exacto", "fuzzy", "no_encontrado"
FUZZY_THRESHOLD = 80.0

CATALOG_FIELDS = ("codigo_municipio", "nombre_municipio", "codigo_departamento",
                  "nombre_departamento", "longitud", "latitud")
OUTPUT_FIELDS = {
    "codigo_municipio": "divipola_codigo_municipio",
    "nombre_municipio": "divipola_nombre_municipio",
    "codigo_departamento": "divipola_codigo_departamento",
    "nombre_departamento": "divipola_nombre_departamento",
    "longitud": "longitud",
    "latitud": "latitud",
}
METHOD_COL = "divipola_metodo"
SCORE_COL = "divipola_score"


def alias_table(aliases: DataFrame) -> DataFrame:
    """``alias -> nombre_oficial``, one row per alias as stored (lowest id)."""
    best = F.min(F.struct("alias_id", "nombre_oficial")).alias("b")
    return aliases.groupBy("alias").agg(best).select(
        "alias", F.col("b.nombre_oficial").alias("nombre_oficial"))


def alias_rewrite(records: DataFrame, aliases: DataFrame, column: str = "municipio", prefix: str = "") -> DataFrame:
    """Add ``clave`` (folded name), ``clave_final`` (alias target or ``clave``)
    and ``por_alias`` (the alias changed the key), named with ``prefix``. Applied
    once, never chained."""
    return with_alias(records.withColumn(f"{prefix}clave", upper_match_key(column)), aliases, prefix)


def with_alias(keyed: DataFrame, aliases: DataFrame, prefix: str = "") -> DataFrame:
    """``alias_rewrite`` for rows that have ``clave`` already."""
    key, final = f"{prefix}clave", f"{prefix}clave_final"
    table = broadcast_if_small(alias_table(aliases).toDF(key, "_official"), (key, "_official"))
    joined = keyed.join(table, key, "left")
    return (joined.withColumn(final, F.coalesce(F.col("_official"), F.col(key)))
            .withColumn(f"{prefix}por_alias", F.col(final) != F.col(key)).drop("_official"))


def names_by_key(catalog: DataFrame) -> DataFrame:
    """Catalog rows keyed by folded name, the lowest ``ord`` per name."""
    keyed = catalog.withColumn("_name_key", upper_match_key("nombre_municipio"))
    best = F.min(F.struct("ord", *CATALOG_FIELDS)).alias("b")
    return keyed.groupBy("_name_key").agg(best).select(
        "_name_key", F.col("b.ord").alias("ord"), *[F.col(f"b.{c}").alias(c) for c in CATALOG_FIELDS])


def exact_catalog_join(keys: DataFrame, catalog: DataFrame, key: str = "clave_final") -> DataFrame:
    """Distinct non-empty keys equal to a folded catalog name, with that
    place's fields and score 100; other keys are absent."""
    table = broadcast_if_small(names_by_key(catalog), ("_name_key", "nombre_municipio",
                                                       "nombre_departamento"))
    distinct = keys.select(key).filter(F.col(key) != "").distinct()
    return (distinct.join(table, distinct[key] == table["_name_key"], "inner")
            .select(key, *CATALOG_FIELDS, F.lit(100.0).alias("score")))


def fuzzy_best_join(keys: DataFrame, catalog: DataFrame, key: str = "clave_final",
                    threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Best weighted fuzzy catalog name for each distinct key, accepted at
    ``threshold``: ``key, ord, <catalog fields>, score``."""
    names = catalog.select("ord", upper_match_key("nombre_municipio").alias("_name_key"))
    distinct = keys.select(key).filter(F.col(key) != "").distinct()
    hits = fuzzy_best(distinct, key, names, "_name_key", "ord", threshold)
    fields = broadcast_if_small(catalog.select("ord", *CATALOG_FIELDS),
                                ("nombre_municipio", "nombre_departamento"))
    return hits.join(fields, "ord").select(key, "ord", *CATALOG_FIELDS, "score")


def standardize_municipality(records: DataFrame, catalog: DataFrame, aliases: DataFrame,
                             column: str = "municipio", fuzzy: bool = True,
                             threshold: float = FUZZY_THRESHOLD,
                             key_source: DataFrame | None = None) -> DataFrame:
    """Add the six catalog fields (``divipola_*``, ``longitud``, ``latitud``),
    ``divipola_metodo`` and ``divipola_score`` to every record.

    ``key_source`` (default: ``records``) supplies the distinct values."""
    key, typed = "_mun_clave_final", "_mun_typed"
    source = key_source if key_source is not None else records
    values = with_alias(folded_values(source, column, typed, "_mun_clave", upper_match_key), aliases, "_mun_")
    table = broadcast_if_small(names_by_key(catalog), ("_name_key", "nombre_municipio",
                                                       "nombre_departamento"))
    exact = table.select(F.col("_name_key").alias(key), F.col("ord").alias("_exact_ord"))
    values = keep(values.filter(F.col(key) != "").join(exact, on=key, how="left"))
    found_exact = F.col("_exact_ord").isNotNull()
    if fuzzy:
        open_keys = values.filter(~found_exact).select(key).distinct()
        names = catalog.select("ord", upper_match_key("nombre_municipio").alias("_name_key"))
        hits = fuzzy_best(open_keys, key, names, "_name_key", "ord", threshold)
        values = values.join(hits.select(key, F.col("ord").alias("_fz_ord"), F.col("score").alias("_fz_sc")), key, "left")
    else:
        values = values.withColumns({"_fz_ord": F.lit(None).cast("bigint"),
                                     "_fz_sc": F.lit(None).cast("double")})
    method = (F.when(found_exact & F.col("_mun_por_alias"), F.lit(ALIAS))
              .when(found_exact, F.lit(EXACT)).otherwise(F.lit(FUZZY)))
    found = values.select(
        typed, F.coalesce("_exact_ord", "_fz_ord").alias("_win_ord"), method.alias("_mun_met"),
        F.when(found_exact, F.lit(100.0)).otherwise(F.col("_fz_sc")).alias("_mun_sc")).filter(F.col("_win_ord").isNotNull())
    matched = attach_mapping(records.withColumn(typed, F.col(column).cast("string")), found, typed, (typed, "_mun_met"))
    fields = broadcast_if_small(
        catalog.select(F.col("ord").alias("_win_ord"),
                       *[F.col(c).alias(f"_cat_{c}") for c in CATALOG_FIELDS]),
        ("_cat_nombre_municipio", "_cat_nombre_departamento"))
    cols = {OUTPUT_FIELDS[c]: F.col(f"_cat_{c}") for c in CATALOG_FIELDS}
    cols[METHOD_COL] = F.coalesce(F.col("_mun_met"), F.lit(MISS))
    cols[SCORE_COL] = F.coalesce(F.col("_mun_sc"), F.lit(0.0))
    return (matched.join(fields, on="_win_ord", how="left").withColumns(cols)
            .drop(typed, "_win_ord", "_mun_met", "_mun_sc", *[f"_cat_{c}" for c in CATALOG_FIELDS]))
