"""Reports for the people who keep the catalogs and rule lists up to date."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalign.functions.text import clean_text, lower_match_key, upper_match_key
from catalign.functions.values import missing_tokens_to_null
from catalign.operators.contained import longest_contained
from catalign.operators.joins import attach_mapping, broadcast_if_small, keep
from catalign.operators.municipality import standardize_municipality
from catalign.operators.occupation import ACCEPTED_COL, CATALOG_FIELDS, standardize_occupation
from catalign.sources.catalogs import build_municipality_catalog, build_occupation_catalog

LOOSE_PLACES = ("fuzzy", "no_encontrado")
LOOSE_LEVELS = ("parcial", "fuzzy", "no_clasificado")


def matching_worklist(std: DataFrame) -> DataFrame:
    """Typed values without an exact match, most frequent first.

    ``std`` is a standardized table with the typed occupation and education kept
    as ``_raw`` columns. Each value comes with how it was matched and the name
    proposed for it, both NULL for occupations. Blank values are left out.
    """
    def entry(variable: str, value: str, loose: Column, method: Column, proposal: Column) -> Column:
        return F.struct(F.lit(variable).alias("variable"), F.when(loose, F.col(value).cast("string")).alias("_typed"),
                        method.alias("metodo"), proposal.alias("propuesta"))

    none = F.lit(None).cast("string")
    place, level = F.col("divipola_metodo"), F.col("nivel_educativo_metodo")
    entries = F.array(
        entry("ocupacion", "ocupacion_raw", ~F.col("cuoc_imputado"), none, none),
        entry("municipio", "municipio", place.isin(*LOOSE_PLACES), place,
              F.col("divipola_nombre_municipio")),
        entry("nivel_escolaridad", "nivel_escolaridad_raw", level.isin(*LOOSE_LEVELS), level,
              F.col("nivel_educativo_norm")))
    # counted as typed first, so that each spelling is folded once; kept, as the condition on folded values would else move to the records
    typed = (std.select(F.inline(entries)).where("_typed IS NOT NULL").groupBy("variable", "_typed")
             .agg(F.min("metodo").alias("metodo"), F.min("propuesta").alias("propuesta"), F.count(F.lit(1)).alias("registros")))
    folded = (F.when(F.col("variable") == "ocupacion", clean_text("_typed"))
              .when(F.col("variable") == "municipio", upper_match_key("_typed")).otherwise(lower_match_key("_typed")))
    return (keep(typed.withColumn("valor", folded).drop("_typed")).where("valor <> ''").groupBy("variable", "valor")
            .agg(F.min("metodo").alias("metodo"), F.min("propuesta").alias("propuesta"),
                 F.sum("registros").alias("registros"))
            .orderBy(F.desc("registros"), "variable", "valor"))


def catalog_update_impact(records: DataFrame, old_occupations: DataFrame, new_occupations: DataFrame,
                          old_gazetteer: DataFrame, new_gazetteer: DataFrame, vectors: DataFrame,
                          aliases: DataFrame) -> DataFrame:
    """Codes that records would change to under new catalog editions, with record counts.

    Distinct typed values are matched instead of records. A value that is matched
    under one edition only has a NULL code on the other side.
    """
    records = missing_tokens_to_null(records)

    def changes(column: str, code: str, match: Callable[[DataFrame, DataFrame], DataFrame],
                old: DataFrame, new: DataFrame) -> DataFrame:
        values = records.groupBy(column).agg(F.count(F.lit(1)).alias("registros"))
        before = match(values, old).select(column, "registros", F.col(code).alias("codigo_anterior"))
        after = match(before, new).select(F.lit(column).alias("variable"), "codigo_anterior",
                                          F.col(code).alias("codigo_nuevo"), "registros")
        return after.where(~F.col("codigo_anterior").eqNullSafe(F.col("codigo_nuevo")))

    titles = changes("ocupacion", "cuoc_codigo_denominacion",
                     lambda rows, sheet: standardize_occupation(rows, build_occupation_catalog(sheet), vectors),
                     old_occupations, new_occupations)
    places = changes("municipio", "divipola_codigo_municipio",
                     lambda rows, sheet: standardize_municipality(rows, build_municipality_catalog(sheet), aliases,
                                                                  fuzzy=False),
                     old_gazetteer, new_gazetteer)
    return (titles.unionByName(places).groupBy("variable", "codigo_anterior", "codigo_nuevo")
            .agg(F.sum("registros").alias("registros")))


def recover_buried_titles(records: DataFrame, catalog: DataFrame, vectors: DataFrame,
                          column: str = "ocupacion") -> DataFrame:
    """The catalog title that stands inside the typed one, for records without a match.

    Titles count as whole words, and the longest wins (``longest_contained``); case,
    accents and white space don't matter. Returns ``ID, archivo, fila`` of every record
    with a title found, and the catalog's fields.
    """
    open_ = standardize_occupation(records, catalog, vectors, column).filter(~F.col(ACCEPTED_COL)).select(
        "ID", "archivo", "fila", clean_text(column).alias("_typed"))
    titles = catalog.select("ord", clean_text("nombre_denominacion").alias("_title"))
    found = longest_contained(open_, "_typed", titles, "_title", "ord", whole_words=True)
    fields = broadcast_if_small(catalog.select("ord", *CATALOG_FIELDS), ("nombre_denominacion", "nombre_ocupacion"))
    return (attach_mapping(open_, found, "_typed").filter(F.col("ord").isNotNull()).join(fields, "ord")
            .select("ID", "archivo", "fila", *CATALOG_FIELDS))
