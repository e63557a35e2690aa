"""Occupation standardization by vector cosine against the catalog titles.

Each record's job title is folded with ``clean_text``; its vector is the stored
vector of that text for the chosen encoder. The catalog title with the highest
cosine wins (lowest ``ord`` on ties; titles without a vector never win). The
match is accepted when the unrounded cosine reaches the threshold; the stored
cosine is rounded half-even to 4 decimals. A blank title, or one without a
vector, scores 0.

Plan shape: each distinct typed title is folded once, and only distinct folded
titles are looked up and scored; the result, one row per typed title, is joined
back to the records (broadcast when its measured size allows, else a shuffle join
that adaptive execution de-skews).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.functions.text import clean_text
from catalign.functions.values import round_half_even
from catalign.operators.joins import attach_mapping, broadcast_if_small, folded_values
from catalign.operators.vectors import cosine_top1

THRESHOLD = 0.80
DEFAULT_ENCODER = "enc-a"
CATALOG_FIELDS = ("codigo_denominacion", "nombre_denominacion", "codigo_ocupacion",
                  "nombre_ocupacion", "area_cualificacion")
SIMILARITY_COL = "cuoc_similitud"
ACCEPTED_COL = "cuoc_imputado"


def vectors_for(stored: DataFrame, encoder_id: str) -> DataFrame:
    """``texto, vector`` of one encoder, one row per text (lowest id first)."""
    order = "vector_id" if "vector_id" in stored.columns else "texto"
    best = F.min(F.struct(F.col(order).alias("o"), F.col("vector").alias("v"))).alias("b")
    return (stored.filter(F.col("encoder_id") == encoder_id)
            .groupBy("texto").agg(best).select("texto", F.col("b.v").alias("vector")))


def catalog_vectors(catalog: DataFrame, vectors: DataFrame) -> DataFrame:
    """``ord, vector`` of every catalog title that has a vector (``vectors``
    is already size-checked by the caller)."""
    titles = catalog.select("ord", clean_text("nombre_denominacion").alias("texto"))
    return titles.join(vectors, "texto").select("ord", "vector")


def standardize_occupation(records: DataFrame, catalog: DataFrame, stored_vectors: DataFrame,
                           column: str = "ocupacion", encoder_id: str = DEFAULT_ENCODER,
                           threshold: float = THRESHOLD,
                           key_source: DataFrame | None = None) -> DataFrame:
    """Add ``cuoc_similitud``, ``cuoc_imputado`` and the five ``cuoc_`` catalog
    fields (NULL unless accepted) to every record.

    ``key_source`` (default: ``records``) supplies the distinct titles."""
    k, typed = "_occ_key", "_occ_typed"
    vectors = broadcast_if_small(vectors_for(stored_vectors, encoder_id), ("texto", "vector"))
    titles = folded_values(key_source if key_source is not None else records, column, typed, k, clean_text)
    distinct = titles.select(k).filter(F.col(k) != "").distinct()
    with_vec = distinct.join(vectors.withColumnRenamed("texto", k), k)
    best = cosine_top1(with_vec, k, "vector", catalog_vectors(catalog, vectors), "ord", "vector")
    found = best.select(k, F.col("best_id").alias("_occ_ord"), F.col("similitud").alias("_occ_cos"))
    mapping = titles.join(found, k).drop(k)
    joined = attach_mapping(records.withColumn(typed, F.col(column).cast("string")), mapping, typed)
    cos = F.coalesce(F.col("_occ_cos"), F.lit(0.0))
    accepted = cos >= F.lit(float(threshold))
    fields = broadcast_if_small(
        catalog.select(F.col("ord").alias("_win_ord"), *[F.col(c).alias(f"_cat_{c}") for c in CATALOG_FIELDS]),
        ("_cat_nombre_denominacion", "_cat_nombre_ocupacion", "_cat_area_cualificacion"))
    out = (joined.withColumn("_occ_acc", accepted)
           .withColumn("_win_ord", F.when(F.col("_occ_acc"), F.col("_occ_ord")))
           .join(fields, on="_win_ord", how="left"))
    cols = {SIMILARITY_COL: round_half_even(cos, 4), ACCEPTED_COL: F.col("_occ_acc")}
    for c in CATALOG_FIELDS:
        cols[f"cuoc_{c}"] = F.col(f"_cat_{c}")
    return out.withColumns(cols).drop(typed, "_occ_ord", "_occ_cos", "_occ_acc", "_win_ord",
                                      *[f"_cat_{c}" for c in CATALOG_FIELDS])
