"""Building the catalog dimensions from raw reference sheets.

Catalog row order decides ties everywhere (the first row wins), and Spark has
no row order, so every catalog carries ``ord`` taken from the sheet row number.
The catalogs are small and bounded (tens of thousands of rows); they are
broadcast to the record-side joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.functions.text import parent_code, trim_whitespace
from catalign.functions.values import coerce_numeric

# Header text of the gazetteer sheet -> standard column name. The headers differ
# only in padding (department, municipality, populated place), so they are
# compared exactly and never trimmed.
GAZETTEER_HEADERS: dict[str, str] = {
    "Código": "codigo_departamento",
    "Nombre": "nombre_departamento",
    " Código ": "codigo_municipio",
    " Nombre ": "nombre_municipio",
    "Longitud": "longitud",
    "Latitud": "latitud",
}
# Any header containing this text names the place type (it may carry a newline).
GAZETTEER_TYPE_HEADER = ("Tipo", "tipo")

MUNICIPAL_SEAT = "CM"
SEAT_TEXT_COLUMNS = ("codigo_departamento", "nombre_departamento", "codigo_municipio",
                     "nombre_municipio", "tipo")
SEAT_COLUMNS = ("fila",) + SEAT_TEXT_COLUMNS + ("longitud", "latitud")


def map_headers(df: DataFrame, headers: Mapping[str, str] = GAZETTEER_HEADERS,
                contains: tuple[str, str] | None = GAZETTEER_TYPE_HEADER,
                keep: Sequence[str] = ("fila",)) -> DataFrame:
    """Rename columns by exact header text; a header containing ``contains[0]``
    becomes ``contains[1]``. Columns in ``keep`` pass through; every other
    column is left out. Input column order is kept."""
    out = []
    for name in df.columns:
        if name in keep:
            out.append(F.col(f"`{name}`"))
        elif name in headers:
            out.append(F.col(f"`{name}`").alias(headers[name]))
        elif contains is not None and contains[0] in name:
            out.append(F.col(f"`{name}`").alias(contains[1]))
    return df.select(*out)


def filter_leaf_codes(sheet: DataFrame, code: str = "codigo_denominacion",
                      title: str = "nombre_denominacion") -> DataFrame:
    """Job-title rows only: the code contains a dot, code and title are present
    (a blank title counts as present). Columns unchanged."""
    return sheet.filter(F.col(code).isNotNull() & F.col(code).contains(".")
                        & F.col(title).isNotNull())


def build_occupation_catalog(sheet: DataFrame) -> DataFrame:
    """The occupation dimension: one row per job title, with its parent
    occupation code derived from the dotted title code (the sheet's own
    occupation column is not trusted), major group and qualification area.
    Repeated titles stay; values are copied unchanged."""
    return filter_leaf_codes(sheet).select(
        F.col("fila").cast("bigint").alias("ord"),
        F.col("codigo_gran_grupo").alias("gran_grupo"),
        parent_code("codigo_denominacion").alias("codigo_ocupacion"),
        "nombre_ocupacion", "codigo_denominacion", "nombre_denominacion",
        "area_cualificacion",
    )


def filter_municipal_seats(sheet: DataFrame, seat_type: str = MUNICIPAL_SEAT) -> DataFrame:
    """Municipal-seat rows of the gazetteer, with code, name and type fields
    trimmed (NULL stays NULL); the type compares case-sensitively. Coordinates
    stay raw text."""
    trimmed = sheet.select(
        F.col("fila"),
        *[trim_whitespace(F.col(c)).alias(c) for c in SEAT_TEXT_COLUMNS],
        F.col("longitud").cast("string").alias("longitud"),
        F.col("latitud").cast("string").alias("latitud"),
    )
    return trimmed.filter(F.col("tipo") == F.lit(seat_type))


def dedupe_keep_first(df: DataFrame, key: str = "codigo_municipio", order: str = "fila") -> DataFrame:
    """The row with the lowest ``order`` for each ``key`` (NULL is its own group).

    Written as a grouped ``min`` over a struct led by the order column, so the
    partial aggregate runs map-side and a large group never lands whole in one
    task.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = F.min(F.struct(F.col(order).alias(order), *[F.col(c) for c in others])).alias("_best")
    return (df.groupBy(key).agg(best)
            .select(*[F.col(f"_best.{c}").alias(c) if c != key else F.col(key)
                      for c in df.columns]))


def build_municipality_catalog(sheet: DataFrame) -> DataFrame:
    """The municipality dimension: one municipal-seat row per municipality code
    (the first by sheet row), with department and numeric coordinates."""
    seats = dedupe_keep_first(filter_municipal_seats(sheet))
    return seats.select(
        F.col("fila").cast("bigint").alias("ord"),
        "codigo_departamento", "nombre_departamento", "codigo_municipio", "nombre_municipio",
        coerce_numeric("longitud").alias("longitud"),
        coerce_numeric("latitud").alias("latitud"),
    )
