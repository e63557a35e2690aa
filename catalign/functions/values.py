"""Value coercion expressions: missing-value tokens, numbers, age bands, percentages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalign.functions.text import trim_whitespace

# Text values that spreadsheet and CSV readers treat as "missing"; a field equal
# to one of these (exactly, case and spaces significant) becomes NULL.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Age bands: (upper bound inclusive, label), tested in order; above the last
# bound the open band applies.
AGE_BANDS: tuple[tuple[float, str], ...] = (
    (28.0, "18 a 28 años"),
    (40.0, "29 a 40 años"),
    (50.0, "41 a 50 años"),
)
AGE_BAND_OPEN = "51 en adelante"
AGE_BAND_ORDER: tuple[str, ...] = tuple(label for _, label in AGE_BANDS) + (AGE_BAND_OPEN,)


def null_if_missing(col: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def missing_tokens_to_null(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Turn every string field that equals a missing-value token into NULL;
    columns of other types pass through untouched."""
    cols = {
        f.name: null_if_missing(F.col(f"`{f.name}`"), tokens)
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(cols) if cols else df


def coerce_numeric(col: str | Column) -> Column:
    """Read text as a decimal number: optional sign, digits with an optional dot
    fraction, optional exponent, surrounding white space allowed. Anything else
    (decimal comma, trailing letters, NaN, infinity, words, NULL) gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    body = trim_whitespace(c)
    ok = body.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, body.try_cast("double"))


def age_band(col: str | Column) -> Column:
    """Place a numeric age into one of four fixed bands; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for bound, label in AGE_BANDS:
        expr = expr.when(c <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_OPEN))


def round_half_even(col: str | Column, digits: int) -> Column:
    """Round half-even on the binary double: ``rint(x * 10^d) / 10^d``
    (so 1.015 gives 1.01, as NumPy and pandas round)."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def percent(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``numerator / denominator * 100`` rounded half-even; NULL when the
    denominator is 0 or NULL."""
    return round_half_even(F.try_divide(numerator.cast("double") * F.lit(100.0),
                                        denominator.cast("double")), digits)


def percent_label(col: str | Column) -> Column:
    """Unpadded text form of a percentage with at least one fraction digit and a
    trailing ``%`` (``12.5%``, ``10.0%``, ``0.07%``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(c.cast("string"), F.lit("%"))
