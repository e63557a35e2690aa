"""Column expressions: text folding, value coercion, labels."""

from catalign.functions.text import (
    clean_text, lower_match_key, pair_label, parent_code, strip_accents,
    trim_whitespace, upper_match_key,
)
from catalign.functions.values import (
    AGE_BAND_ORDER, MISSING_TOKENS, age_band, coerce_numeric, missing_tokens_to_null,
    null_if_missing, percent, percent_label, round_half_even,
)

__all__ = [
    "AGE_BAND_ORDER", "MISSING_TOKENS", "age_band", "clean_text", "coerce_numeric",
    "lower_match_key", "missing_tokens_to_null", "null_if_missing", "pair_label",
    "parent_code", "percent", "percent_label", "round_half_even", "strip_accents",
    "trim_whitespace", "upper_match_key",
]
