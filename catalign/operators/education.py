"""Education level standardization: exact synonym, longest contained synonym,
then fuzzy level name.

Rules are data (``regla_id, tipo, clave, nivel, nivel_orden``): ``tipo`` is
``sinonimo`` (a folded synonym) or ``nivel`` (an official level as written).
Records are classified by the folded key ``lower_match_key``:

1. *exacto* (score 100): the key equals a folded synonym, else a folded level;
   the lowest ``regla_id`` wins within a kind.
2. *parcial* (score 90): the longest synonym contained anywhere in the key
   (no word boundaries); equal lengths go to the lowest ``regla_id``.
3. *fuzzy* (the score): the official level name with the best weighted fuzzy
   score, accepted at ``threshold`` or more (optional).
4. otherwise *no_clasificado*, score 0, level NULL.

Plan shape: each distinct typed value is folded and classified once, tiers 2 and 3
on the distinct keys that tier 1 leaves over. The result, one row per typed
value, is joined back to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.functions.text import lower_match_key
from catalign.operators.contained import longest_contained
from catalign.operators.fuzzy_join import fuzzy_best
from catalign.operators.joins import attach_mapping, folded_values

SYNONYM = "sinonimo"
LEVEL = "nivel"
EXACT, PARTIAL, FUZZY, MISS = "exacto", "parcial", "fuzzy", "no_clasificado"
FUZZY_THRESHOLD = 75.0
FEW_SYNONYMS = 500

LEVEL_COL = "nivel_educativo_norm"
METHOD_COL = "nivel_educativo_metodo"
SCORE_COL = "nivel_educativo_score"


def exact_rules(rules: DataFrame) -> DataFrame:
    """One row per folded rule key: ``clave, nivel, regla_id``; synonyms are
    preferred over levels, then the lowest ``regla_id``."""
    folded = rules.select(
        lower_match_key("clave").alias("clave"),
        F.when(F.col("tipo") == SYNONYM, F.lit(0)).otherwise(F.lit(1)).alias("kind"),
        F.col("regla_id"), F.col("nivel"),
    ).filter(F.col("clave") != "")
    best = F.min(F.struct("kind", "regla_id", "nivel")).alias("b")
    return folded.groupBy("clave").agg(best).select(
        "clave", F.col("b.nivel").alias("nivel"), F.col("b.regla_id").alias("regla_id"))


def synonyms(rules: DataFrame) -> DataFrame:
    """Folded synonym rules: ``sinonimo, nivel, regla_id, largo``."""
    return (rules.filter(F.col("tipo") == SYNONYM)
            .select(lower_match_key("clave").alias("sinonimo"), "nivel", "regla_id")
            .filter(F.col("sinonimo") != "")
            .withColumn("largo", F.length("sinonimo")))


def synonym_lookup(keys: DataFrame, rules: DataFrame, key: str = "clave") -> DataFrame:
    """Exact tier over distinct folded keys: ``clave, nivel, metodo, score`` for
    keys equal to a folded synonym or level; other keys are absent."""
    table = F.broadcast(exact_rules(rules).withColumnRenamed("clave", key))
    return (keys.select(key).filter(F.col(key) != "").distinct()
            .join(table, on=key, how="inner")
            .select(key, "nivel", F.lit(EXACT).alias("metodo"), F.lit(100.0).alias("score")))


def longest_substring_join(keys: DataFrame, rules: DataFrame, key: str = "clave") -> DataFrame:
    """Substring tier over distinct keys: the longest synonym contained in the
    key, ties to the lowest ``regla_id``. Keys containing none are absent.

    Up to ``FEW_SYNONYMS`` are broadcast, and the theta join is a nested loop over
    distinct keys only, with a grouped ``min`` as the winner. A longer list is searched
    in one pass per key by an automaton.
    """
    syn = synonyms(rules)
    distinct = keys.select(key).filter(F.col(key) != "").distinct()
    if syn.limit(FEW_SYNONYMS + 1).count() > FEW_SYNONYMS:
        won = longest_contained(distinct, key, syn, "sinonimo", "regla_id").join(syn, "regla_id")
        return won.select(key, "sinonimo", "nivel", F.lit(PARTIAL).alias("metodo"), F.lit(90.0).alias("score"))
    pairs = distinct.join(F.broadcast(syn), F.col(key).contains(F.col("sinonimo")), "inner")
    best = F.min(F.struct((-F.col("largo")).alias("neg_len"), "regla_id", "sinonimo", "nivel"))
    return pairs.groupBy(key).agg(best.alias("b")).select(
        key, F.col("b.sinonimo").alias("sinonimo"), F.col("b.nivel").alias("nivel"),
        F.lit(PARTIAL).alias("metodo"), F.lit(90.0).alias("score"))


def fuzzy_level_join(keys: DataFrame, rules: DataFrame, key: str = "clave",
                     threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Fuzzy tier over distinct keys against the official level names only
    (not the synonyms): ``clave, nivel, metodo, score`` for accepted keys."""
    levels = (rules.filter(F.col("tipo") == LEVEL)
              .select(lower_match_key("clave").alias("nombre"), "nivel", "regla_id"))
    distinct = keys.select(key).filter(F.col(key) != "").distinct()
    hits = fuzzy_best(distinct, key, levels, "nombre", "regla_id", threshold)
    return (hits.join(F.broadcast(levels.select("regla_id", "nivel")), "regla_id")
            .select(key, "nivel", F.lit(FUZZY).alias("metodo"), "score"))


def standardize_education(records: DataFrame, rules: DataFrame, column: str = "nivel_escolaridad",
                          fuzzy: bool = True, threshold: float = FUZZY_THRESHOLD,
                          key_source: DataFrame | None = None) -> DataFrame:
    """Add ``nivel_educativo_norm``, ``nivel_educativo_metodo`` and
    ``nivel_educativo_score`` to every record; the row count is kept.

    ``key_source`` (default: ``records``) supplies the distinct values to
    match; pass the raw records when ``records`` carries earlier joins, so the
    key pass does not recompute them.
    """
    k, typed = "_edu_key", "_edu_typed"
    exact = F.broadcast(exact_rules(rules).select(
        F.col("clave").alias(k), F.col("nivel").alias("_edu_exact")))
    values = folded_values(key_source if key_source is not None else records, column, typed, k, lower_match_key)
    open_keys = (values.select(k).filter(F.col(k) != "").distinct()
                 .join(exact.select(k), on=k, how="left_anti"))
    mapping = longest_substring_join(open_keys, rules, key=k).select(k, "nivel", "metodo", "score")
    if fuzzy:
        rest = open_keys.distinct().join(mapping.select(k), on=k, how="left_anti")
        mapping = mapping.unionByName(fuzzy_level_join(rest, rules, key=k, threshold=threshold))
    found_exact = F.col("_edu_exact").isNotNull()
    found = (values.join(exact, k, "left").join(mapping, k, "left").select(
        typed, F.when(found_exact, F.col("_edu_exact")).otherwise(F.col("nivel")).alias("_edu_lvl"),
        F.when(found_exact, F.lit(EXACT)).otherwise(F.col("metodo")).alias("_edu_met"),
        F.when(found_exact, F.lit(100.0)).otherwise(F.col("score")).alias("_edu_sc"))
        .filter(F.col("_edu_met").isNotNull()))
    joined = attach_mapping(records.withColumn(typed, F.col(column).cast("string")), found, typed, (typed, "_edu_lvl", "_edu_met"))
    return joined.withColumns({
        LEVEL_COL: F.col("_edu_lvl"),
        METHOD_COL: F.coalesce(F.col("_edu_met"), F.lit(MISS)),
        SCORE_COL: F.coalesce(F.col("_edu_sc"), F.lit(0.0)),
    }).drop(typed, "_edu_lvl", "_edu_met", "_edu_sc")


def education_summary(standardized: DataFrame) -> DataFrame:
    """Record counts per (level, method) with a non-null level, largest first."""
    return (standardized.filter(F.col(LEVEL_COL).isNotNull())
            .groupBy(LEVEL_COL, METHOD_COL).agg(F.count(F.lit(1)).alias("registros"))
            .orderBy(F.col("registros").desc(), F.col(LEVEL_COL), F.col(METHOD_COL)))
