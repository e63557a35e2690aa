"""Runnable jobs over a folder of input tables.

Each function takes ``(spark, base)``, where ``base`` holds the raw tables as
Parquet (``seeker_records``, ``occupation_sheet``, ``gazetteer_sheet``,
``text_vectors``, ``schooling_rules``, ``place_aliases``), and returns a
DataFrame. Jobs that write deliverables put them under
:func:`catalign.session.output_root`, in a folder named after the job.

Operator-level jobs apply one step to the raw records exactly as typed;
the whole-job variants first turn missing-value tokens into NULL.
"""

from __future__ import annotations

from dataclasses import replace
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalign.functions.text import clean_text as fold_title
from catalign.functions.text import lower_match_key as fold_lower
from catalign.functions.text import parent_code as parent_of
from catalign.functions.text import upper_match_key as fold_upper
from catalign.functions.values import (age_band as band_of, coerce_numeric as number_of,
                                       missing_tokens_to_null as null_tokens, percent,
                                       percent_label)
from catalign.operators import education as edu
from catalign.operators import municipality as mun
from catalign.operators import occupation as occ
from catalign.operators.embedding import (catalog_embedding_table as refresh_vectors,
                                          embed_text_column as embed_column,
                                          hashed_trigram_encoder)
from catalign.plans import curation, profiling, quality
from catalign.plans.standardize import Inputs, Options, run_metrics, run_standardization, standardize
from catalign.session import job_folder, scratch_path
from catalign.sinks import writers
from catalign.sinks.workbooks import write_workbooks as write_xlsx
from catalign.sources import catalogs
from catalign.sources.filesystem import remove_own
from catalign.sources.snapshots import read_latest
from catalign.sources.tables import (GAZETTEER_SHEET, OCCUPATION_SHEET, PLACE_ALIASES, RECORDS,
                                     SCHOOLING_RULES, TEXT_VECTORS, read_table)

TRIGRAM_ENCODER_ID = "trigram-32"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def inputs(spark: SparkSession, base: str) -> Inputs:
    return Inputs(_t(spark, base, RECORDS), _t(spark, base, OCCUPATION_SHEET),
                  _t(spark, base, GAZETTEER_SHEET), _t(spark, base, TEXT_VECTORS),
                  _t(spark, base, SCHOOLING_RULES), _t(spark, base, PLACE_ALIASES))


OCC_RAW, MUN_RAW, EDU_RAW = "ocupacion", "municipio", "nivel_escolaridad"


def standardized_table(spark: SparkSession, base: str, *columns: str, fuzzy: bool = False) -> DataFrame:
    """The standardized records (no deliverables written).

    With ``columns`` of the records given, only those are standardized; matching a
    column is skipped when it isn't among them.
    """
    given = inputs(spark, base)
    return standardize(replace(given, records=given.records.select(*columns or "*")), Options(fuzzy=fuzzy))


# --- scalar folding and coercion ------------------------------------------------

def clean_text(spark: SparkSession, base: str) -> DataFrame:
    r = _t(spark, base, RECORDS)
    return r.select("ID", "ocupacion", fold_title("ocupacion").alias("limpio"))


def written_table(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """``standardized_table``, written once and read back, for jobs that read it more than once."""
    path = scratch_path(spark, "standardized")
    standardized_table(spark, base, *columns).write.parquet(path)
    return spark.read.parquet(path)


def upper_match_key(spark: SparkSession, base: str) -> DataFrame:
    r = _t(spark, base, RECORDS)
    return r.select("ID", "municipio", fold_upper("municipio").alias("clave"))


def lower_match_key(spark: SparkSession, base: str) -> DataFrame:
    r = _t(spark, base, RECORDS)
    return r.select("ID", "nivel_escolaridad", fold_lower("nivel_escolaridad").alias("clave"))


def missing_tokens_to_null(spark: SparkSession, base: str) -> DataFrame:
    return null_tokens(_t(spark, base, RECORDS))


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    r = _t(spark, base, RECORDS)
    return r.select("ID", "edad", number_of("edad").alias("edad_num"))


def age_band(spark: SparkSession, base: str) -> DataFrame:
    return coerce_numeric(spark, base).withColumn("rango_edad", band_of("edad_num"))


def age_band_distribution(spark: SparkSession, base: str) -> DataFrame:
    return profiling.age_band_distribution(age_band(spark, base))


def percent_of_total(spark: SparkSession, base: str) -> DataFrame:
    r = _t(spark, base, RECORDS)
    groups = r.groupBy("genero").agg(F.count(F.lit(1)).alias("registros"))
    pct = percent(F.col("registros"), F.col("_total"))
    return (groups.withColumn("_total", F.sum("registros").over(Window.partitionBy())).select("genero", "registros", pct.alias("pct"))
            .withColumn("etiqueta", percent_label("pct"))
            .orderBy(F.col("registros").desc(), F.col("genero")))


def parent_code(spark: SparkSession, base: str) -> DataFrame:
    s = _t(spark, base, OCCUPATION_SHEET)
    return s.select("fila", F.col("codigo_denominacion").alias("codigo"),
                    parent_of("codigo_denominacion").alias("codigo_padre"))


def pair_label(spark: SparkSession, base: str) -> DataFrame:
    return profiling.pair_labels(standardized_table(spark, base, MUN_RAW, OCC_RAW))


# --- catalogs ---------------------------------------------------------------------

def filter_leaf_codes(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.filter_leaf_codes(_t(spark, base, OCCUPATION_SHEET))


def build_occupation_catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.build_occupation_catalog(_t(spark, base, OCCUPATION_SHEET))


def filter_municipal_seats(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.filter_municipal_seats(_t(spark, base, GAZETTEER_SHEET))


def dedupe_keep_first(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.dedupe_keep_first(catalogs.filter_municipal_seats(_t(spark, base, GAZETTEER_SHEET)))


def build_municipality_catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.build_municipality_catalog(_t(spark, base, GAZETTEER_SHEET))


# --- municipality -------------------------------------------------------------------

def _mun_catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.build_municipality_catalog(_t(spark, base, GAZETTEER_SHEET))


def alias_rewrite(spark: SparkSession, base: str) -> DataFrame:
    out = mun.alias_rewrite(_t(spark, base, RECORDS), _t(spark, base, PLACE_ALIASES))
    return out.select("ID", "municipio", "clave", "clave_final", "por_alias")


def exact_catalog_join(spark: SparkSession, base: str) -> DataFrame:
    keys = alias_rewrite(spark, base).select("clave_final")
    return mun.exact_catalog_join(keys, _mun_catalog(spark, base))


def fuzzy_best_join(spark: SparkSession, base: str) -> DataFrame:
    """Fuzzy tier over the keys left unresolved by the alias and exact tiers."""
    keys = alias_rewrite(spark, base).select("clave_final").filter(F.col("clave_final") != "")
    found = exact_catalog_join(spark, base).select("clave_final")
    open_keys = keys.distinct().join(found, "clave_final", "left_anti")
    return mun.fuzzy_best_join(open_keys, _mun_catalog(spark, base))


def fuzzy_municipality_names(spark: SparkSession, base: str) -> DataFrame:
    """The fuzzy tier of the whole job: as ``fuzzy_best_join``, with missing-value tokens as NULL."""
    catalog = _mun_catalog(spark, base)
    keys = (mun.alias_rewrite(null_tokens(_t(spark, base, RECORDS)), _t(spark, base, PLACE_ALIASES))
            .select("clave_final").filter(F.col("clave_final") != "").distinct())
    found = mun.exact_catalog_join(keys, catalog).select("clave_final")
    return mun.fuzzy_best_join(keys.join(found, "clave_final", "left_anti"), catalog).drop("ord")


_MUN_COLUMNS = ("ID", "municipio", "divipola_codigo_municipio", "divipola_nombre_municipio",
                "divipola_codigo_departamento", "divipola_nombre_departamento", "longitud",
                "latitud", "divipola_metodo", "divipola_score")


def standardize_municipality(spark: SparkSession, base: str) -> DataFrame:
    out = mun.standardize_municipality(_t(spark, base, RECORDS), _mun_catalog(spark, base),
                                       _t(spark, base, PLACE_ALIASES), fuzzy=True)
    return out.select(*_MUN_COLUMNS)


def standardize_municipality_no_fuzzy(spark: SparkSession, base: str) -> DataFrame:
    out = mun.standardize_municipality(_t(spark, base, RECORDS), _mun_catalog(spark, base),
                                       _t(spark, base, PLACE_ALIASES), fuzzy=False)
    return out.select(*_MUN_COLUMNS)


def method_distribution(spark: SparkSession, base: str) -> DataFrame:
    return quality.method_distribution(standardized_table(spark, base, MUN_RAW))


# --- education ------------------------------------------------------------------------

def _edu_keys(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, RECORDS).select(fold_lower("nivel_escolaridad").alias("clave"))


def synonym_lookup(spark: SparkSession, base: str) -> DataFrame:
    return edu.synonym_lookup(_edu_keys(spark, base), _t(spark, base, SCHOOLING_RULES))


def longest_substring_join(spark: SparkSession, base: str) -> DataFrame:
    rules = _t(spark, base, SCHOOLING_RULES)
    keys = _edu_keys(spark, base).filter(F.col("clave") != "").distinct()
    open_keys = keys.join(edu.synonym_lookup(keys, rules).select("clave"), "clave", "left_anti")
    return edu.longest_substring_join(open_keys, rules)


def fuzzy_level_join(spark: SparkSession, base: str) -> DataFrame:
    """Fuzzy tier over the keys left unresolved by the exact and substring tiers."""
    rules = _t(spark, base, SCHOOLING_RULES)
    keys = _edu_keys(spark, base).filter(F.col("clave") != "").distinct()
    resolved = edu.synonym_lookup(keys, rules).select("clave").unionByName(
        edu.longest_substring_join(keys, rules).select("clave"))
    return edu.fuzzy_level_join(keys.join(resolved, "clave", "left_anti"), rules)


_EDU_COLUMNS = ("ID", "nivel_escolaridad", "nivel_educativo_norm", "nivel_educativo_metodo",
                "nivel_educativo_score")


def standardize_education(spark: SparkSession, base: str) -> DataFrame:
    out = edu.standardize_education(_t(spark, base, RECORDS), _t(spark, base, SCHOOLING_RULES), fuzzy=True)
    return out.select(*_EDU_COLUMNS)


def standardize_education_no_fuzzy(spark: SparkSession, base: str) -> DataFrame:
    out = edu.standardize_education(_t(spark, base, RECORDS), _t(spark, base, SCHOOLING_RULES), fuzzy=False)
    return out.select(*_EDU_COLUMNS)


def education_summary(spark: SparkSession, base: str) -> DataFrame:
    rows = edu.standardize_education(_t(spark, base, RECORDS).select("nivel_escolaridad"),
                                     _t(spark, base, SCHOOLING_RULES), fuzzy=False)
    return edu.education_summary(rows)


# --- occupation -----------------------------------------------------------------------

_OCC_COLUMNS = ("ID", "ocupacion", "cuoc_similitud", "cuoc_imputado", "cuoc_codigo_denominacion",
                "cuoc_nombre_denominacion", "cuoc_codigo_ocupacion", "cuoc_nombre_ocupacion",
                "cuoc_area_cualificacion")


def standardize_occupation(spark: SparkSession, base: str) -> DataFrame:
    out = occ.standardize_occupation(
        _t(spark, base, RECORDS), catalogs.build_occupation_catalog(_t(spark, base, OCCUPATION_SHEET)),
        _t(spark, base, TEXT_VECTORS))
    return out.select(*_OCC_COLUMNS)


def embed_text_column(spark: SparkSession, base: str) -> DataFrame:
    return embed_column(_t(spark, base, RECORDS), "ocupacion", TRIGRAM_ENCODER_ID,
                        hashed_trigram_encoder(32))


def catalog_embedding_table(spark: SparkSession, base: str, encoder_id: str = "enc-a") -> DataFrame:
    """Add the catalog titles that ``encoder_id`` has no vector for, with the offline
    encoder, to the vector table kept for ``base``."""
    target = job_folder(spark, "catalog_embedding_table") + f"/vectores_{crc32(base.encode()):08x}"
    return refresh_vectors(_t(spark, base, TEXT_VECTORS),
                           catalogs.build_occupation_catalog(_t(spark, base, OCCUPATION_SHEET)),
                           encoder_id, hashed_trigram_encoder(32), target)


# --- whole job and its deliverables ----------------------------------------------------

def standardize_records(spark: SparkSession, base: str) -> DataFrame:
    return run_standardization(spark, inputs(spark, base), job_folder(spark, "standardize_records"),
                               Options(fuzzy=True))


def standardize_records_no_fuzzy(spark: SparkSession, base: str) -> DataFrame:
    return run_standardization(spark, inputs(spark, base),
                               job_folder(spark, "standardize_records_no_fuzzy"), Options(fuzzy=False))


def apply_standard_values(spark: SparkSession, base: str) -> DataFrame:
    recs = null_tokens(_t(spark, base, RECORDS))
    matched = occ.standardize_occupation(
        recs, catalogs.build_occupation_catalog(_t(spark, base, OCCUPATION_SHEET)), _t(spark, base, TEXT_VECTORS))
    matched = edu.standardize_education(matched, _t(spark, base, SCHOOLING_RULES), fuzzy=False)
    from catalign.plans.standardize import apply_standard_values as apply
    out = apply(matched, Options(keep_raw=True))
    return out.select("ID", "ocupacion_raw", "ocupacion", "nivel_escolaridad_raw", "nivel_escolaridad",
                      "municipio")


def analysis_projection(spark: SparkSession, base: str) -> DataFrame:
    return writers.analysis_projection(standardized_table(spark, base))


def unmatched_review_queue(spark: SparkSession, base: str) -> DataFrame:
    return quality.unmatched_review_queue(standardized_table(spark, base))


def write_audit_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return writers.write_audit_snapshot(standardized_table(spark, base),
                                        job_folder(spark, "write_audit_snapshot"), stamp=writers.run_stamp())


def write_analysis_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return writers.write_analysis_snapshot(standardized_table(spark, base),
                                           job_folder(spark, "write_analysis_snapshot"),
                                           stamp=writers.run_stamp())


def publish_current(spark: SparkSession, base: str) -> DataFrame:
    return writers.publish_current(standardized_table(spark, base), job_folder(spark, "publish_current"))


def write_csv(spark: SparkSession, base: str) -> DataFrame:
    return writers.write_csv(_t(spark, base, RECORDS), job_folder(spark, "write_csv"), "registros",
                             stamp=writers.run_stamp())


def write_parquet(spark: SparkSession, base: str) -> DataFrame:
    return writers.write_parquet(_t(spark, base, RECORDS), job_folder(spark, "write_parquet"), "registros",
                                 stamp=writers.run_stamp())


def write_workbooks(spark: SparkSession, base: str) -> DataFrame:
    folder = job_folder(spark, "write_workbooks") + f"/libros_{writers.run_stamp()}"
    return write_xlsx(_t(spark, base, RECORDS), folder, "datos_completos")


def write_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return writers.write_quality_report(written_table(spark, base),
                                        job_folder(spark, "write_quality_report"), stamp=writers.run_stamp())


def write_run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Standardize the records (written once, so the wall time covers the
    matching work), then save the run's metrics row as JSON."""
    import time
    started = time.monotonic()
    folder = job_folder(spark, "write_run_metrics")
    stamp = writers.run_stamp()
    written = writers.write_parquet(standardized_table(spark, base), folder, "estandarizado", stamp=stamp)
    table = spark.read.parquet(written.first()["ruta"])
    metrics = run_metrics(_t(spark, base, RECORDS), table, stamp, time.monotonic() - started)
    return writers.write_run_metrics(metrics, folder)


# --- quality KPIs and summaries ---------------------------------------------------------

def kpi_occupation_match_rate(spark: SparkSession, base: str) -> DataFrame:
    return quality.kpi_occupation_match_rate(standardized_table(spark, base, OCC_RAW))


def kpi_category_reduction(spark: SparkSession, base: str) -> DataFrame:
    return quality.kpi_category_reduction(null_tokens(_t(spark, base, RECORDS)), standardized_table(spark, base, OCC_RAW))


def kpi_municipality_rate(spark: SparkSession, base: str) -> DataFrame:
    return quality.kpi_municipality_rate(standardized_table(spark, base, MUN_RAW))


def kpi_education_rate(spark: SparkSession, base: str) -> DataFrame:
    return quality.kpi_education_rate(standardized_table(spark, base, EDU_RAW))


def quality_kpis(spark: SparkSession, base: str) -> DataFrame:
    return quality.quality_kpis(null_tokens(_t(spark, base, RECORDS)), standardized_table(spark, base))


def quality_kpis_with_fuzzy(spark: SparkSession, base: str) -> DataFrame:
    """The four KPIs of the whole job with the fuzzy tiers on."""
    return quality.quality_kpis(null_tokens(_t(spark, base, RECORDS)), standardized_table(spark, base, fuzzy=True))


def matching_worklist(spark: SparkSession, base: str) -> DataFrame:
    """Typed values that curators should look at: unmatched, or matched only loosely."""
    return curation.matching_worklist(standardize(inputs(spark, base), Options(fuzzy=True, keep_raw=True)))


def recover_buried_titles(spark: SparkSession, base: str) -> DataFrame:
    """Catalog titles that stand inside typed titles without a match."""
    return curation.recover_buried_titles(
        null_tokens(_t(spark, base, RECORDS)), catalogs.build_occupation_catalog(_t(spark, base, OCCUPATION_SHEET)),
        _t(spark, base, TEXT_VECTORS))


def similarity_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.similarity_summary(standardized_table(spark, base, OCC_RAW))


def occupation_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.occupation_summary(standardized_table(spark, base, OCC_RAW))


def municipality_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.municipality_summary(standardized_table(spark, base, MUN_RAW))


# --- descriptive analyses -----------------------------------------------------------------

def occupation_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return profiling.occupation_frequencies(standardized_table(spark, base, OCC_RAW))


def top_occupations(spark: SparkSession, base: str) -> DataFrame:
    return profiling.top_occupations(standardized_table(spark, base, OCC_RAW))


def top_occupations_share(spark: SparkSession, base: str) -> DataFrame:
    return profiling.top_occupations_share(standardized_table(spark, base, OCC_RAW))


def top_municipality_occupation(spark: SparkSession, base: str) -> DataFrame:
    return profiling.top_municipality_occupation(standardized_table(spark, base, MUN_RAW, OCC_RAW))


def top_n_semi_join(spark: SparkSession, base: str) -> DataFrame:
    rows = profiling.top_n_semi_join(written_table(spark, base, "ID", MUN_RAW, EDU_RAW))
    return rows.select("ID", profiling.MUN, profiling.LEVEL)


def education_heterogeneity(spark: SparkSession, base: str) -> DataFrame:
    return profiling.education_heterogeneity(standardized_table(spark, base, OCC_RAW, EDU_RAW))


def area_distribution(spark: SparkSession, base: str) -> DataFrame:
    return profiling.area_distribution(standardized_table(spark, base, OCC_RAW))


def dataset_overview(spark: SparkSession, base: str) -> DataFrame:
    return profiling.dataset_overview(standardized_table(spark, base, OCC_RAW, MUN_RAW, EDU_RAW))


def official_levels(spark: SparkSession, base: str) -> list[str]:
    """The official education levels in their order (a bounded rule table)."""
    rules = _t(spark, base, SCHOOLING_RULES)
    rows = (rules.groupBy("nivel").agg(F.min("nivel_orden").alias("o"))
            .orderBy("o", "nivel").collect())
    return [r["nivel"] for r in rows]


def education_by_age(spark: SparkSession, base: str) -> DataFrame:
    return profiling.education_by_age(standardized_table(spark, base, EDU_RAW, "edad"), official_levels(spark, base))


def education_by_municipality(spark: SparkSession, base: str) -> DataFrame:
    return profiling.education_by_top(standardized_table(spark, base, MUN_RAW, EDU_RAW), profiling.MUN,
                                      official_levels(spark, base))


def education_by_occupation(spark: SparkSession, base: str) -> DataFrame:
    return profiling.education_by_top(standardized_table(spark, base, OCC_RAW, EDU_RAW), profiling.OCC,
                                      official_levels(spark, base))


def seeker_cube(spark: SparkSession, base: str) -> DataFrame:
    """Records and job seekers by department, area, education level and age band, with all subtotals."""
    return profiling.seeker_cube(standardized_table(spark, base, "ID", OCC_RAW, MUN_RAW, EDU_RAW, "edad"))


def profile_standardized_table(spark: SparkSession, base: str) -> DataFrame:
    """Run the standardization job, then load its latest published table and
    metrics and write every descriptive analysis as a result table."""
    out = job_folder(spark, "profile_standardized_table")
    run_standardization(spark, inputs(spark, base), out, Options(fuzzy=False))
    return profile_published(spark, out, official_levels(spark, base))


def profile_published(spark: SparkSession, folder: str, levels: list[str]) -> DataFrame:
    """Write each descriptive analysis of the latest published table under
    ``<folder>/analisis_<stamp>``; returns ``tabla, registros``. The table is read once."""
    snap = read_latest(spark, folder)
    target = f"{folder.rstrip('/')}/analisis_{writers.run_stamp()}"
    counted = scratch_path(spark, "counts")
    profiling.grouped_counts(snap.table).write.parquet(counted)
    analyses = profiling.all_analyses(spark.read.parquet(counted), levels)
    if snap.metrics is not None:
        analyses["metricas"] = snap.metrics
    written = [(name, writers.write_parquet(frame, target, name).first()["registros"]) for name, frame in analyses.items()]
    remove_own(spark, counted)
    return spark.createDataFrame(written, "tabla string, registros bigint")
