"""One function of ``(spark, base)`` per operator; ``base`` is a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalign.llm import (
    byte_pairs,
    mixing,
    passages,
    quality_model,
    quality_rules,
    secrets,
    simhash,
    token_files,
    toxicity,
    urls,
    vectors,
)
from catalign.sources.tables import read_table

#: Host, path and verdict of the rules that pages are judged by.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, 2 bits."""
    return simhash.near_duplicates(read_table(spark, base, "documents"), shingle=3, bits=2)


def vector_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of vectors with the same label and a cosine of 0.93 or more."""
    return vectors.near_duplicates(read_table(spark, base, "embeddings"), threshold=0.93)


def quality_rules_report(spark: SparkSession, base: str) -> DataFrame:
    """Rule figures and verdict of every document."""
    return quality_rules.judge(read_table(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words taken from every document when sources are mixed by weight to 150% of the corpus."""
    return mixing.mix(read_table(spark, base, "documents"), weights=(5, 2, 1), share=1.5, most=2)


def repeated_passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return passages.removal_report(read_table(spark, base, "documents"), window=50)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every page's URL under ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(read_table(spark, base, "pages"), rules)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a third of the labels, by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return quality_model.score(read_table(spark, base, "documents"), read_table(spark, base, "labels"), held_out)


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Where every document's tokens lie in files written from the corpus, with their checksum."""
    return token_files.token_index(read_table(spark, base, "documents"))


def byte_pair_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_pairs.round_trip(read_table(spark, base, "documents"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return toxicity.score(read_table(spark, base, "documents"), read_table(spark, base, "labels"), held_out)


def secret_scan(spark: SparkSession, base: str) -> DataFrame:
    """Keys, tokens and strings too random for text, in every document."""
    return secrets.find(read_table(spark, base, "documents"))
