"""From raw documents to a tokenized training mix, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalign.llm import byte_pairs, mixing, passages, quality_model, simhash
from catalign.llm.tables import write_and_reread
from catalign.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_model.keep_good(docs, read_table(spark, base, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    return simhash.keep_one_of_each(docs, shingle=3, bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    return passages.without_repeats(docs, window=50)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), share=1.5, most=2)


def encode_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return byte_pairs.encoded(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``; each starts from what the one before has written."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
