"""Batch text encoding on executors and the stored catalog vector table.

An *encoder* is a factory: a zero-argument callable returning a function from a
list of texts to a ``(n, width)`` array. The factory runs once per Python
worker (the model is cached in the worker), and only distinct cleaned texts are
encoded, batched through Arrow.

``hashed_trigram_encoder`` is a deterministic offline encoder (hashed character
trigrams, unit length). It is lexical, not semantic: it makes spelling variants
close, not synonyms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalign.functions.text import clean_text
from catalign.sources.filesystem import hadoop_fs

Encoder = Callable[[list[str]], np.ndarray]
EncoderFactory = Callable[[], Encoder]

_WORKER_MODELS: dict[str, Encoder] = {}


def hashed_trigram_encoder(width: int = 32) -> EncoderFactory:
    """Factory of a hashed character-trigram encoder of ``width`` dimensions."""

    def build() -> Encoder:
        def encode(texts: list[str]) -> np.ndarray:
            out = np.zeros((len(texts), width), dtype=np.float32)
            for i, t in enumerate(texts):
                padded = f"  {t or ''} "
                for j in range(len(padded) - 2):
                    h = hashlib.md5(padded[j:j + 3].encode("utf-8")).digest()
                    bucket = int.from_bytes(h[:4], "little") % width
                    out[i, bucket] += 1.0 if h[4] & 1 else -1.0
                n = float(np.linalg.norm(out[i]))
                if n > 0:
                    out[i] /= n
            return out
        return encode

    return build


def _model(encoder_id: str, factory: EncoderFactory) -> Encoder:
    model = _WORKER_MODELS.get(encoder_id)
    if model is None:
        model = factory()
        _WORKER_MODELS[encoder_id] = model
    return model


def encode_texts(texts: DataFrame, column: str, encoder_id: str, factory: EncoderFactory,
                 batch_rows: int = 1024) -> DataFrame:
    """``encoder_id, texto, vector`` for every row of ``texts[column]``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(encoder_id, factory)
        for pdf in batches:
            values = pdf[column].tolist()
            for start in range(0, len(values), batch_rows):
                chunk = values[start:start + batch_rows]
                vecs = np.asarray(model(chunk), dtype=np.float32)
                yield pd.DataFrame({
                    "encoder_id": [encoder_id] * len(chunk),
                    "texto": chunk,
                    "vector": [v.tolist() for v in vecs],
                })

    schema = "encoder_id string, texto string, vector array<float>"
    return texts.select(column).mapInPandas(run, schema)


def _spread(texts: DataFrame) -> DataFrame:
    """Deal texts to several tasks per core: they are few bytes but costly to encode,
    and adaptive execution would merge them into one task by size."""
    return texts.repartition(2 * texts.sparkSession.sparkContext.defaultParallelism, *texts.columns)


def embed_text_column(df: DataFrame, column: str, encoder_id: str,
                      factory: EncoderFactory) -> DataFrame:
    """One vector per distinct ``clean_text`` form of ``column`` (the empty text
    included); no text is encoded twice."""
    distinct = df.select(clean_text(column).alias("texto")).distinct()
    return encode_texts(_spread(distinct), "texto", encoder_id, factory)


def read_vector_table(spark: SparkSession, path: str) -> DataFrame:
    """``encoder_id, texto, vector`` of a stored vector table; no rows where there is none yet."""
    schema = "texto string, vector array<float>, encoder_id string"
    fs, p, _ = hadoop_fs(spark, path)
    table = spark.read.schema(schema).parquet(path) if fs.exists(p) else spark.createDataFrame([], schema)
    return table.select("encoder_id", "texto", "vector")


def _append(rows: DataFrame, path: str) -> None:
    if not rows.isEmpty():
        rows.write.mode("append").partitionBy("encoder_id").parquet(path)


def catalog_embedding_table(stored: DataFrame, catalog: DataFrame, encoder_id: str,
                            factory: EncoderFactory, path: str,
                            title: str = "nombre_denominacion") -> DataFrame:
    """Bring the vector table at ``path`` up to date for one encoder and return it.

    The table has one folder per encoder and is only appended to: by rows of
    ``stored`` that it doesn't have, and by a row per distinct cleaned catalog title
    without a vector of ``encoder_id``. Only those titles are encoded. With nothing
    to add, nothing is encoded or written.
    """
    spark = catalog.sparkSession
    have = read_vector_table(spark, path).select("encoder_id", "texto")
    _append(stored.select("encoder_id", "texto", "vector").join(have, ["encoder_id", "texto"], "left_anti"), path)
    table = read_vector_table(spark, path)
    titles = catalog.select(clean_text(title).alias("texto")).distinct()
    missing = titles.join(table.filter(F.col("encoder_id") == encoder_id), "texto", "left_anti")
    if missing.isEmpty():
        return table
    fresh = encode_texts(_spread(missing), "texto", encoder_id, factory)
    fresh.write.mode("append").partitionBy("encoder_id").parquet(path)
    return read_vector_table(spark, path)
