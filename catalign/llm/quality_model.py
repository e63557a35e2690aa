"""A quality score for documents from figures about their text.

Boosted trees learn the score from labelled documents, at most ``MOST_TRAINED`` of
them, chosen by a hash of their id. Only the text's own figures go into a score.

A null text scores like an empty one. Labels that are null are left out; without
labels of both kinds every score is the same. Rows that repeat an id repeat in the
result; other columns are ignored or pass through; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalign.llm import boosting
from catalign.llm.tables import hash_sample, utf8, words, write_and_reread

MOST_TRAINED = 20_000
_KINDS = [range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1), range(ord("0"), ord("9") + 1), b" \t", b"\n",
          b".,;:", b"!?", b"#*$%&", b"|<>{}[]=/\\", b"'\"()-_@+~^`", range(128, 192), range(192, 256)]
_KIND = np.zeros((256, len(_KINDS)))
for _k, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes), _k] = 1


def figures(text: bytes | None) -> np.ndarray:
    """Sizes, the share of each kind of character, and how much words and lines vary."""
    text = text or b""
    tokens = words(text)
    n, chars = max(1, len(tokens)), max(1, len(text))
    lines = text.split(b"\n")
    times = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    seen = times[times > 0] / chars
    distinct = set(tokens)
    return np.array([
        np.log1p(len(tokens)), sum(map(len, tokens)) / n, max(map(len, tokens), default=0), len(distinct) / n,
        len(distinct) / np.sqrt(n), sum(a == b for a, b in pairwise(tokens)) / n,
        len(set(lines)) / len(lines), len(text) / len(lines), -(seen * np.log(seen)).sum(), *(times @ _KIND / chars)])


def document_figures(docs: DataFrame) -> DataFrame:
    """``(doc_id, figures)``"""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [figures(t).tolist() for t in utf8(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "figures"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, figures array<double>")


def train(documents: DataFrame, labels: DataFrame, label: str = "quality") -> Broadcast:
    """Trees fitted to labelled rows; ``documents`` has ``doc_id`` and ``figures``."""
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("_label")).dropna()
    sample = hash_sample(documents.join(known, F.col("doc_id") == F.col("_id")).select("doc_id", "figures", "_label"),
                         "doc_id", MOST_TRAINED).toArrow()
    y = sample["_label"].to_numpy()
    x = sample["figures"].combine_chunks().flatten().to_numpy().reshape(len(y), -1) if len(y) else np.zeros((0, 1))
    return documents.sparkSession.sparkContext.broadcast(boosting.fit(x, y))


def score(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``; labels of rows for which ``held_out`` is true aren't used."""
    documents = write_and_reread(document_figures(docs), "document-figures")
    model = train(documents.where(~held_out), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            yield pa.record_batch([batch.column(0), model.value.probability(x)], ["doc_id", "score"])

    return documents.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more, learnt from all labels. Texts are not shuffled."""
    some = hash_sample(labels.where("quality is not null").select(F.col("doc_id").alias("_id")).distinct(), "_id", MOST_TRAINED)
    trained = document_figures(docs.join(F.broadcast(some), docs["doc_id"] == some["_id"], "left_semi"))
    model = train(write_and_reread(trained, "document-figures"), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([figures(t) for t in utf8(batch.column("text"))])
            yield batch.filter(pa.array(model.value.probability(x) >= 0.5)) if len(batch) else batch

    return docs.mapInArrow(run, docs.schema)
