"""A toxicity score for documents from compression distances.

Two zstandard dictionaries are trained: one on ordinary text, and one that adds
what toxic text alone repeats, in ever different surroundings. Short windows of a
document are compressed with both. A window that the toxic dictionary makes
shorter holds something toxic; ordinary words come out the same length. A
document's gain is the sum over its most telling windows, and a calibrated
threshold on it gives the score. Windows have several words or one, whichever errs
less on the labelled documents: single words tell more where toxic words vary.

Dictionaries and threshold are learnt from at most ``MOST_TOXIC`` and
``MOST_ORDINARY`` labelled documents of at most ``MOST_BYTES`` each, chosen by a hash
of their id. Every whole text is scored. A null text scores like an empty one.
Labels that are null are left out; without toxic examples every score is low. Rows
that repeat an id repeat in the result; other columns are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalign.llm.tables import hash_sample, utf8, words, write_and_reread

MOST_TOXIC = 2000
MOST_ORDINARY = 4000
MOST_BYTES = 20_000
WINDOW_WORDS = (8, 1)
FRAME = b"0123456789-9876543210_ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DICTIONARY_BYTES = 48 * 1024
MOST_OWN_WORDS = 2000
LEAST_PLACES = 8
START_CHARS = 5


def train_dictionary(texts: list[bytes]) -> bytes:
    """Dictionary content that covers what the texts repeat; of few texts, the texts themselves."""
    pieces = [t[i:i + 200] for t in texts for i in range(0, len(t), 200)]
    if sum(map(len, pieces)) < 20 * DICTIONARY_BYTES:
        return b" ".join(texts)[-DICTIONARY_BYTES:]
    return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()


class Gauge:
    """How many bytes the toxic dictionary saves on a text's most telling windows."""

    def __init__(self, ordinary: bytes, toxic: bytes, width: int):
        self.width = width
        # A single word is too short to be compressed; in a frame that both dictionaries know, it is.
        self.frame = FRAME if width == 1 else b""
        self.plain, self.toxic = self._compressor(ordinary), self._compressor(ordinary + toxic)

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        match, strategy = (4, zstandard.STRATEGY_BTOPT) if self.width == 1 else (5, zstandard.STRATEGY_FAST)
        return zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                content + self.frame or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=zstandard.ZstdCompressionParameters.from_level(
                3, min_match=match, strategy=strategy, write_content_size=0, write_checksum=0, write_dict_id=0))

    def gain(self, text: bytes | None) -> int:
        tokens, total, width = words(text and text.lower()), 0, self.width
        plain, toxic, before = self.plain.compress, self.toxic.compress, self.frame + b" "
        for start in (0, -width // 2) if width > 1 else (0,):
            best = second = 0
            for i in range(start, len(tokens), width):
                window = before + b" ".join(tokens[max(0, i):i + width]) + b" "
                saved = len(plain(window)) - len(toxic(window))
                if saved > second:
                    best, second = max(best, saved), min(best, saved)
            total += best + second
        return total


def calibrate(gains: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The threshold that errs least on labelled gains, and the scale that makes its scores fit best."""
    if not toxic.any():
        return float(gains.max(initial=0) + 8), 1.0
    cuts = np.unique(gains) - 0.5
    wrong = [np.count_nonzero((gains > c) != toxic) for c in cuts]
    cut = cuts[int(np.argmin(wrong))]
    def loss(scale: float) -> float:
        return float(np.logaddexp(0, np.where(toxic, cut - gains, gains - cut) / scale).sum())
    return float(cut), min((0.5, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)


def _own_words(sample: DataFrame) -> bytes:
    """Words of toxic texts whose beginning has many places there, and over 20 times as many per text as in ordinary ones.

    A place is a word with the word before it, so copied passages count once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column(0), utf8(batch.column(1)), strict=True):
                tokens = words(text and text.lower())
                pairs = list(set(zip([b"", *tokens], tokens, strict=False)))
                yield pa.record_batch([pa.array([toxic.as_py()] * len(pairs), pa.bool_()),
                                       pa.array([a for a, _ in pairs], pa.binary()).cast(pa.string()),
                                       pa.array([b for _, b in pairs], pa.binary()).cast(pa.string())],
                                      ["toxic", "before", "word"])

    places = sample.select("toxic", "text").mapInArrow(run, "toxic boolean, before string, word string").distinct()
    words_at = places.groupBy("word").agg(F.count(F.when(F.col("toxic"), 1)).alias("n"),
                                          F.count(F.when(~F.col("toxic"), 1)).alias("ordinary"))
    words_at = words_at.withColumn("start", F.substring("word", 1, START_CHARS))
    texts = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    per_text = F.col("ordinary") * (texts.get(True, 0) / texts.get(False, 1))
    starts = (words_at.groupBy("start").agg(F.sum("n").alias("all"), F.sum("ordinary").alias("ordinary"))
              .where((F.col("all") >= LEAST_PLACES) & (F.col("all") > 20 * per_text)).select("start"))
    own = (words_at.where("n > 0").join(starts, "start").orderBy(F.desc("n"), "word").select("word")
           .limit(MOST_OWN_WORDS).collect())
    return b"".join(f" {r.word} ".encode() for r in reversed(own))


def score(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``; labels of rows for which ``held_out`` is true aren't used."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.where(~held_out & F.col("toxic").isNotNull()).select(
        F.col("doc_id").alias("_id"), (F.col("toxic") > 0).alias("toxic")).distinct()
    some = [hash_sample(known.where(kind), "_id", most)
            for kind, most in (("toxic", MOST_TOXIC), ("not toxic", MOST_ORDINARY))]
    sample = write_and_reread(
        docs.where(F.octet_length("text") <= MOST_BYTES)
        .join(F.broadcast(some[0].union(some[1])), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "toxic"),
        "toxicity-sample")
    plain = sample.where("not toxic").orderBy(F.xxhash64("doc_id"), "doc_id").select("text").limit(MOST_ORDINARY // 4)
    ordinary = train_dictionary([b" ".join(words(t.lower())) for t in utf8(plain.toArrow()["text"].combine_chunks())])
    content = spark.sparkContext.broadcast((ordinary, _own_words(sample)))

    def gains(table: DataFrame, width: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            gauge = Gauge(*content.value, width)
            for batch in batches:
                found = pa.array([gauge.gain(t) for t in utf8(batch.column(1))], pa.int64())
                yield pa.record_batch([batch.column(0), found], ["doc_id", "gain"])

        return table.mapInArrow(run, "doc_id long, gain long")

    fits = []
    for width in WINDOW_WORDS:
        learnt = gains(sample.select(F.col("toxic").cast("long"), "text"), width).toArrow()
        gain, toxic = learnt["gain"].to_numpy(), learnt["doc_id"].to_numpy() > 0
        cut, scale = calibrate(gain, toxic)
        fits.append((np.count_nonzero((gain > cut) != toxic), width, cut, scale))
    _, width, cut, scale = min(fits, key=lambda fit: fit[0])
    probability = 1 / (1 + F.exp((cut - F.col("gain")) / scale))
    return gains(docs, width).select(
        "doc_id", held_out.alias("held_out"), probability.alias("score"), (F.col("gain") > cut).cast("int").alias("predicted"))
