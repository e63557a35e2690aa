"""Remove passages that repeat an earlier document.

A window is a run of ``window`` consecutive words. A word is removed when a window
that covers it also starts in a document with a smaller id.

Windows are compared by 64-bit hashes of their words. Most windows occur once, so
they are sifted first: each window is represented by the smallest hash among its
short word runs. Equal windows share it, and neighbouring windows mostly do too,
so a document has few. Only windows whose representative occurs in two documents
are then counted. All grouping is by hash with partial sums, so a passage that a
third of all documents share makes no task larger.

A null text has no words. Documents shorter than a window keep all words. Ids
must be unique integers. Other columns pass through or are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from catalign.llm.tables import free_name, utf8, words, write_and_reread

RUN = 10
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        full = np.full(2 * n, base, np.uint64)
        full[0] = 1
        _powers[base] = np.multiply.accumulate(full)
    return _powers[base][:n]


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, from a rolling sum modulo 2**64."""
    n = len(hashes)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, n), out=total[1:])
    h = (total[width:] - total[:-width]) * _power(_INVERSE, n - width + 1)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(33))


def window_hashes(tokens: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window: its hash, and the smallest hash among its short runs."""
    if len(tokens) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    run = min(RUN, window)
    low, span = run_hashes(hashes, run), 1
    while span < window - run + 1:
        step = min(span, window - run + 1 - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    return run_hashes(hashes, window).view(np.int64), low.view(np.int64)


def covered(n: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that begins at one of ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + window, n), -1)
    return np.cumsum(edge[:n]) > 0


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``(doc_id, starts)``: where windows begin that also start in a document with a smaller id."""
    def representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_hashes(words(t), window)[1]) for t in utf8(batch.column(1))]
            ids = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
            yield pa.record_batch([ids, np.concatenate([*found, np.empty(0, np.int64)])], ["doc_id", "low"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, low in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2), strict=True):
                h, own = window_hashes(words(text), window)
                at = np.flatnonzero(np.isin(own, low.values.to_numpy()))
                yield pa.record_batch([np.full(len(at), doc), h[at], at.astype(np.int32)], ["doc_id", "hash", "at"])

    def shared(found: DataFrame, key: str) -> DataFrame:
        """Written, so that the join that follows can split the rows of a very common key."""
        ends = found.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        return write_and_reread(ends.where("first < last").select(key, "first"), f"shared-{key}")

    low = write_and_reread(docs.mapInArrow(representatives, "doc_id long, low long"), "window-representatives")
    hits = low.join(shared(low, "low"), "low").groupBy("doc_id").agg(F.collect_list("low").alias("low"))
    found = write_and_reread(docs.join(hits, "doc_id").mapInArrow(windows, "doc_id long, hash long, at int"), "windows")
    return (found.join(shared(found, "hash"), "hash").where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_list("at").alias("starts")))


def _without_repeats(docs: DataFrame, window: int) -> DataFrame:
    ids = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return repeated_windows(ids, window).withColumnRenamed("doc_id", "_id")


def removal_report(docs: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)``; the digest is of the kept words joined by one space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, digest = [], [], []
            for text, starts in zip(utf8(batch.column(1)), batch.column(2), strict=True):
                tokens = words(text)
                kept = keep_words(tokens, starts, window)
                n.append(len(tokens))
                removed.append(len(tokens) - len(kept))
                digest.append(sha256(b" ".join(kept)).hexdigest())
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(digest, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    repeats = _without_repeats(docs, window)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        repeats, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "starts").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def keep_words(tokens: list[bytes], starts: pa.Scalar, window: int) -> list[bytes]:
    if not starts.is_valid:
        return tokens
    gone = covered(len(tokens), starts.values.to_numpy(), window)
    return [w for w, g in zip(tokens, gone.tolist(), strict=True) if not g]


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """The documents with repeated passages cut out.

    Cut texts have their kept words joined by one space; other texts stay as they
    are. Documents of which no word is left are dropped. ``n_chars``, if there,
    follows the text.
    """
    columns, place_of_starts = docs.columns, free_name(docs, "_starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text if not starts.is_valid else b" ".join(keep_words(words(text), starts, window))
                     for text, starts in zip(utf8(batch.column("text")), batch.column(place_of_starts), strict=True)]
            place = batch.schema.get_field_index("text")
            out = batch.set_column(place, "text", pa.array(texts, pa.binary()).cast(pa.string())).select(columns)
            yield out.filter(pa.array([not s.is_valid or t != b"" for s, t in
                                       zip(batch.column(place_of_starts), texts, strict=True)]))

    repeats = _without_repeats(docs, window).withColumnRenamed("starts", place_of_starts)
    cut = docs.join(repeats, docs["doc_id"] == repeats["_id"], "left").drop(repeats["_id"]).mapInArrow(run, docs.schema)
    if "n_chars" not in columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
