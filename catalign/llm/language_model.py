"""A modified Kneser-Ney n-gram model over the bytes of UTF-8 text, kept in sorted arrays.

Every byte value is a symbol of its own, so capitals, digits, punctuation and the
letters of every script are all told apart. The model holds each distinct sequence
of ``ORDER`` bytes that the counted texts have, at 16 bytes a sequence, and as much
again at most for each shorter length; it grows with the variety of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.llm.tables import utf8

ORDER = 5
SYMBOLS = 256
_LINE_END = ord("\n")
GRAMS_AT_ONCE = 1 << 21


def ngrams(text: bytes, order: int = ORDER) -> np.ndarray:
    """The key of the n-gram that ends at each byte; the text is taken to follow line ends."""
    symbols = np.full(len(text) + order - 1, _LINE_END, np.int64)
    symbols[order - 1:] = np.frombuffer(text, np.uint8)
    keys = symbols[:len(text)]
    for i in range(1, order):
        keys = keys * SYMBOLS + symbols[i:i + len(text)]
    return keys


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def count_ngrams(docs: DataFrame, chosen: Callable[[bytes], bool]) -> DataFrame:
    """``(gram, n)`` over all chosen texts: summed within each task, then across tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = n = np.zeros(0, np.int64)
        fresh: list[np.ndarray] = []
        size = 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, times = np.unique(np.concatenate(fresh), return_counts=True)
            return _summed(np.concatenate([seen, keys]), np.concatenate([n, times]))

        for batch in batches:
            for text in utf8(batch.column(0)):
                if text and chosen(text):
                    fresh.append(ngrams(text))
                    size += len(text)
                    if size >= GRAMS_AT_ONCE:
                        seen, n = merged()
                        fresh, size = [], 0
        if fresh:
            seen, n = merged()
        yield pa.record_batch([seen, n], ["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


class Model:
    """For each order: sorted n-gram keys with their probability, and sorted contexts with their back-off weight."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        levels = [(keys, counts)]
        while len(levels) < ORDER:
            keys, counts = np.unique(keys % SYMBOLS ** (ORDER - len(levels)), return_counts=True)
            levels.insert(0, (keys, counts))
        self.grams, self.contexts = [], []
        for keys, counts in levels:
            discount = self._discounts(counts)[np.minimum(counts, 3)]
            contexts, starts = np.unique(keys // SYMBOLS, return_index=True)
            total = np.add.reduceat(counts, starts) if len(keys) else counts
            backoff = (np.add.reduceat(discount, starts) if len(keys) else discount) / total
            self.contexts.append((contexts, backoff))
            at = np.searchsorted(contexts, keys // SYMBOLS)
            p = (counts - discount) / total[at] + backoff[at] * self._probability(keys, len(self.grams))
            self.grams.append((keys, p))

    @staticmethod
    def _discounts(counts: np.ndarray) -> np.ndarray:
        """What to take off counts of 0, 1, 2, and 3 or more, from how many n-grams have counts 1 to 4."""
        n = np.bincount(np.minimum(counts, 5), minlength=6).astype(float)
        if not n[1:5].all():
            return np.array([0, 0.5, 0.5, 0.5])
        y = n[1] / (n[1] + 2 * n[2])
        return np.array([0] + [np.clip(i - (i + 1) * y * n[i + 1] / n[i], 0.1, i - 0.1) for i in (1, 2, 3)])

    def _probability(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Of the last ``order`` symbols of each key."""
        if not order:
            return np.full(len(keys), 1 / SYMBOLS)
        keys = keys % SYMBOLS**order
        known, p = self.grams[order - 1]
        at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
        hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
        out = p[at] if len(known) else np.zeros(len(keys))
        missed = np.flatnonzero(~hit)
        if len(missed):
            rest = keys[missed]
            contexts, backoff = self.contexts[order - 1]
            weight = np.ones(len(rest))
            if len(contexts):
                at = np.minimum(np.searchsorted(contexts, rest // SYMBOLS), len(contexts) - 1)
                weight = np.where(contexts[at] == rest // SYMBOLS, backoff[at], 1.0)
            out[missed] = weight * self._probability(rest, order - 1)
        return out

    def log_perplexity(self, text: bytes) -> float | None:
        """Mean surprise per byte, in nats; None for an empty text."""
        if not text:
            return None
        keys, times = np.unique(ngrams(text), return_counts=True)
        return float(-(np.log(self._probability(keys, ORDER)) * times).sum() / len(text))
