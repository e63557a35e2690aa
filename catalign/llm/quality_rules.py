"""Quality rules for documents: length, repetition, and language-model perplexity.

The model's n-grams are counted over plain documents only: those that pass the
length and repetition rules and have at most one symbol per ten words. Junk that
is common in the corpus would otherwise teach the model to expect it. A document is
rejected when its perplexity lies outside the band of its language: the median log
perplexity of the plain documents in that language, plus or minus ``spread``
interquartile ranges. A language without plain documents takes its band from those
that pass the length and repetition rules. Junk lies far above, and text made of a
few repeated pieces far below. Without any plain document the model knows nothing,
and only the length and repetition rules reject.

A null or empty text has no words and fails the length rule. Documents with a null
language form a language of their own. Rows that repeat an id repeat in the result;
other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.llm.language_model import Model, count_ngrams
from catalign.llm.tables import utf8, words, write_and_reread

MARKS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_SYMBOLS_PERCENT = 10


def repeated_words(tokens: list[bytes], width: int = 3) -> int:
    """Words that lie in a run of ``width`` words found twice or more in the text."""
    runs = list(zip(*(tokens[i:] for i in range(width)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    seen: dict[tuple, int] = {}
    ids = np.fromiter((seen.setdefault(r, len(seen)) for r in runs), np.int64, len(runs))
    at = np.flatnonzero(np.bincount(ids)[ids] > 1)
    inside = np.zeros(len(tokens), bool)
    for i in range(width):
        inside[at + i] = True
    return int(inside.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def text_figures(text: bytes | None) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    text = text or b""
    tokens = words(text)
    n = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = len(text) - int(n[0x80:0xC0].sum()) - int(n[0x09:0x0E].sum()) - int(n[0x20])
    return len(tokens), chars, int(n[list(MARKS)].sum()), repeated_lines(text), repeated_words(tokens)


def is_plain(text: bytes) -> bool:
    """Whether a text passes the length and repetition rules and has few symbols."""
    tokens = words(text)
    return (len(tokens) >= LEAST_WORDS
            and 100 * sum(map(text.count, MARKS)) <= MOST_SYMBOLS_PERCENT * len(tokens)
            and 100 * repeated_words(tokens) <= MOST_REPEATED_PERCENT * len(tokens))


def judge(docs: DataFrame, spread: float = 4.0) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    log_perplexity)``, one row per document."""
    spark = docs.sparkSession
    grams = count_ngrams(docs, is_plain).toArrow()
    model = spark.sparkContext.broadcast(Model(grams["gram"].to_numpy(), grams["n"].to_numpy()))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*text_figures(t), model.value.log_perplexity(t or b"")) for t in utf8(batch.column(2))]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.record_batch([batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in columns[:5]),
                                   pa.array(columns[5], pa.float64())], ["doc_id", "lang", *names, "log_perplexity"])

    figures = write_and_reread(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
        .mapInArrow(run, "doc_id long, lang string, " + "".join(f"{n} long, " for n in names) + "log_perplexity double"),
        "text-figures")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    plain = ~failed & (100 * F.col("n_symbols") <= MOST_SYMBOLS_PERCENT * F.col("n_words"))
    quarters = [F.percentile_approx(F.when(kind, F.col("log_perplexity")), [0.25, 0.5, 0.75], 10000)
                for kind in (plain, ~failed)]
    bands = figures.groupBy(F.col("lang").alias("_lang")).agg(F.coalesce(*quarters).alias("q"))
    width = spread * (F.col("q")[2] - F.col("q")[0]) + 1e-9  # equal perplexities may differ by rounding
    inside = F.coalesce(F.abs(F.col("log_perplexity") - F.col("q")[1]) <= width, F.lit(False))
    return figures.join(bands, figures["lang"].eqNullSafe(bands["_lang"]), "left").select(
        "doc_id", *names, failed.alias("base_failed"), (~failed & inside).alias("kept"), "log_perplexity")
