"""Longest phrase contained in each text, for phrase lists of any length.

The phrases go into an Aho-Corasick automaton, which finds all that occur in a text in
one pass over it, whatever their number. Texts stay distributed; the phrases are
broadcast, in blocks of at most ``catalign.contained.maxPhrases``, and every Python
worker builds a block's automaton once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.operators.blocks import bounded_blocks
from catalign.operators.joins import keep

MAX_PHRASES_CONF = "catalign.contained.maxPhrases"
DEFAULT_MAX_PHRASES = 1_000_000

_LAST: list = [None, None]


def _automaton(phrases: Broadcast) -> ahocorasick.Automaton:
    """The automaton of a broadcast list, kept for the worker's next task."""
    if _LAST[0] is not phrases.value:
        automaton = ahocorasick.Automaton()
        for text, order in phrases.value:
            automaton.add_word(text, (len(text), -order))
        automaton.make_automaton()
        _LAST[:] = phrases.value, automaton
    return _LAST[1]


def _in_word(text: str, at: int) -> bool:
    return 0 <= at < len(text) and (text[at].isalpha() or text[at].isdecimal())


def longest_in(automaton: ahocorasick.Automaton, text: str, whole_words: bool) -> tuple[int, int] | None:
    """Length and negative order of the longest phrase in ``text``, the lowest order among equals."""
    best = None
    for last, found in automaton.iter(text):
        if (best is None or found > best) and not (
                whole_words and (_in_word(text, last + 1) or _in_word(text, last - found[0]))):
            best = found
    return best


def longest_contained(texts: DataFrame, text: str, phrases: DataFrame, phrase: str, order: str,
                      whole_words: bool = False) -> DataFrame:
    """``<text>, <order>`` for each distinct text that contains a phrase.

    The longest phrase in characters wins; equal lengths go to the lowest ``order``.
    With ``whole_words`` the characters around it may be neither letters nor digits.
    NULL and empty phrases and texts are left out.
    """
    spark = texts.sparkSession
    limit = int(spark.conf.get(MAX_PHRASES_CONF, str(DEFAULT_MAX_PHRASES)))
    firsts = phrases.filter(F.col(phrase) != "").groupBy(phrase).agg(F.min(order).alias(order))
    blocks = bounded_blocks(firsts, phrase, limit)
    distinct = (texts.select(text).filter(F.col(text) != "").distinct()
                .repartition(2 * spark.sparkContext.defaultParallelism, text))
    if len(blocks) > 1:
        distinct = keep(distinct)
    found = []
    for block in blocks:
        listed = spark.sparkContext.broadcast([(r[phrase], int(r[order])) for r in firsts.filter(block).collect()])
        found.append(distinct.mapInArrow(_search(listed, whole_words), f"`{text}` string, _length bigint, _order bigint"))
    best = functools.reduce(DataFrame.union, found)
    if len(found) > 1:
        winner = F.max(F.struct("_length", "_order"))["_order"]
        best = best.groupBy(text).agg(winner.alias("_order"))
    return best.select(text, (-F.col("_order")).alias(order))


def _search(phrases: Broadcast, whole_words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(phrases) if phrases.value else None
        for batch in batches:
            texts = batch.column(0).to_pylist() if automaton else []
            hits = [(t, *best) for t in texts if (best := longest_in(automaton, t, whole_words))]
            columns = list(zip(*hits, strict=True)) or [[], [], []]
            yield pa.record_batch([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                  [batch.schema.names[0], "_length", "_order"])
    return run
