"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

Words are the nodes' paths of two tries, one of all words and one of all words reversed. Both tries'
nodes are numbered, so a word with one position skipped is a pair of integers: the node of what
stands before it and that of what stands after it. Words that share such a pair differ in that
position alone; a word cut in two between its characters is a pair too, and shares it with the
words that have one character more there. No string is compared, and a pair has at most one word
per letter of the alphabet, so groups are small whatever the corpus.

A word is a maximal run of ASCII letters and the characters U+00C0 to U+00FF, with ASCII letters in
lower case. A null text has none; a run of any length counts whole; repeated rows count again;
other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalign.llm.tables import utf8, write_and_reread

RUN = re.compile("[a-zÀ-ÿ]+")
#: Different words that a task counts before it passes them on.
MOST_COUNTED = 150_000
#: What a pair of nodes says: a word cut in two, a word with a character skipped, and the
#: same where the character before the skipped one is equal, so that skipping that one gives the same.
CUT, SKIPPED, SKIPPED_AGAIN = 0, 1, 2


def word_counts(docs: DataFrame, shortest: int) -> DataFrame:
    """``(word, n)``: how often each word of ``shortest`` characters or more occurs in ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                seen.update(w for w in RUN.findall((text or b"").lower().decode()) if len(w) >= shortest)
                if len(seen) > MOST_COUNTED:
                    yield rows(seen)
                    seen.clear()
        yield rows(seen)

    def rows(seen: Counter[str]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _shared(a: str, b: str) -> int:
    return len(commonprefix((a, b)))


def _crossings(ends: list[tuple[int, str, str]]) -> dict[int, tuple[str, list[int], str, list[int]]]:
    """Numbers of nodes that words of several sorted ranges share.

    ``ends`` has each range's number, first and last word. Returns for each range its first word and
    the nodes it shares with earlier ranges, its last word and the nodes it shares with later ones.
    A shared node is numbered by the first border it crosses, below zero.
    """
    found, nodes = {}, []
    for i, (number, first, last) in enumerate(ends):
        through = min(len(nodes), _shared(first, last))
        beyond = _shared(last, ends[i + 1][1]) if i + 1 < len(ends) else 0
        after = [nodes[k] if k < through else -(i << 32) - k - 1 for k in range(beyond)]
        found[number] = first, nodes, last, after
        nodes = after
    return found


def number_nodes(words: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: the trie nodes of the first 0, 1, ... characters of ``text``; also ``at``, its place in order.

    Equal beginnings have the same node and different ones different nodes. Words are dealt to
    sorted ranges; a node is new where a word stops agreeing with the one before. Only the first and
    last word of every range meet, to number what ranges share.
    """
    held = words.columns
    ranges = write_and_reread(words.withColumn("sorted", text).repartitionByRange("sorted").sortWithinPartitions("sorted")
                              .withColumn("at", F.monotonically_increasing_id())
                              .withColumn("range", F.shiftright("at", 33)), "words")
    ends = ranges.groupBy("range").agg(F.min("sorted"), F.max("sorted")).orderBy("range").collect()
    borders = words.sparkSession.sparkContext.broadcast(_crossings([tuple(r) for r in ends]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before, nodes, fresh = None, "", [], 0
        for batch in batches:
            out = []
            for word, part in zip(batch.column("sorted").to_pylist(), batch.column("range").to_pylist(), strict=True):
                if part != now:
                    first, known, last, after = borders.value[part]
                    now, before, nodes, fresh = part, first[:len(known)], known, part << 40
                same = _shared(before, word)
                crossing = max(same, min(len(after), _shared(last, word)))
                new = len(word) - crossing
                nodes = [*nodes[:same], *after[same:crossing], *range(fresh + 1, fresh + new + 1)]
                before, fresh = word, fresh + new
                out.append([0, *nodes])
            kept = [batch.column(c) for c in (*held, "at")]
            yield pa.record_batch([*kept, pa.array(out, pa.list_(pa.int64()))], [*held, "at", name])

    schema = ", ".join(f"{c} {t}" for c, t in words.dtypes) + f", at long, {name} array<long>"
    return ranges.repartition("range").sortWithinPartitions("at").mapInArrow(run, schema)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node pairs of each word, cut in two and with one character skipped."""
    names = ["before", "after", "id", "n", "kind"]
    for batch in batches:
        for start in range(0, len(batch), 1024):
            out = []
            for word, n, i, front, back in zip(*(c.to_pylist() for c in batch.slice(start, 1024).columns), strict=True):
                size, back = len(word), back[::-1]
                kinds = [CUT] * (size + 1) + [SKIPPED_AGAIN if a == b else SKIPPED for a, b in zip(" " + word, word, strict=False)]
                out.append((front + front[:-1], back + back[1:], [i] * (2 * size + 1), [n] * (2 * size + 1), kinds))
            yield pa.record_batch([pa.array(np.fromiter(chain.from_iterable(c), np.int64)) for c in zip(*out, strict=True)], names)


def near_words(words: DataFrame) -> DataFrame:
    """``(id, n_near, best)`` for ``words(word, n, id, front, back)`` with a near word; ``best`` has the
    count and the negative id of the most frequent one, the smallest id first among equals."""
    pairs = words.select("word", "n", "id", "front", "back").mapInArrow(
        _pairs, "before long, after long, id long, n long, kind long")
    groups = (pairs.groupBy("before", "after")
              .agg(F.sort_array(F.collect_list(F.struct("n", (-F.col("id")).alias("id"), "kind")), asc=False).alias("all"))
              .where(F.size("all") > 1))

    def near(one: Column) -> Column:
        def is_near(other: Column) -> Column:
            both = (one["kind"] != CUT) & (other["kind"] != CUT)
            return (one["id"] != other["id"]) & (both | (one["kind"] + other["kind"] == SKIPPED))
        return F.filter("all", is_near)

    return (groups.select("all", F.explode("all").alias("one"))
            .select((-F.col("one.id")).alias("id"), near(F.col("one")).alias("near")).where(F.size("near") > 0)
            .groupBy("id").agg(F.sum(F.size("near")).alias("n_near"),
                               F.max(F.struct(F.col("near")[0]["n"].alias("n"), F.col("near")[0]["id"].alias("id"))).alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(id, root)``: from each ``id`` of ``forms(id, form)`` follow forms to the last.

    Every round doubles how far a row has got, and forms at least double in count, so a few rounds do.
    """
    ahead = write_and_reread(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        further = ahead.select(F.col("id").alias("root"), F.col("root").alias("next"))
        ahead = write_and_reread(ahead.join(further, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if ahead.where("moved").isEmpty():
            return ahead.select("id", "root")
        ahead = ahead.drop("moved")


def variant_groups(docs: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for words of ``shortest`` characters that occur ``least`` times.

    A word's form is its most frequent near word, the smallest first among equals, if that is at
    least ``times`` as frequent, which must be more than 1; ``root`` is the last form along the way.
    """
    words = number_nodes(word_counts(docs, shortest).where(F.col("n") >= least), F.col("word"), "front")
    words = number_nodes(words.withColumnRenamed("at", "id"), F.reverse("word"), "back").drop("at")
    words = write_and_reread(words, "words")
    near = write_and_reread(near_words(words), "near").select(
        "id", "n_near", (-F.col("best.id")).alias("form"), F.col("best.n").alias("form_n"))
    words = words.select("id", "word", "n").join(near, "id", "left")
    formed = F.col("form_n") >= times * F.col("n")
    words = write_and_reread(words.withColumns({c: F.when(formed, F.col(c)) for c in ("form", "form_n")}), "near")
    spelled = words.select("id", "word")
    return (words.join(last_forms(words.where("form is not null").select("id", "form")), "id", "left")
            .join(spelled.toDF("form", "form_word"), "form", "left").join(spelled.toDF("root", "root_word"), "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
