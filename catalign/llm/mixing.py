"""Mix sources to target weights by hash thresholds, without sorting documents.

A document's place is a hash of its id. Words are summed by source and hash
bucket; the bucket in which a source's budget runs out is split into finer
buckets until it holds one document. What lies below the resulting threshold is
taken. A larger budget gives a higher threshold, so a larger mix contains the
smaller one. Where a target exceeds its source, every document is taken whole
and the rest of the budget decides which are taken once more.

A null text has no words, a null source is a source of its own and comes last.
Documents that share an id are taken or left together. Other columns pass
through or are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalign.llm.order import running_total
from catalign.llm.tables import utf8, words, write_and_reread

BITS = 12
PLACES = 60


def place(id_column: str = "doc_id") -> Column:
    """A document's place: 60 bits of a hash of its id."""
    return F.xxhash64(F.col(id_column), F.lit("mix")).bitwiseAND(F.lit(2**PLACES - 1))


def word_counts(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: words of each whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([len(words(t)) for t in utf8(batch.column(2))], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), sizes], ["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       "text").mapInArrow(run, "doc_id long, source string, size long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)``: words that each source should give.

    Sources in code point order, null last, get ``weights`` in turn. They share
    ``share`` times all words by weight. No target exceeds ``most`` times its
    source; the excess is shared again by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    turn = F.pmod(F.col("position"), F.lit(len(weights))).cast("int")
    ranked = write_and_reread(
        running_total(totals, order, F.lit(1), "position")
        .select("source", "source_size", F.array(*map(F.lit, map(float, weights)))[turn].alias("weight"),
                (F.col("source_size") * most).alias("limit")), "sources")
    level, full = 0.0, -1
    while True:
        at_limit = F.col("limit") <= F.col("weight") * level
        row = ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("words"),
                         F.coalesce(F.sum(F.when(at_limit, F.col("limit"))), F.lit(0)).alias("given"),
                         F.coalesce(F.sum(F.when(~at_limit, F.col("weight"))), F.lit(0)).alias("open"),
                         F.count(F.when(at_limit, 1)).alias("full")).first()
        if row.full == full or not row.open:
            break
        level, full = (share * row.words - row.given) / row.open, row.full
    by_weight = F.col("weight") * level if row.open else F.col("limit")
    return ranked.select("source", "source_size", F.least("limit", by_weight).cast("double").alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``whole`` (times every document is taken) and ``below``: documents
    whose place is smaller are taken once more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select(F.col("source").alias("s"), (F.col("target") - whole * F.col("source_size")).alias("left"),
                           F.lit(0).cast("long").alias("bucket"))
    docs = sizes.where("size > 0").select("source", "size", place().alias("place"))
    by_source = Window.partitionBy("s").orderBy("next")
    for bits in range(BITS, PLACES + 1, BITS):
        width = 2 ** (PLACES - bits)
        own = docs.withColumn("next", F.floor(F.col("place") / F.lit(width)))
        if bits == BITS:
            sums = own.groupBy("source", "next").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
            sums = sums.join(state, F.col("source").eqNullSafe(F.col("s")))
        else:
            sums = (own.join(state.select("s", "bucket", "left"), F.col("source").eqNullSafe(F.col("s"))
                             & (F.floor(F.col("next") / F.lit(2**BITS)) == F.col("bucket")))
                    .groupBy("s", "next", "left").agg(F.sum("size").alias("size"), F.count("*").alias("n")))
        ends = sums.withColumn("end", F.sum("size").over(by_source)).where(F.col("end") > F.col("left"))
        edge = ends.groupBy("s").agg(F.min_by(F.struct("next", "end", "size", "n", "left"), "next").alias("e"))
        state = write_and_reread(edge.select(
            "s", F.col("e.next").alias("bucket"), (F.col("e.left") - F.col("e.end") + F.col("e.size")).alias("left"),
            F.col("e.size").alias("size"), F.col("e.n").alias("n")), "mix-buckets")
        if (state.agg(F.max("n")).first()[0] or 0) <= 1:
            break
    taken = F.col("bucket") + (2 * F.col("left") >= F.col("size")).cast("long")
    edges = state.select("s", (taken * F.lit(width)).alias("below"))
    return targets.join(edges, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", whole.cast("long").alias("whole"),
        F.coalesce("below", F.lit(0).cast("long")).alias("below"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: words that the mix takes from each document.

    A source's taken words differ from its target by at most half of one document.
    """
    sizes, plan = _plan(docs, weights, share, most)
    return _planned(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("_times")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    _, plan = _plan(docs, weights, share, most)
    rows = docs.select("doc_id", "source", F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    chosen = _planned(rows, plan, F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "_times"))
    return chosen.where("_times > 0").withColumn("_copy", copies).select("row.*")


def _plan(docs: DataFrame, weights: Sequence[float], share: float, most: float) -> tuple[DataFrame, DataFrame]:
    sizes = write_and_reread(word_counts(docs), "word-counts")
    return sizes, write_and_reread(thresholds(sizes, source_targets(sizes, weights, share, most)), "mix-thresholds")


def _planned(docs: DataFrame, plan: DataFrame, has_words: Column | None = None) -> DataFrame:
    """``docs`` with ``_times``. Thresholds are set by documents with words; others are never taken once more."""
    plan = plan.withColumnRenamed("source", "_source")
    more = F.coalesce(place(), F.lit(0)) < plan["below"]
    return docs.join(plan, docs["source"].eqNullSafe(plan["_source"])).withColumn(
        "_times", plan["whole"] + (more if has_words is None else more & has_words).cast("long"))
