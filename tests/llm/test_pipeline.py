"""The pipeline on invented documents: odd rows, clashing columns, and nothing lost on the way."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from catalign.llm import mixing, passages, quality_model, simhash, toxicity
from catalign.llm.tables import hash_sample

CLASHES = ["_id", "_kept_id", "_times", "_starts", "_copy", "_source", "whole", "below", "target", "row", "figures", "starts"]


def invented(seed, n=120):
    """Ordinary texts, copies, shouting ones, and rows without text, source or words."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(["ta", "mor", "el", "is", "con", "ver"], k=3)) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(n)]
    rows = [(t if i % 6 else t.upper().replace(" ", "!! "), "en", rng.choice("ab")) for i, t in enumerate(texts)]
    return [*rows, rows[1], rows[1], (None, None, None), ("", "en", "a"), (" \n", "en", None), ("long" * 50_000, "en", "b")]


def labels_of(spark, rows):
    return spark.createDataFrame([(i, int("!!" not in (t or "")), 0) for i, (t, _, _) in enumerate(rows) if i % 5],
                                 "doc_id long, quality int, toxic int")


def test_stages_keep_columns_whatever_their_names(spark, documents):
    rows = invented(1)
    docs = documents(rows).withColumns({c: F.lit(7) for c in CLASHES})
    for kept in (quality_model.keep_good(docs, labels_of(spark, rows)), simhash.keep_one_of_each(docs),
                 passages.without_repeats(docs), mixing.mixed_documents(docs)):
        assert kept.columns == docs.columns
        assert kept.count() > 0 and kept.where(" or ".join(f"`{c}` <> 7" for c in CLASHES)).count() == 0


def test_documents_without_words_are_not_taken_more_often(spark, documents):
    rows = [("a b c", "en", "s")] * 5 + [("", "en", "s")] * 40
    counts = mixing.mixed_documents(documents(rows), weights=(1,), share=2.0, most=2).groupBy("doc_id").count()
    assert {r["count"] for r in counts.collect()} == {2}


def test_the_whole_pipeline(spark, documents, tmp_path):
    rows = invented(2)
    documents(rows).withColumn("_id", F.lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    labels_of(spark, rows).write.parquet(str(tmp_path / "labels.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    taken = {r.doc_id for r in got.select("doc_id").distinct().collect()}
    shouting = {i for i, (t, _, _) in enumerate(rows) if "!!" in (t or "")}
    assert len(taken) > 70 and len(taken & shouting) <= 2 and not taken & {120, 121}


def test_held_out_labels_change_no_score(spark, documents):
    rows = invented(3)
    docs, labels = documents(rows), labels_of(spark, rows)
    held_out = F.col("doc_id") % 3 == 0
    turned = labels.withColumns({k: F.when(held_out, 1 - F.col(k)).otherwise(F.col(k)) for k in ("quality", "toxic")})
    for model in (quality_model, toxicity):
        first, second = (sorted(map(tuple, model.score(docs, given, held_out).collect())) for given in (labels, turned))
        assert first == second


def test_a_sample_is_the_lowest_hashes(spark):
    rows = spark.range(50_000).withColumn("h", F.xxhash64("id"))
    for most in (1, 300, 60_000):
        got = [r.id for r in hash_sample(rows, "id", most).collect()]
        assert got == [r.id for r in rows.orderBy("h", "id").limit(most).collect()]
