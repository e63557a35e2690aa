"""Invented documents: ordinary sentences, shouting or broken ones, and some with made-up insults."""

import random

import numpy as np
from pyspark.sql import functions as F

from catalign.llm import boosting, quality_model, toxicity

SYLLABLES = ["ta", "mor", "el", "is", "con", "ver", "an", "do", "ri", "pe", "lun", "ga"]


def held_out():
    return F.col("doc_id") % 3 == 0


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def accuracy(scores, labels, kind):
    rows = scores.join(labels, "doc_id").where("held_out").select("predicted", kind).collect()
    return sum(r[0] == r[1] for r in rows) / len(rows)


def test_quality_of_held_out_documents(spark, documents):
    rng = random.Random(1)
    texts, labels = [None, ""], [(0, None), (1, None)]
    for i in range(2, 400):
        good = i % 4 > 0
        text = sentence(rng, rng.randint(20, 200))
        texts.append(text if good else text.upper().replace(" ", "!! "))
        labels.append((i, int(good)))
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    docs = documents(texts).selectExpr("*", "1 as quality", "2 as figures")
    scores = quality_model.score(docs, labels, held_out())
    assert scores.count() == len(texts) and scores.where("score between 0 and 1").count() == len(texts)
    assert accuracy(scores, labels, "quality") > 0.97
    kept = quality_model.keep_good(docs, labels)
    assert kept.columns == docs.columns and 290 <= kept.count() <= 305
    assert quality_model.score(docs, labels.limit(0), held_out()).select("score").distinct().count() == 1
    assert quality_model.score(documents([]), labels, held_out()).count() == 0


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = boosting.fit(x[:1500], y[:1500])
    assert ((model.probability(x[1500:]) >= 0.5) == y[1500:]).mean() > 0.95


def test_toxicity_of_held_out_documents(spark, documents):
    rng = random.Random(2)
    texts, labels = [None, ""], [(0, 0), (1, None)]
    for i in range(2, 500):
        tokens = sentence(rng, rng.randint(20, 200)).split()
        for _ in range(3 * (i % 5 == 0)):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(["zzurkhead", "blorfwit", "quxbrained"]))
        texts.append(" ".join(tokens))
        labels.append((i, int(i % 5 == 0)))
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = toxicity.score(documents(texts).selectExpr("*", "1 as toxic", "2 as gain"), labels, held_out())
    assert scores.where("score between 0 and 1").count() == len(texts)
    assert accuracy(scores, labels, "toxic") > 0.97
    assert toxicity.score(documents(texts), labels.limit(0), held_out()).where("predicted = 1").count() == 0
    assert toxicity.score(documents([]), labels, held_out()).count() == 0


def test_toxic_words_that_ordinary_texts_use_now_and_then(spark):
    """Made-up insults with ever new endings; few of many ordinary texts have one, too."""
    rows = [(True, f"ta blorf{i}a mor blorf{i}b el blorf{i}c") for i in range(10)]
    rows += [(False, f"is{i} ta is{i} mor is{i} el" + " blorfo" * (i < 2)) for i in range(200)]
    own = toxicity._own_words(spark.createDataFrame(rows, "toxic boolean, text string"))
    assert own.count(b"blorf") == 30 and b"mor" not in own
    gauge = toxicity.Gauge(b"ta mor el is con ver an do ri pe lun ga", own, 1)
    assert gauge.gain(b"ta mor blorf77 el") > gauge.gain(b"ta mor el is con") == 0
