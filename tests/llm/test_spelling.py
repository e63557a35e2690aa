import random
import re
from collections import Counter

import pytest

from catalign.llm import spelling

LETTERS = "abé"


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(texts, shortest=5, least=3):
    """The variants, with every word compared with every other."""
    seen = Counter()
    for t in texts:
        lower = "".join(c.lower() if c.isascii() else c for c in t or "")
        seen.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= shortest)
    n = {w: k for w, k in seen.items() if k >= least}
    around = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(around[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(around[w]), n.get(form[w])))
    return out


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_variants_match_comparing_all_words(spark, documents, ranges):
    rng = random.Random(ranges)
    pool = ["".join(rng.choices(LETTERS, k=rng.randint(3, 8))) for _ in range(300)]
    pool += ["aaaaab", "aaaaa", "aaaaaa", "Éaaaa", "éaaaa", "×÷×÷×", "b" * 3000, "b" * 2999]
    often = [3 ** (i % 6) for i in range(len(pool))]
    texts = [None, "", "1 2, 3", "-".join(pool * 3)]
    texts += [" ".join(rng.choices(pool, often, k=60)).upper() if rng.random() < 0.2 else "-".join(rng.choices(pool, often, k=60))
              for _ in range(90)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        got = [tuple(r) for r in spelling.variant_groups(documents(texts).selectExpr("*", "1 as id", "2 as n")).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = plain_groups(texts)
    assert len(got) == len(want) > 100 and set(got) == want
    assert sum(w[1] is not None and w[1] != w[2] for w in want) > 3


def test_without_words(spark, documents):
    assert spelling.variant_groups(documents([])).count() == 0
    assert spelling.variant_groups(documents(["one two", None])).count() == 0
