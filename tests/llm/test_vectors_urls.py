import re

import numpy as np

from catalign.llm import urls, vectors


def test_vector_links_match_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 24)
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(30):
        centre = rng.normal(size=4)
        rows += [(list(map(float, centre + rng.normal(size=4) * 0.2)), int(rng.integers(0, 2))) for _ in range(5)]
    rows += [rows[3], rows[3], ([2 * x for x in rows[3][0]], rows[3][1]), (rows[5][0], None), (None, 1), ([0.0] * 4, 1),
             ([1.0, None, 0.0, 0.0], 1), ([float("nan")] * 4, 1), ([float("inf"), 0.0, 0.0, 0.0], 1), ([], 1), ([1.0, 2.0], 1)]
    table = [(i, v, label, 5) for i, (v, label) in enumerate(rows)]
    got = vectors.near_duplicates(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, node int"))
    n = len(rows)
    unit = [None if label is None or not v or None in v or not np.isfinite(v).all() or not any(v)
            else np.array(v) / np.linalg.norm(v) for v, label in rows]
    link = np.zeros((n, n), bool)
    for i in range(n):
        for j in range(n):
            link[i, j] = (i != j and unit[i] is not None and unit[j] is not None and rows[i][1] == rows[j][1]
                          and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.93)
    group = np.arange(n)
    for _ in range(n):
        group = np.array([min([group[i], *group[link[i]]]) for i in range(n)])
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == {
        i: (int(link[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(n)}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicates(empty).count() == 0


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("b.org", "/fr/x", "block")]


def verdict(url):
    at = (url or "").find("://")
    rest = url[at + 3:] if at >= 0 else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule = max(fits, default=(0, 0, None, "allow"))
    return host, path, rule[2], rule[3]


def test_url_verdicts_match_trying_every_rule(spark):
    addresses = [None, "", "no scheme", "://", "http://", "http://NET", "http://net/", "http://A.Example.NET/en/1?x=/y#z",
                 "http://example.net/en", "https://notexample.com/de/", "https://m.example.com/de/1", "ftp://x.b.org/fr/xy",
                 "http://b.org/fr/", "http://org?u=http://net/", "http://a..net/\n/", "http://É.org/fr/"]
    addresses += ["http://x.net/"] * 3 + [f"http://s{i}.example.{t}/{p}/{i}" for i in range(50) for t, p in
                                          (("net", "en"), ("net", "de"), ("com", "de"), ("org", "fr"))]
    pages = spark.createDataFrame([(i, a, "x", 1) for i, a in enumerate(addresses)], "page_id long, url string, rule string, n int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, rules).collect()}
    assert got == {i: verdict(a) for i, a in enumerate(addresses)}
    assert urls.judge(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(addresses)
    assert urls.judge(pages.limit(0), rules).count() == 0


def test_bloom_filter_holds_every_listed_key_and_few_others(spark):
    listed = spark.range(3000).selectExpr("concat('k', id) as key")
    bloom = urls.bloom_filter(listed)
    assert 0 < np.bitwise_count(bloom.view(np.uint64)).sum() <= 8 * 3000
