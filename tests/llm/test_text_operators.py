import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np

from catalign.llm import language_model, mixing, passages, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shuffled_passages(rng, n):
    """Documents cut from a few shared texts, some with changed words."""
    shared = [[rng.choice("abcdefghij") + str(rng.randrange(30)) for _ in range(60)] for _ in range(4)]
    texts = []
    for _ in range(n):
        tokens = []
        for _ in range(rng.randint(0, 4)):
            part = list(rng.choice(shared))[rng.randrange(20):]
            if rng.random() < 0.4:
                part[rng.randrange(len(part))] = "new"
            tokens += part + [str(rng.random())] * rng.randint(0, 3)
        texts.append("  ".join(tokens))
    return texts


def without_repeats(texts, window):
    """What is to be removed, window by window: {id: (words, removed, kept)}."""
    first = {}
    split = [WORD.findall(t or "") for t in texts]
    for i, w in enumerate(split):
        for s in range(len(w) - window + 1):
            first.setdefault(tuple(w[s:s + window]), i)
    out = {}
    for i, w in enumerate(split):
        gone = {k for s in range(len(w) - window + 1) if first[tuple(w[s:s + window])] < i for k in range(s, s + window)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_repeated_passages_match_comparing_every_window(documents):
    for window in (5, 30):
        texts = [None, "", " \n"] + shuffled_passages(random.Random(window), 60)
        texts += [texts[10], texts[11]]
        want = {i: (n, r, sha256(k.encode()).hexdigest()) for i, (n, r, k) in without_repeats(texts, window).items()}
        got = passages.removal_report(documents(texts), window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
        assert sum(r for _, r, _ in want.values()) > 500


def test_cut_documents_keep_their_columns(documents):
    text = " ".join(map(str, range(12)))
    docs = documents([text, "x " + text, text, "a\nb"]).selectExpr("*", "7 as starts", "8 as _value")
    cut = passages.without_repeats(docs, 10)
    assert cut.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in cut.collect()} == {0: (text, len(text)), 1: ("x", 1), 3: ("a\nb", 3)}
    assert passages.without_repeats(documents([]), 10).count() == 0


def test_mix_meets_its_targets(documents):
    rng = random.Random(1)
    rows = [("w " * rng.randint(0, 40), "en", rng.choice(["b", "a", "a", "a", "É", "z", None])) for _ in range(800)]
    rows += [(None, "en", "a"), ("w " * 5, "en", "only"), (None, "en", "none")]
    got = mixing.mix(documents(rows)).collect()
    assert len(got) == len(rows)
    size = {}
    for text, _, source in rows:
        size[source] = size.get(source, 0) + len((text or "").split())
    order = sorted(size, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(2 * size[s], weight[s] * level) for s in size)
        low, high = (level, high) if total < 1.5 * sum(size.values()) else (low, level)
    source = dict(enumerate(s for _, _, s in rows))
    taken = dict.fromkeys(size, 0)
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size) and r.source_size == size[source[r.doc_id]]
        assert abs(r.target - min(2 * size[source[r.doc_id]], weight[source[r.doc_id]] * low)) < 1e-3
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[source[r.doc_id]] - r.target) <= 20 for r in got)


def test_mixed_documents_repeat_whole_rows(documents):
    docs = documents([("a b c", "en", "s")] * 9 + [("d", "en", None)]).selectExpr("*", "1 as target", "2 as size")
    mixed = mixing.mixed_documents(docs, weights=(1,), share=2.0, most=2)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == sorted([*range(10), *range(10)])
    assert mixing.mix(documents([])).count() == 0


def test_model_probabilities_sum_to_one():
    text = b"the cat sat on the mat. The dog sat.\n12 dogs & 3 cats " * 3
    keys, counts = np.unique(language_model.ngrams(text), return_counts=True)
    model = language_model.Model(keys, counts)
    for context in [int(keys[0]) // 256, int(keys[-1]) // 256, 1234]:
        every = context * 256 + np.arange(256)
        assert abs(model._probability(every, 5).sum() - 1) < 1e-9
    assert model.log_perplexity(b"the cat sat") < model.log_perplexity(b"qzx&vkj%%w")


def test_ngrams_tell_every_byte_apart(documents, monkeypatch):
    monkeypatch.setattr(language_model, "GRAMS_AT_ONCE", 8)
    texts = ["Room 17, row 3", "room 18; row 3", "é è ñ", "é è ñ", None, ""]
    want = Counter()
    for t in texts:
        padded = b"\n" * 4 + (t or "").encode()
        want.update(padded[i:i + 5] for i in range(len(padded) - 4) if t)
    got = {r.gram.to_bytes(5, "big"): r.n for r in language_model.count_ngrams(documents(texts), bool).collect()}
    assert got == want


def test_rule_figures_match_plain_counting(documents):
    texts = [None, "", "one", "a b c a b c", "x\nx\n \n \nx y\nx", "é # $    z", "a b a b a b a b"]
    texts += [" ".join(random.Random(i).choices("abcdé#", k=70)) for i in range(5)]
    for r in quality_rules.judge(documents(texts)).collect():
        text = texts[r.doc_id] or ""
        w = WORD.findall(text)
        grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(w) < 50 or 2 * len(repeated) > len(w)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)


def test_perplexity_rejects_noise_in_its_language(documents):
    """Invented sentences, and invented noise of the same length."""
    rng = random.Random(4)
    parts = ["the", "cat", "sat", "near", "a", "warm", "old", "house", "while", "rain", "fell", "softly"]
    clean = [" ".join(rng.choices(parts, k=80)) for _ in range(60)]
    noise = "".join(rng.choices("qxzkvj&%0123456789 ", k=500))
    got = {r.doc_id: r.kept for r in quality_rules.judge(documents([*clean, noise])).collect()}
    assert not got.pop(60) and sum(got.values()) >= 58
    assert quality_rules.judge(documents([])).count() == 0


def test_common_junk_does_not_widen_the_band(documents):
    """Invented sentences in two languages; in the smaller one, a third is made-up junk of two kinds."""
    rng = random.Random(5)
    parts = {"en": ["the", "cat", "sat", "near", "a", "warm", "old", "house", "while", "rain", "fell", "softly"],
             "de": ["der", "hund", "schlief", "unter", "einem", "alten", "baum", "bis", "es", "dunkel", "wurde"]}
    rows = [(" ".join(rng.choices(parts[lang], k=200)), lang, "a") for lang in ["en"] * 90 + ["de"] * 40]
    junk = [join.join("".join(rng.choices(parts["de"], k=3)) for _ in range(200)) for join in ("$$$ ", " | ") * 10]
    got = {r.doc_id: r for r in quality_rules.judge(documents(rows + [(t, "de", "a") for t in junk])).collect()}
    assert not any(got[i].kept or got[i].base_failed for i in range(130, 150))
    assert sum(got[i].kept for i in range(130)) >= 127
    assert all(r.kept for r in quality_rules.judge(documents(junk)).collect())
