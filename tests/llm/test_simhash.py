import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from catalign.llm import simhash


def expected(texts, bits=2):
    """Fingerprints and components by comparing every pair."""
    prints = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxh64_intdigest(g.encode(), 42) for g in grams]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= bits)
                 for i in range(len(texts))]
    return {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}


def test_groups_match_comparing_every_pair(documents):
    rng = random.Random(3)
    texts = [None, "", "  \n", "one", "ONE", "two words", "É é \xa0x"]
    for _ in range(12):
        base = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(rng.randint(3, 400))]
        texts += [" ".join(base), "\t".join(base).upper()]
        for _ in range(4):
            changed = list(base)
            changed[rng.randrange(len(base))] = "z"
            texts.append(" ".join(changed))
    found = simhash.near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == expected(texts)


def test_routing_and_search_lose_no_pair():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 60, dtype=np.uint64)
    fps = np.unique(np.concatenate([centres] + [centres ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64))
                                                for _ in range(12)]))
    points, radii = simhash.build_tree(fps[::7], 4)
    row, cell, resident = simhash.route(fps, points, radii, 2)
    assert sorted(row[resident]) == list(range(len(fps)))
    found = set()
    for c in np.unique(cell):
        t, q = row[(cell == c) & resident], row[cell == c]
        for i, j in simhash.near_pairs(fps[t], fps[q], 2):
            found |= {(min(a, b), max(a, b)) for a, b in zip(t[i], q[j], strict=True)}
    every = {(i, j) for i in range(len(fps)) for j in range(i, len(fps)) if (int(fps[i]) ^ int(fps[j])).bit_count() <= 2}
    assert found == every


def test_empty_table_and_clashing_columns(documents):
    assert simhash.near_duplicates(documents([])).count() == 0
    docs = documents(["a b c", "a b c", "d"]).selectExpr("*", "1 as fp", "2 as node", "3 as component_id")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
