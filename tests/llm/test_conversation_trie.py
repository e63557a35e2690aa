import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from catalign.llm import conversation_trie
from catalign.llm.conversation_trie import FatTrie, fattest, prefix_nodes

TURN = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """{prefix: row}, with every prefix of every conversation visited."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = {}
    for p, ids in members.items():
        below = [q for q in members if q[:len(p)] == p]
        children = [q for q in below if len(q) == len(p) + 1]
        leaves = [q for q in below if not any(r[:len(q)] == q and len(r) > len(q) for r in below)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(p))
        out[p] = (min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), len(children), len(leaves), saved,
                  sha256(ends.encode()).hexdigest())
    return out


def made_up(seed, n=60):
    """Made-up chats over few texts, so that many share an opening; some repeat, some are long or empty."""
    rng = random.Random(seed)
    chats = {}
    for c in rng.sample(range(1000), n):
        turns = [(rng.choice(["user", "bot", ""]), rng.choice(["", "hi", "é!", "well then"])) for _ in range(rng.choice([0, 1, 3, 9]))]
        chats[c] = list(rng.choice([*chats.values(), []]))[:rng.randrange(12)] + turns
    return chats


@pytest.mark.parametrize("piece", [2, 5, 512])
def test_nodes_match_visiting_every_prefix(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_trie, "PIECE", piece)
    chats = made_up(piece)
    rows = [(c, t, role or None, text or None) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost")], TURN).selectExpr("*", "1 as n", "2 as depth", "3 as a")
    got = [tuple(r) for r in prefix_nodes(turns, ids).collect()]
    assert sorted(got, key=str) == sorted(plain_trie(chats).values(), key=str)


def test_order_of_turns_and_empty_table(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", "first"), (1, 2, "a", "y"), (1, 2, "a", "y"), (2, 0, "a", "first")]
    got = {(r.conv_id, r.depth): r for r in prefix_nodes(spark.createDataFrame(rows, TURN)).collect()}
    assert set(got) == {(1, d) for d in range(5)} and got[1, 1].n_convs == 2 and got[1, 0].saved_tokens == 5
    assert prefix_nodes(spark.createDataFrame([], TURN)).count() == 0


def test_long_conversations_span_ranges_and_pieces(spark):
    rows = [(c, t, "user", str(t if t != 1900 else c)) for c in (1, 2, 3) for t in range(2000)]
    got = prefix_nodes(spark.createDataFrame(rows, TURN).repartition(7))
    assert got.count() == 1 + 1900 + 3 * 100
    assert got.where("depth <= 1900 and n_convs <> 3 or depth > 1900 and (n_convs <> 1 or saved_tokens <> 0)").count() == 0


def test_two_fattest_numbers():
    for low in range(40):
        for high in range(low + 1, 41):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


def test_a_trie_holds_unbranched_stretches_as_one_edge():
    trie, zeros = FatTrie(), np.zeros((101, 2), int)
    path = b"".join(i.to_bytes(16, "little") for i in range(101))
    other = path[:16 * 61] + b"".join(i.to_bytes(16, "little") for i in range(200, 240))
    for p in (path, other, path[:16 * 31], path):
        trie.insert(p, zeros, (1, 1, 0, 0, 0))
    assert sorted((x.low, x.high) for x in trie.edges.values()) == [(0, 30), (30, 60), (60, 100), (60, 100)]
    assert len(trie.handles) == 4
