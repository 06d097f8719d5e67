"""The trie of conversations against a brute-force version; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
from collections import defaultdict

import pytest

from wager_risk.llm.prefix_trie import prefix_trie
from wager_risk.sources.store import TableStore

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        row = (min(convs), len(node), parent, len(convs), len(children[node]), *totals[node])
        out.add((*row, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_nodes_of_invented_conversations(spark, store):
    rnd = random.Random(3)
    said = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("", "user"), ("us", "er"), ("user", "tell me\tmore é")]
    conversations = {c: rnd.choices(said, k=rnd.randint(1, 6)) for c in rnd.sample(range(-50, 5_000_000_000), 400)}
    # Made-up odd ones: a very long conversation and its beginnings, and one that hundreds copy.
    long = [("user", f"turn {n}") for n in range(700)]
    conversations |= {7: long, 8: long[:350], 9: long[:699], 11: long + said[:1]}
    conversations |= {n: said[:3] for n in range(1000, 3500)}
    rows = [(c, n, *turn, "clash") for c, turns in conversations.items() for n, turn in enumerate(turns)]
    conversations |= {3: [], 5: []}
    rows = [(c, n if n else None, r or None, t or None, x) for c, n, r, t, x in rows] + [(None, 1, "user", "lost", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, store, ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(conversations)


def test_small_tables(spark, store):
    one = spark.createDataFrame([(4, 0, "user", "a b"), (4, 0, "user", "a b")], "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in prefix_trie(one, store).collect()} == expected({4: [("user", "a b")] * 2})
    assert prefix_trie(one.limit(0), store).collect() == []
    ids = spark.createDataFrame([(1,), (2,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(one.limit(0), store, ids).collect()} == expected({1: [], 2: []})
