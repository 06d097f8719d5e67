"""Repeats around a very common string are found without gathering all its uses in one task."""

from __future__ import annotations

import random
import tempfile

import pyarrow as pa

from wager_risk.llm import repeats
from wager_risk.sources.store import TableStore


def test_spread_windows_give_the_same_repeats(spark):
    rnd = random.Random(4)
    field = lambda n: "".join(rnd.choices("abcdefgh", k=n))
    edges = [field(24) for _ in range(12)]
    line = lambda: f"{field(9)}{rnd.choice(edges)}https://www.example.org/{rnd.choice(edges)}{field(9)}"
    texts = {i: "\n".join(line() for _ in range(6)) for i in range(150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    first: dict[str, int] = {}
    for doc, text in texts.items():
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], doc)
    wanted = {
        d: len({j for i in range(len(t) - 49) if first[t[i : i + 50]] < d for j in range(i, i + 50)}) for d, t in texts.items()
    }
    assert sum(wanted.values()) > 1000
    for most in (0, 300, repeats.TRIGGER_WINDOWS):
        store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        got = repeats.remove_repeats(docs, store, trigger_windows=most).collect()
        assert {r.doc_id: r.n_removed for r in got} == wanted


def test_windows_of_one_trigger_have_their_own_keys():
    text = b"0123456789" * 3 + b"https://www.example.org/" + b"abcdefghij" * 3
    row = {"doc_id": 1, "tag": 0, "n_bytes": len(text), "packed": pa.compress(text, "zstd", asbytes=True)}
    row |= {"tags": [0], "starts": [0], "stops": [len(text)], "triggers": [7], "spreads": [True]}
    parts = list(repeats._cut_phrases(iter([pa.RecordBatch.from_pylist([row])]), 50))
    assert len({k for part in parts for k in part.column("trigger").to_pylist()}) == len(text) - 49
