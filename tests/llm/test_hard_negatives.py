"""Hard negatives against a brute-force version, on small invented vectors."""

from __future__ import annotations

import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from wager_risk.llm import hard_negatives
from wager_risk.sources.store import TableStore

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def expected(rows: list[tuple], every: int, percent: int) -> list[tuple]:
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label, _ in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, vector, label in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in usable if i != anchor and len(v) == len(vector))
        for low, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and percent * -low <= 100 * -s[0] <= 100 * -low][:5]
            out += [(anchor, positive, rank, i, -low, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("percent,at_once", [(80, 1000), (50, 7), (100, 1000)])
def test_against_all_pairs(spark, store, percent, at_once):
    rnd = random.Random(percent)
    rows: list[tuple] = [(i, [rnd.choice([-0.5, 0.1, 0.25, 0.7, 1.0]) for _ in range(4)], rnd.randrange(3), "clash") for i in range(300)]
    # Odd rows: copies of one vector, other lengths, nothing to compare, and numbers beyond exact floating point.
    rows += [(i, [0.7] * 4, i % 3, "clash") for i in range(300, 400)]
    rows += [(i, [0.5, 0.5], i % 2, "clash") for i in range(400, 430)] + [(430, [], 1, ""), (440, [], 2, "")]
    rows += [(450, None, 1, ""), (460, [1.0, None, 1.0, 1.0], 1, ""), (470, [1.0, math.nan, 1.0, 1.0], 1, ""), (480, [math.inf] * 4, 1, "")]
    rows += [(490, [1.0] * 4, None, "")] + [(i, [1e5 + i] * 3, i % 2, "") for i in range(500, 520)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0, store, least_percent=percent, anchors_at_once=at_once)
    assert sorted(map(tuple, got.collect())) == expected(rows, 10, percent)


def test_small_tables(spark, store):
    rows = [(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.9, 0.0], 2, ""), (0, [1.0, 0.0], 1, ""), (None, [1.0, 0.0], 2, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_negatives(frame, F.col("vec_id") == 0, store).collect()
    assert [(r.positive_id, r.negative_id) for r in got] == [(1, 2), (1, 2)]
    assert hard_negatives.mine_negatives(frame.limit(0), F.col("vec_id") == 0, store).collect() == []
