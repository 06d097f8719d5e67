"""The skew-splitting sequence helpers and the distributed ranking equal a
plain single-window computation, including for one very heavy key."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wager_risk.functions.ranking import exact_median, global_rank
from wager_risk.functions.sequence import sums_after, with_position, with_previous, with_run_length


@pytest.fixture(scope="module")
def seq(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 12, 1)
    rows = []
    for i in range(3000):
        # one heavy key holding about a third of the rows, plus ties and NULL outcomes
        key = "HOT" if rnd.random() < 0.34 else f"K{rnd.randint(0, 40)}"
        ts = base + dt.timedelta(seconds=rnd.randint(0, 3 * 86400))
        outcome = rnd.choice(["win", "loss", "loss", None, "push"])
        rows.append((key if rnd.random() < 0.97 else None, ts, f"B{rnd.randint(0, 2000):05d}", outcome))
    rows += [rows[5], rows[5], rows[10]]  # exact copies stay adjacent
    return spark.createDataFrame(rows, "k string, ts timestamp_ntz, id string, outcome string")


def _plain_prev(df):
    w = Window.partitionBy("k").orderBy("ts", "id")
    return df.withColumn("p", F.lag("outcome").over(w)).withColumn("h", F.row_number().over(w) > 1)


@pytest.mark.parametrize("seconds", [60, 3600, 86400 * 10])
def test_previous_matches_single_window(seq, seconds):
    got = with_previous(seq, "k", "ts", "id", ["outcome"], seconds)
    exp = _plain_prev(seq)
    a = sorted(map(repr, ((r.k, r.ts, r.id, r.prev_outcome, r.has_prev) for r in got.collect())))
    b = sorted(map(repr, ((r.k, r.ts, r.id, r.p, r.h) for r in exp.collect())))
    assert a == b


@pytest.mark.parametrize("seconds", [60, 3600, 86400 * 10])
def test_sums_after_a_value(seq, seconds):
    rows = seq.withColumn("amount", F.crc32(F.col("id").cast("binary")) % 97)
    totals = {"rows": ("sum", F.lit(1)), "latest": ("max", F.col("ts"))}
    got = sums_after(rows, "k", "ts", "id", "outcome", ["loss", "win"], "amount", totals, seconds)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join") == 0
    expected = _plain_prev(rows).groupBy("k").agg(
        F.count("*").alias("rows"), F.max("ts").alias("latest"),
        *(f(F.when(F.col("p") == v, F.col("amount"))).alias(f"{n}_after_{v}") for v in ("loss", "win") for n, f in (("count", F.count), ("mean", F.avg))),
    )
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.collect()}


@pytest.mark.parametrize("seconds", [60, 7200])
def test_run_length_matches_brute_force(seq, seconds):
    got = with_run_length(
        seq.withColumn("f", F.col("outcome") == "loss"), "k", "ts", "id", "f", seconds, "run"
    )
    by_key = {}
    for r in seq.collect():
        by_key.setdefault(r.k, []).append(r)
    expected = []
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r.ts, r.id))
        run = 0
        for r in rs:
            expected.append((k, r.ts, r.id, run))
            run = run + 1 if r.outcome == "loss" else 0
    assert sorted(map(repr, ((r.k, r.ts, r.id, r.run) for r in got.collect()))) == sorted(map(repr, expected))


def test_position_matches_row_number(seq):
    distinct = seq.dropDuplicates(["k", "ts", "id"])
    got = with_position(distinct, ["k"], "ts", "id", "pos", segment_seconds=3600)
    w = Window.partitionBy("k").orderBy(F.col("ts").desc(), F.col("id").desc())
    exp = distinct.withColumn("pos", F.row_number().over(w))
    assert sorted(((r.k, r.id, r.ts, r.pos) for r in got.collect()), key=repr) == sorted(
        ((r.k, r.id, r.ts, r.pos) for r in exp.collect()), key=repr
    )


def test_global_rank_matches_row_number(spark):
    rnd = random.Random(3)
    rows = [(f"P{i:05d}", rnd.choice([0, 1, 2, 3]), round(rnd.random(), 2)) for i in range(2500)]
    df = spark.createDataFrame(rows, "id string, sev int, score double").repartition(7)
    order = [F.col("sev"), F.col("score").desc(), F.col("id")]
    got = global_rank(df, order, "r")
    exp = df.withColumn("r", F.row_number().over(Window.orderBy(*order)))
    assert sorted((r.id, r.r) for r in got.collect()) == sorted((r.id, r.r) for r in exp.collect())


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 1001])
def test_exact_median_with_ties_and_nulls(spark, n):
    rnd = random.Random(n)
    values = [float(rnd.choice([1, 2, 2, 3, 5, 8, 13])) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 3, "v double")
    assert exact_median(df, "v").first()["median"] == pytest.approx(statistics.median(values))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_segments_follow_the_clock_in_any_zone(spark, zone):
    # The hour after 02:00 doesn't exist in New York on this day; one key is NULL, and so is one time.
    start = dt.datetime(2026, 3, 8, 0, 30)
    rows = [(k, start + dt.timedelta(minutes=7 * i), f"B{i:03d}", str(i)) for i in range(40) for k in ("A", None)]
    rows.append(("A", None, "B999", "no time"))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id string, outcome string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = with_previous(df, "k", "ts", "id", ["outcome"], 1800).collect()
        place = with_position(df, ["k"], "ts", "id", "pos", 1800).collect()
        exp = _plain_prev(df).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted((str(r.k), r.id, str(r.prev_outcome), r.has_prev) for r in got) == sorted(
        (str(r.k), r.id, str(r.p), r.h) for r in exp
    )
    assert sorted(r.pos for r in place if r.k is None) == list(range(1, 41)) and len(place) == 81


def test_plain_defaults_still_match(seq):
    got = with_previous(seq, "k", "ts", "id", ["outcome"])
    exp = _plain_prev(seq)
    assert sorted(((r.k, r.ts, r.id, r.prev_outcome) for r in got.collect()), key=repr) == sorted(
        ((r.k, r.ts, r.id, r.p) for r in exp.collect()), key=repr
    )


def test_latest_per_key_matches_row_number(seq):
    from wager_risk.functions.latest import latest_per_key

    got = latest_per_key(seq, ["k"], ["ts", "id"], ["outcome"])
    w = Window.partitionBy("k").orderBy(F.col("ts").desc(), F.col("id").desc())
    exp = seq.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    assert sorted(((r.k, r.ts, r.id) for r in got.collect()), key=repr) == sorted(((r.k, r.ts, r.id) for r in exp.collect()), key=repr)
