"""Studies of the risk model against reference SQL and plain recomputation."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from compare import assert_matches
from pyspark.sql import functions as F
from rows import players

from wager_risk.config import COMPONENTS, ScoringConfig
from wager_risk.operators import exclusions, explanations, staging, studies
from wager_risk.plans import study_jobs
from wager_risk.plans.context import Inputs
from wager_risk.sources.store import TableStore


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.mark.parametrize("job,sql", [
    (study_jobs.audit_explanations, explanations.AUDIT_EXPLANATIONS_SQL),
    (study_jobs.exclusion_breaches, exclusions.EXCLUSION_BREACHES_SQL),
])
def test_reference_sql(spark, sf001, odd_dir, job, sql):
    for folder in (sf001, odd_dir):
        assert_matches(job(spark, folder), folder, sql)


def test_exclusion_periods(spark):
    # made-up histories
    def history(*periods):
        return "[" + ", ".join(f'{{"excluded_at": {a}, "reversed_at": {b}}}' for a, b in periods) + "]"

    day = lambda n: f'"2026-12-{n:02} 00:00:00"'
    texts = {
        "joined": history((day(5), day(9)), (day(1), day(3)), (day(3), day(4)), (day(6), day(7)), (day(12), day(12))),
        "open": history((day(5), "null"), (day(7), day(8)), (day(1), day(2))),
        "odd": history((day(1), '"soon"'), ("null", day(3)), ('"x"', "null"), (day(4), day(2))),
        "cut": history((day(1), day(2)))[:-1],
        "none": None,
    }
    accounts = players(spark, [(p, "PA") for p in texts]).drop("self_exclusion_history")
    accounts = accounts.join(spark.createDataFrame(list(texts.items()), "player_id string, self_exclusion_history string"), "player_id")
    got = sorted((r.player_id, r.excluded_at.day, r.reversed_at and r.reversed_at.day) for r in exclusions.exclusion_periods(accounts).collect())
    assert got == [("joined", 1, 4), ("joined", 5, 9), ("open", 1, 2), ("open", 5, None)]
    assert {r.player_id for r in exclusions.unreadable_histories(accounts).collect()} == {"odd", "cut"}


def test_restated_scores(spark, sf0001, store):
    runs = [dt.datetime(2026, 12, 25), dt.datetime(2027, 1, 1)]
    got = {(r.run_at, r.player_id): r for r in study_jobs.restate_risk_scores(spark, sf0001, runs, store).collect()}
    expected = 0
    for run_at in runs:
        then, now = ({r.player_id: r for r in Inputs(spark, sf0001, loaded_by=by).scores(run_at).collect()} for by in (run_at, None))
        raw = Inputs(spark, sf0001).raw.bet_transactions.where((F.col("loaded_at") > run_at) & (F.col("bet_timestamp") <= run_at))
        late = {r.player_id: r["count"] for r in staging.clean_bets(raw.where(F.col("bet_timestamp") >= run_at - dt.timedelta(days=90))).groupBy("player_id").count().collect()}
        for player in late.keys() & then.keys():
            row, a, b = got[run_at, player], then[player], now[player]
            assert (row.late_bets, row.category_stored, row.category_restated) == (late[player], a.risk_category, b.risk_category)
            assert (row.score_stored, row.score_restated) == pytest.approx((a.composite_risk_score, b.composite_risk_score))
            assert row.missed == (b.risk_category in ("HIGH", "CRITICAL") and a.risk_category not in ("HIGH", "CRITICAL"))
            expected += 1
    assert len(got) == expected > 0
    again = study_jobs.restate_risk_scores(spark, sf0001, runs, store)
    assert {(r.run_at, r.player_id): r for r in again.collect()} == got
    assert all(len(store.versions(f"scores_{run:%Y%m%dT%H%M%S}")) == 1 for run in runs)


def test_nearest_partners(spark):
    rnd = random.Random(4)
    score = lambda: rnd.choice([0.0, 1.0, 0.1, 0.25, rnd.random(), rnd.random() / 100])
    seekers = [(f"A{i}", rnd.choice("XYZ"), score()) for i in range(300)]
    offers = [(f"B{i}", rnd.choice("XY"), score()) for i in range(60)]
    schema = "player_id string, risk_category string, score double"
    got = dict(map(tuple, studies.nearest_partners(spark.createDataFrame(seekers, schema), spark.createDataFrame(offers, schema)).collect()))
    for player, category, value in seekers:
        near = min(((round(abs(s - value), 9), p) for p, c, s in offers if c == category), default=(0, None))
        assert got[player] == near[1]
    assert len(got) == len(seekers)


def test_nudge_effect(spark, sf001):
    start, end, as_of = dt.datetime(2026, 11, 20), dt.datetime(2026, 12, 18), dt.datetime(2027, 1, 1)
    inp = Inputs(spark, sf001)
    before, after = ({r.player_id: r for r in inp.scores(at).collect()} for at in (start, as_of))
    first: dict[str, dt.datetime] = {}
    for r in inp.raw.nudge_log.collect():
        first[r.player_id] = min(first.get(r.player_id, r.created_at), r.created_at)
    got = {r.player_id: r for r in study_jobs.nudge_effect(spark, sf001).collect()}
    assert got.keys() == {p for p, at in first.items() if start <= at < end and p in before} and got
    for player, row in got.items():
        own = before[player]
        found = [(round(abs(r.composite_risk_score - own.composite_risk_score), 9), p) for p, r in before.items() if p not in first and r.risk_category == own.risk_category]
        partner = min(found, default=(0, None))[1]
        assert row.partner_id == partner
        if partner:
            change = [after[p].composite_risk_score - before[p].composite_risk_score for p in (player, partner)]
            assert row.effect == pytest.approx(change[0] - change[1], abs=2e-6)


def test_fitted_weights(spark, sf001):
    rows = study_jobs.fit_risk_weights(spark, sf001).collect()
    weights = np.array([r.weight_fitted for r in rows])
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1) and len(rows) == 5
    risky = {}
    for r in Inputs(spark, sf001).players.where("risk_cohort IS NOT NULL").collect():
        risky[r.player_id] = risky.get(r.player_id, False) or r.risk_cohort in study_jobs.RISKY_COHORTS
    scores = [r for r in Inputs(spark, sf001).scores().collect() if r.player_id in risky]
    x, y = np.array([[r[c] for c in COMPONENTS] for r in scores]), np.array([risky[r.player_id] for r in scores])

    def error(w):
        off = (x @ w - y) ** 2
        return (off[y].mean() + off[~y].mean()) / 2

    assert rows[0].error_fitted == pytest.approx(error(weights)) and rows[0].error_now == pytest.approx(error(np.array(ScoringConfig().weights)))
    tried = np.random.default_rng(1).dirichlet(np.ones(5) / 2, 20_000)
    assert min(map(error, tried)) >= rows[0].error_fitted - 1e-12
    one_group = study_jobs.studies.fit_risk_weights(Inputs(spark, sf001).scores(), Inputs(spark, sf001).players, ())
    assert {(r.weight_fitted, r.error_now, r.error_fitted) for r in one_group.collect()} == {(None, None, None)}
