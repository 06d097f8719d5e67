"""Hand-worked expectations for edge-case players and boundary rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rows import AS_OF, assessments, bets, players, recent

from wager_risk.operators import evidence, features, scoring, staging
from wager_risk.config import RunSettings
from wager_risk.operators.staging import distinct_players


def _series(prefix, player, outcomes, stake=10.0, sport="NFL", hour=14, start_day=6.5):
    out = []
    for i, o in enumerate(outcomes):
        ts = recent(start_day, hour) + dt.timedelta(minutes=7 * i)
        out.append((f"{prefix}{i:04d}", player, ts, sport, stake, o))
    return out


@pytest.fixture(scope="module")
def edge(spark):
    rows = []
    rows += _series("W", "PLR_0001_MA", ["win"] * 10)
    rows += _series("L", "PLR_0002_MA", ["loss"] * 15)
    rows += _series("S", "PLR_0003_NJ", ["loss"])
    rows += _series("T", "PLR_0004_PA", ["win", "loss"] * 10, sport="TABLE_TENNIS")
    rows += _series("N", "PLR_0005_MA", ["win", "loss"] * 12 + ["win"], hour=3)
    rows += _series("P", "PLR_0006_NJ", ["loss", "win"] * 25, stake=0.01)
    rows += _series("G", "PLR_0007_PA", ["win", "loss"] * 15, stake=10000.0)
    rows += _series("X", "PLR_0009_MA", ["win", "loss"] * 9)
    b = staging.clean_bets(bets(spark, rows).withColumn(
        "sport_category", F.when(F.col("bet_id").isin("X0000", "X0001", "X0002"), F.lit(None)).otherwise(F.col("sport_category"))
    ))
    p = distinct_players(staging.clean_players(players(spark, [
        ("PLR_0001_MA", "MA"), ("PLR_0002_MA", "MA"), ("PLR_0003_NJ", "NJ"), ("PLR_0004_PA", "PA"),
        ("PLR_0005_MA", "MA"), ("PLR_0006_NJ", "NJ"), ("PLR_0007_PA", "PA"), ("PLR_0008_MA", "MA"),
        ("PLR_0009_MA", "MA"),
    ])))
    a = staging.clean_assessments(assessments(spark, []).limit(0))
    loss = {r.player_id: r for r in features.loss_chasing(b, AS_OF).collect()}
    drift = {r.player_id: r for r in features.market_drift(b, AS_OF).collect()}
    assess = features.assessment_composite(p, a, AS_OF)
    sc = {r.player_id: r for r in scoring.risk_scores(p, features.loss_chasing(b, AS_OF), features.market_drift(b, AS_OF), assess, AS_OF).collect()}
    activity = {r.player_id: r for r in evidence.recent_activity(b, p, AS_OF).collect()}
    return {"loss": loss, "drift": drift, "scores": sc, "activity": activity, "bets": b, "players": p}


def test_always_wins(edge):
    r = edge["loss"]["PLR_0001_MA"]
    assert r.bet_after_loss_ratio == 0
    assert r.bet_escalation_ratio == 10.0


def test_always_loses(edge):
    r = edge["loss"]["PLR_0002_MA"]
    assert r.bet_after_loss_ratio == pytest.approx(14 / 15)
    assert r.bet_escalation_ratio == 0.0
    assert edge["scores"]["PLR_0002_MA"].loss_chase_score == 1.0


def test_single_bet_has_no_loss_row_but_is_scored(edge):
    assert "PLR_0003_NJ" not in edge["loss"]
    s = edge["scores"]["PLR_0003_NJ"]
    assert s.loss_chase_score == 0 and s.bet_escalation_score == 0


def test_niche_only(edge):
    d = edge["drift"]["PLR_0004_PA"]
    assert d.current_avg_tier_7d == pytest.approx(0.2)
    assert d.tier_drop_pct == pytest.approx(0.0)
    assert d.sport_diversity_ratio == pytest.approx(1.0)


def test_three_am_only(edge):
    s = edge["scores"]["PLR_0005_MA"]
    assert s.temporal_risk_score == 1.0
    assert s.market_drift_score == pytest.approx(0.33)


def test_penny_and_large_stakes(edge):
    assert float(edge["activity"]["PLR_0006_NJ"].total_stake) == pytest.approx(0.50)
    big = edge["activity"]["PLR_0007_PA"]
    assert big.total_stake == pytest.approx(300000.0)
    assert big.max_stake == pytest.approx(big.avg_stake)


def test_no_assessment_and_no_bets(edge):
    s = edge["scores"]["PLR_0008_MA"]
    assert s.assessment_risk_score == pytest.approx(0.5)
    assert s.composite_risk_score == pytest.approx(0.10)
    assert s.risk_category == "LOW"


def test_null_sport_is_tier_half_and_not_a_sport(edge):
    d = edge["drift"]["PLR_0009_MA"]
    assert d.baseline_unique_sports_90d == 1
    assert d.baseline_avg_tier_90d == pytest.approx((15 * 1.0 + 3 * 0.5) / 18)


def test_stake_rounding_and_positive_filter(spark):
    raw = bets(spark, [
        ("B1", "PLR_0001_MA", recent(1), "nfl ", 0.004, "win"),
        ("B2", "PLR_0001_MA", recent(1), "NFL", 0.0, "win"),
        ("B3", "PLR_0001_MA", recent(1), "NFL", -5.0, "win"),
        ("B4", "PLR_0001_MA", None, "NFL", 5.0, "win"),
        ("B5", "PLR_0001_MA", recent(1), "NFL", 0.005, "Loss "),
    ])
    got = {r.bet_id: r for r in staging.clean_bets(raw).collect()}
    assert set(got) == {"B1", "B5"}
    assert float(got["B1"].bet_amount) == 0.0 and got["B1"].sport_category == "NFL"
    assert float(got["B5"].bet_amount) == 0.01 and got["B5"].outcome == "Loss "


def test_window_edges_are_closed(spark):
    rows = [
        ("E1", "PLR_0001_MA", AS_OF - dt.timedelta(days=7), "NFL", 10.0, "loss"),
        ("E2", "PLR_0001_MA", AS_OF, "NFL", 30.0, "win"),
        ("E3", "PLR_0001_MA", AS_OF + dt.timedelta(seconds=1), "NFL", 30.0, "win"),
        ("E4", "PLR_0001_MA", AS_OF - dt.timedelta(days=7, seconds=1), "NFL", 30.0, "win"),
    ]
    r = features.loss_chasing(staging.clean_bets(bets(spark, rows)), AS_OF).collect()[0]
    assert r.total_bets == 2 and r.bets_after_loss == 1
    assert r.avg_bet_after_loss == 30.0


def test_tied_timestamps_order_by_bet_id(spark):
    t = recent(2)
    rows = [("B2", "PLR_0001_MA", t, "NFL", 20.0, "win"), ("B1", "PLR_0001_MA", t, "NFL", 10.0, "loss"),
            ("B3", "PLR_0001_MA", t + dt.timedelta(minutes=1), "NFL", 40.0, "push")]
    r = features.loss_chasing(staging.clean_bets(bets(spark, rows)), AS_OF).collect()[0]
    # order B1 (loss) -> B2 (after loss) -> B3 (after win)
    assert r.bets_after_loss == 1 and r.avg_bet_after_loss == 20.0 and r.avg_bet_after_win == 40.0


def test_two_assessments_on_one_day_pick_greater_id(spark):
    p = distinct_players(staging.clean_players(players(spark, [("PLR_0001_MA", "MA")])))
    a = staging.clean_assessments(assessments(spark, [
        ("A_1", "PLR_0001_MA", dt.date(2026, 12, 1), 10.0, 10.0, 10.0, 90.0),
        ("A_2", "PLR_0001_MA", dt.date(2026, 12, 1), 90.0, 90.0, 90.0, 10.0),
        ("A_0", "PLR_0001_MA", dt.date(2026, 1, 1), 50.0, 50.0, 50.0, 50.0),
    ]))
    r = features.assessment_composite(p, a, AS_OF).collect()[0]
    assert r.assessment_id == "A_2"
    assert r.assessment_risk_score == pytest.approx((0.4 * 90 + 0.25 * 90 + 0.25 * 90 + 0.1 * 90) / 100)


def test_published_composites(spark):
    cases = [
        (0.762, 1.0, 0.042, 0.127, 0.5, 0.598, "MEDIUM"),
        (1.0, 1.0, 0.33, 1.0, 0.873, 0.874, "CRITICAL"),
        (0.935, 1.0, 0.33, 1.0, 0.898, 0.860, "CRITICAL"),
    ]
    df = spark.createDataFrame(
        [(f"P{i}", *c[:5]) for i, c in enumerate(cases)],
        "player_id string, loss_chase_score double, bet_escalation_score double, market_drift_score double, "
        "temporal_risk_score double, assessment_risk_score double",
    )
    got = {r.player_id: r for r in scoring.composite_score(df, AS_OF).collect()}
    for i, c in enumerate(cases):
        assert got[f"P{i}"].composite_risk_score == pytest.approx(c[5], abs=5e-4)
        assert got[f"P{i}"].risk_category == c[6]


def test_driver_ties_go_to_the_earlier_component(spark):
    df = spark.createDataFrame(
        [("A", 1.0, 1.0, 0.33, 1.0, 0.873), ("B", 0.935, 1.0, 0.33, 1.0, 0.898)],
        "player_id string, loss_chase_score double, bet_escalation_score double, market_drift_score double, "
        "temporal_risk_score double, assessment_risk_score double",
    )
    q = {r.player_id: r.primary_driver for r in scoring.intervention_queue(scoring.composite_score(df, AS_OF)).collect()}
    assert q == {"A": "LOSS_CHASE", "B": "BET_ESCALATION"}


# Every player counts as heavy here, so each per-player sequence is cut into
# six-hour segments and stitched back together; results must not change.
SPLIT_EVERY_PLAYER = RunSettings(segment_seconds=900)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_split_sequences_match_reference_sql(spark, request, folder):
    from compare import assert_matches

    from wager_risk.plans.context import Inputs

    base = request.getfixturevalue(folder)
    inp = Inputs(spark, base, run=SPLIT_EVERY_PLAYER)
    assert_matches(inp.scores(AS_OF), base, scoring.SCORE_PLAYERS_SQL)
    assert_matches(
        evidence.behavior_metrics(inp.bets, inp.player_dim, AS_OF, SPLIT_EVERY_PLAYER), base, evidence.BEHAVIOR_METRICS_SQL
    )
    assert_matches(evidence.player_bet_metrics(inp.bets, SPLIT_EVERY_PLAYER), base, evidence.PLAYER_BET_METRICS_SQL)
    assert_matches(evidence.stake_after_outcome(inp.bets, SPLIT_EVERY_PLAYER), base, evidence.STAKE_AFTER_OUTCOME_SQL)
    assert_matches(evidence.chase_states(inp.bets, SPLIT_EVERY_PLAYER), base, evidence.CHASE_STATES_SQL)
    history = inp.raw.score_history
    assert_matches(evidence.category_transitions(history, SPLIT_EVERY_PLAYER), base, evidence.CATEGORY_TRANSITIONS_SQL)


def test_score_trend_directions(spark):
    # Made-up score history: a long history, a single run, a tie in time
    # (broken by audit id), and changes just inside and outside the tolerance.
    t = [dt.datetime(2026, 12, d) for d in range(1, 29)]
    rows = [("P_LONG", f"P_LONG_{i:02d}", t[i], 0.1 + 0.01 * i, "LOW") for i in range(28)]
    rows += [
        ("P_ONE", "P_ONE_1", t[0], 0.5, "MEDIUM"),
        ("P_TIE", "P_TIE_a", t[3], 0.9, "CRITICAL"),
        ("P_TIE", "P_TIE_b", t[3], 0.2, "LOW"),
        ("P_STABLE", "P_STABLE_1", t[0], 0.50, "MEDIUM"),
        ("P_STABLE", "P_STABLE_2", t[1], 0.54, "MEDIUM"),
        ("P_UP", "P_UP_1", t[0], 0.30, "LOW"),
        ("P_UP", "P_UP_2", t[1], 0.70, "HIGH"),
    ]
    history = spark.createDataFrame(
        rows, "player_id string, audit_id string, score_calculated_at timestamp, composite_risk_score double, risk_category string"
    )
    got = {r["player_id"]: r for r in evidence.score_trend(history).collect()}
    assert got["P_LONG"]["runs"] == 28 and got["P_LONG"]["direction"] == "STABLE"
    assert abs(got["P_LONG"]["latest_score"] - 0.37) < 1e-12 and abs(got["P_LONG"]["previous_score"] - 0.36) < 1e-12
    assert got["P_ONE"]["direction"] == "NEW" and got["P_ONE"]["previous_score"] is None
    # Same time: the larger audit id is the newer run.
    assert got["P_TIE"]["latest_score"] == 0.2 and got["P_TIE"]["direction"] == "FALLING"
    assert got["P_STABLE"]["direction"] == "STABLE"
    assert got["P_UP"]["direction"] == "RISING" and got["P_UP"]["latest_category"] == "HIGH"
