"""Case records on small, made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from rows import AS_OF

from wager_risk.operators import cases, evidence

DAY = dt.timedelta(days=1)
SCORES = (
    "player_id string, risk_category string, composite_risk_score double, loss_chase_score double, "
    "bet_escalation_score double, market_drift_score double, temporal_risk_score double, "
    "assessment_risk_score double, calculated_at timestamp_ntz"
)


def test_started_cases_without_a_review_get_one_placeholder(spark):
    audit = spark.createDataFrame(
        [
            ("A_1", "A", "HIGH", 0.7, AS_OF - 9 * DAY, "ana", "call"),
            ("B_1", "B", "LOW", 0.1, AS_OF - 9 * DAY, None, None),  # scored, never reviewed
            ("D_1", "D", "LOW", 0.2, AS_OF - 8 * DAY, "bo", "none"),  # reviewed without a case
        ],
        "audit_id string, player_id string, risk_category string, composite_risk_score double, "
        "score_calculated_at timestamp_ntz, analyst_id string, analyst_action string",
    )
    statuses = spark.createDataFrame(
        [("A", "SUBMITTED", AS_OF - DAY), ("B", "IN_PROGRESS", AS_OF)],
        "player_id string, status string, updated_at timestamp_ntz",
    )
    queue = spark.createDataFrame(
        [
            ("CASE-A", "A", "HIGH", 0.7, AS_OF - 3 * DAY),
            ("CASE-B", "B", "LOW", 0.1, AS_OF - 3 * DAY),
            ("CASE-B", "B", "HIGH", 0.6, AS_OF - 2 * DAY),  # assigned again after a new score
            ("CASE-C", "C", "HIGH", 0.8, AS_OF - 2 * DAY),  # not started
        ],
        "case_id string, player_id string, risk_category string, composite_risk_score double, assigned_at timestamp_ntz",
    )
    columns = ("audit_id", "risk_category", "timestamp", "source", "case_status")
    got = cases.reconcile_audit(audit, statuses, queue).select(*columns).collect()
    assert sorted(tuple(r) for r in got) == [
        ("AUTO-CASE-B", "HIGH", AS_OF, "auto", "IN_PROGRESS"),
        ("A_1", "HIGH", AS_OF - 9 * DAY, "audit", "SUBMITTED"),
        ("D_1", "LOW", AS_OF - 8 * DAY, "audit", "NOT_STARTED"),
    ]
    submitted = cases.reconcile_audit(audit, statuses, queue, "SUBMITTED").collect()
    assert [r.audit_id for r in submitted] == ["A_1"]


def test_case_details_hold_week_and_components(spark):
    scores = spark.createDataFrame(
        [("A", "HIGH", 0.7, 0.9, 0.8, 0.1, 0.2, 0.5, AS_OF), ("B", "LOW", 0.1, 0.0, 0.0, 0.0, 0.0, 0.5, AS_OF)], SCORES
    )
    players = spark.createDataFrame([("A", "NJ")], "player_id string, state_jurisdiction string")
    activity = spark.createDataFrame([("A", 4, 125.5)], "player_id string, bet_count long, total_stake double")
    got = {r.player_id: r for r in cases.case_details(scores, players, activity).collect()}
    assert got["A"].case_id == "CASE-A" and got["A"].state_jurisdiction == "NJ"
    assert tuple(got["A"].evidence) == (4, 125.5, 0.9, 0.8, 0.1, 0.2, 0.5)
    # No bets in the week and no account: zeros, and the note for unknown states.
    assert tuple(got["B"].evidence)[:2] == (0, 0.0) and got["B"].state_jurisdiction is None
    assert got["B"].regulatory_note and got["B"].analyst_actions


def test_corroboration_checks_follow_each_state(spark):
    candidates = spark.createDataFrame(
        [("M", "MA", "LOW"), ("N", "NJ", "HIGH"), ("P", "PA", "CRITICAL"), ("Q", "PA", "HIGH")],
        "player_id string, state_jurisdiction string, risk_category string",
    )
    metrics = spark.createDataFrame(
        [
            ("M", 1.0, 0.5, 0.25, 10.0, 100.0),  # exactly ten times the mean does not fire; nights rose by 0.25
            ("N", 1.25, 0.0, 0.0, 10.0, 500.0),
            ("P", 1.25, 0.0, 0.0, 10.0, 10.0),
            ("Q", None, 0.0, 0.0, 10.0, 10.0),
        ],
        "player_id string, escalation_ratio_90d double, night_share_30d double, night_share_90d double, "
        "avg_stake_90d double, max_stake_30d double",
    )
    got = evidence.corroboration_checks(candidates, metrics).collect()
    assert {(r.player_id, r.check_name.split(" ")[0]): r.triggered for r in got} == {
        ("M", "Regulatory"): False,
        ("M", "Temporal"): True,
        ("N", "Regulatory"): True,
        ("N", "Escalation"): True,
        ("P", "Regulatory"): False,
        ("P", "Escalation"): True,
        ("Q", "Regulatory"): False,
        ("Q", "Escalation"): False,
    }
