"""The weekly routine and follow-up reviews against plain recomputation of every date."""

from __future__ import annotations

import collections
import datetime as dt
import tempfile

from rows import AS_OF, assessments, bets, players

from wager_risk.operators import follow_up, staging
from wager_risk.plans import cycle_jobs, workflow_jobs
from wager_risk.plans.context import Inputs
from wager_risk.sources.schemas import CASE_EVENTS, CASE_STATUS, QUEUE_CASES
from wager_risk.sources.store import TableStore

RANKS = {"LOW": 0, "MEDIUM": 1, "HIGH": 2, "CRITICAL": 3}
QUOTAS = {"CRITICAL": 6, "HIGH": 12, "MEDIUM": 20, "LOW": 5}


def _expected_runs(spark, folder):
    """The routine in plain Python over the scores of each date."""
    events = {(r.event_id, r.case_id, r.player_id, r.event_at) for r in Inputs(spark, folder).raw.case_events.collect()}
    queued, last, stored, out = set(), {}, 0, []
    for run_at in cycle_jobs.WEEKLY_RUNS:
        scores = {r.player_id: r for r in Inputs(spark, folder, loaded_by=run_at).scores(run_at).collect()}
        started = {player for _, _, player, at in events if at <= run_at}
        removed = queued & started
        queued = queued - removed
        waiting = sorted(
            (r for p, r in scores.items() if p not in queued and p not in started),
            key=lambda r: (-round(r.composite_risk_score, 9), r.player_id),
        )
        added = []
        if len(queued) < 20:
            taken = collections.Counter()
            for category in QUOTAS:
                for r in waiting:
                    if r.risk_category == category and taken[category] < QUOTAS[category]:
                        taken[category] += 1
                        added.append(r.player_id)
            added += [r.player_id for r in waiting if r.player_id not in set(added)]
            added = added[: 50 - len(queued)]
        queued |= set(added)
        stored += len(scores)
        escalated = sum(p in last and RANKS[r.risk_category] > RANKS[last[p]] for p, r in scores.items())
        flagged = sum(RANKS[r.risk_category] > 1 for r in scores.values())
        out.append((run_at, len(scores), flagged, escalated, len(removed), len(added), len(queued), stored))
        last = {p: r.risk_category for p, r in scores.items()}
    return out


def test_runs_continue_from_stored_state(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = cycle_jobs.weekly_risk_cycle(spark, sf001, cycle_jobs.WEEKLY_RUNS[:2], store)
    assert first.count() == 2
    rows = sorted(tuple(r) for r in cycle_jobs.weekly_risk_cycle(spark, sf001, store=store).collect())
    assert rows == _expected_runs(spark, sf001)
    again = cycle_jobs.weekly_risk_cycle(spark, sf001, store=store)
    assert sorted(tuple(r) for r in again.collect()) == rows
    assert all(store.versions(name) == [1] for name in store.tables())
    assert cycle_jobs.score_history(spark, store).count() == rows[-1][-1]


def test_follow_up_scores_equal_scoring_runs(spark, sf001):
    got = {r.case_id: r for r in workflow_jobs.follow_up_reviews(spark, sf001).collect()}
    inp = Inputs(spark, sf001)
    players = {r.player_id for r in inp.player_dim.collect()}
    cases = [
        r for r in inp.raw.case_status.collect()
        if r.status == "SUBMITTED" and r.submitted_at and r.submitted_at <= AS_OF and r.player_id in players
    ]
    assert {r.case_id for r in cases} == set(got) and cases
    for case in sorted(cases, key=lambda r: r.case_id)[:: max(1, len(cases) // 3)]:
        row = got[case.case_id]
        day = dt.datetime.combine(case.submitted_at.date(), dt.time())
        before = inp.scores(day).where(f"player_id = '{case.player_id}'").first()
        assert (row.score_before, row.category_before) == (before.composite_risk_score, before.risk_category)
        days = {"CRITICAL": 7, "HIGH": 10}.get(before.risk_category, 14)
        due = day + dt.timedelta(days=days)
        assert (row.follow_up_days, row.due_date) == (days, due.date())
        if due > AS_OF:
            assert row.score_after is row.category_after is row.loss_chase_change is None
        else:
            after = inp.scores(due).where(f"player_id = '{case.player_id}'").first()
            assert (row.score_after, row.category_after) == (after.composite_risk_score, after.risk_category)
            assert abs(row.temporal_risk_change - (after.temporal_risk_score - before.temporal_risk_score)) < 1e-6


def test_scores_on_dates_keep_ids_whole(spark):
    # made-up ids
    ids = ["PLR_0001_MA", "a@b@c", "@", ""]
    requests = spark.createDataFrame([(i, dt.date(2026, 12, 1)) for i in ids], "player_id string, scored_on date")
    got = follow_up.scores_on_dates(staging.clean_bets(bets(spark, [])), staging.clean_assessments(assessments(spark, [])), requests).collect()
    assert sorted((r.player_id, r.scored_on) for r in got) == sorted((i, dt.date(2026, 12, 1)) for i in ids)


def test_case_runs_continue_and_take_late_events(spark):
    # made-up cases: A is submitted in the second run, an old event on B arrives after the first
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def day(d):
        return dt.datetime(2026, 12, d)

    tables = {
        "player_accounts": players(spark, [(p, "MA") for p in "ABCD"]),
        "bet_transactions": bets(spark, []),
        "assessments": assessments(spark, []),
        "case_status": spark.createDataFrame([("CASE-A", "A", "x", "IN_PROGRESS", day(1), None, day(1))], CASE_STATUS),
        "queue_cases": spark.createDataFrame(
            [("CASE-B", "B", "LOW", 0.1, day(2), "q", "QUEUED"), ("CASE-gone", "gone", "LOW", 0.1, day(2), "q", "QUEUED")], QUEUE_CASES
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    events = [("1", "CASE-C", "C", "x", " Start", day(3)), ("2", "CASE-A", "A", "y", "submit", day(20))]

    def land(rows):
        spark.createDataFrame(rows, CASE_EVENTS).write.mode("append").parquet(f"{folder}/case_events.parquet")

    store = TableStore(spark, f"{folder}/store")
    land(events)
    first = cycle_jobs.case_reviews_scope(spark, folder, cycle_jobs.CASE_RUNS[:1], store)
    assert {r.case_id: (r.status, r.queue_status, r.assigned_at) for r in first.collect()} == {
        "CASE-A": ("IN_PROGRESS", None, None), "CASE-B": (None, "QUEUED", day(2)),
        "CASE-C": ("IN_PROGRESS", None, None), "CASE-D": (None, "QUEUED", day(15)),
    }
    land([("3", "CASE-B", "B", "x", "submit", day(4))])
    for _ in range(2):
        got = {r.case_id: tuple(r)[1:] for r in cycle_jobs.case_reviews_scope(spark, folder, store=store).collect()}
        assert got == {
            "CASE-A": ("A", "SUBMITTED", day(1), day(20), None, None),
            "CASE-B": ("B", "SUBMITTED", day(4), day(4), "REMOVED", day(2)),
            "CASE-C": ("C", "IN_PROGRESS", day(3), None, None, None),
            "CASE-D": ("D", None, None, None, "QUEUED", day(15)),
        }
