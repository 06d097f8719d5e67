"""Each job equals its reference SQL (run by DuckDB over the same files), on
the regular tables and on the copy with NULLs, repeated rows and keys."""

from __future__ import annotations

import pytest
from compare import assert_matches

from wager_risk.operators import (
    cases,
    evidence,
    scoring,
)
from wager_risk.plans import  scoring_jobs, workflow_jobs


def test_case_events_match_reference_sql(spark, sf001):
    assert_matches(workflow_jobs.apply_case_events(spark, sf001), sf001, cases.APPLY_CASE_EVENTS_SQL)


def test_flagship_writes_and_matches(spark, sf001):
    written = scoring_jobs.score_players(spark, sf001)
    assert_matches(written, sf001, scoring.SCORE_PLAYERS_SQL)


def test_intervention_queue_matches(spark, sf001):
    assert_matches(scoring_jobs.build_intervention_queue(spark, sf001), sf001, scoring.BUILD_INTERVENTION_QUEUE_SQL)
