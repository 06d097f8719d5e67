"""Appending to the workflow logs, and review documents that read back."""

from __future__ import annotations

import datetime as dt
import tempfile
from wager_risk.plans import log_jobs
from wager_risk.sources import schemas
from wager_risk.sources.store import TableStore

AT = dt.datetime(2026, 12, 20)


def test_submissions_are_checked_and_stored_once(spark):
    # made-up prompts: a stored one without text, one to redact, one too short, one for no valid player
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    old = spark.createDataFrame([("L0", "PLR_0001_MA", "ana", None, AT)], "log_id string, player_id string, analyst_id string, prompt_text string, created_at timestamp_ntz")
    new = [
        ("L1", "PLR_0001_MA", "ana", "  write to a.b@mail.example.org  ", None, AT, None, None),
        ("L2", "PLR_0001_MA", "ana", "short", None, AT, None, None),
        ("L3", "someone", "ana", "how often at night?", None, AT, None, None),
    ]
    sent = spark.createDataFrame(new * 2, schemas.PROMPT_LOG)
    for _ in range(2):
        got = log_jobs.append_workflow_logs({"prompt_log": (old, sent)}, store).collect()
        assert sorted((r.log_name, r.log_id, r.text) for r in got if r.text) == [("prompts", "L1", "write to [REDACTED_EMAIL]")]
        assert sorted(r.log_id for r in got) == ["L0", "L1"]
    rejected = {r.log_id: r.problems for r in store.read_log("rejected_prompt_log").collect()}
    assert rejected == {"L2": ["prompt_text_length_8_3000"], "L3": ["player_id_format"]}
    assert store.versions("prompt_log") == store.versions("rejected_prompt_log") == [1]


def test_gaps_of_queries_are_filled(spark):
    # a made-up query without prompt, draft or summary
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    row = ("Q1", "PLR_0001_MA", "ana", None, None, "SELECT 1 AS n", "count bets", None, '["n"]', "[[1]]", 1, 5, AT)
    sent = spark.createDataFrame([row], schemas.QUERY_LOG)
    r = log_jobs.append_submissions(sent.limit(0), sent, "query_log", store).first()
    assert (r.prompt_text, r.draft_sql, r.result_summary) == ("count bets", "SELECT 1 AS n", "Returned 1 rows in 5 ms. Columns: n")
