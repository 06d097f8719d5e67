"""Named jobs for the analyst queue and the case workflow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_risk.config import QueuePolicy
from wager_risk.operators import cases, evidence, follow_up, queue, review_documents, triggers
from wager_risk.plans.context import Inputs
from wager_risk.plans.scoring_jobs import as_of_or_default
from wager_risk.sources.store import TableStore, namespace


def _store(spark: SparkSession, base_dir: str, *parts: str) -> TableStore:
    return TableStore(spark, namespace(spark, base_dir, *parts))


def queue_candidates(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Scored players that are neither queued nor already a case."""
    inp = Inputs(spark, base_dir)
    return queue.queue_candidates(inp.scores(as_of_or_default(as_of)), inp.raw.queue_cases, inp.raw.case_status)


def prune_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue without the QUEUED cases of players that lost their score."""
    inp = Inputs(spark, base_dir)
    return queue.prune_queue(inp.raw.queue_cases, inp.player_dim)


def refill_queue(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.datetime | None = None,
    batch_id: str | None = None,
    policy: QueuePolicy = QueuePolicy(),
) -> DataFrame:
    """Top up the queue by category quotas; writes the new queue state (pruned
    rows removed, added rows appended) and returns the added rows."""
    as_of = as_of_or_default(as_of)
    batch_id = batch_id or f"refill-{as_of:%Y%m%dT%H%M%S}"
    inp = Inputs(spark, base_dir)
    pruned = queue.prune_queue(inp.raw.queue_cases, inp.player_dim)
    candidates = queue.queue_candidates(inp.scores(as_of), inp.raw.queue_cases, inp.raw.case_status)
    store = _store(spark, base_dir, "queue", batch_id)
    added = store.write_version(queue.refill_queue(pruned, candidates, as_of, batch_id, policy), "queue_added")
    store.write_version(pruned.unionByName(added), "queue_cases")
    return added


def queue_view(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None, limit: int = 200) -> DataFrame:
    """The analyst's queue listing, newest assignment first."""
    inp = Inputs(spark, base_dir)
    return queue.queue_view(inp.raw.queue_cases, inp.scores(as_of_or_default(as_of)), inp.player_dim, limit)


def search_queue(
    spark: SparkSession, base_dir: str, term: str = "nj", categories: tuple[str, ...] = ("HIGH", "CRITICAL")
) -> DataFrame:
    """Open queue cases matching an id fragment and categories."""
    inp = Inputs(spark, base_dir)
    return queue.search_queue(inp.raw.queue_cases, inp.raw.case_status, inp.raw.score_history, term, categories)


def ranked_candidates(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Every scored player ranked by severity and score."""
    inp = Inputs(spark, base_dir)
    return queue.ranked_candidates(inp.scores(as_of_or_default(as_of)), inp.player_dim)


def review_sample(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.datetime | None = None,
    completed: int | None = None,
    in_progress: int | None = None,
    preferred: tuple[str, ...] = (),
) -> DataFrame:
    """Pick cases for review by quotas; by default as many completed and in
    progress as the case-status table holds (at least one of each)."""
    inp = Inputs(spark, base_dir)
    ranked = queue.ranked_candidates(inp.scores(as_of_or_default(as_of)), inp.player_dim)
    if completed is None or in_progress is None:
        counts = inp.raw.case_status.agg(
            F.count(F.when(F.col("status") == "SUBMITTED", 1)).alias("c"),
            F.count(F.when(F.col("status") == "IN_PROGRESS", 1)).alias("p"),
        ).first()
        completed = max(int(counts["c"]), 1) if completed is None else completed
        in_progress = max(int(counts["p"]), 1) if in_progress is None else in_progress
    return queue.review_sample(ranked, completed, in_progress, preferred)


def apply_case_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold analyst events into case status; writes the new status and queue
    tables and returns the status table."""
    inp = Inputs(spark, base_dir)
    status, new_queue = cases.apply_case_events(inp.raw.case_status, inp.raw.queue_cases, inp.raw.case_events)
    store = _store(spark, base_dir, "case-events")
    written = store.write_version(status, "case_status")
    store.write_version(new_queue, "queue_cases")
    return written


def merge_case_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the live status (events folded) with the imported status table."""
    inp = Inputs(spark, base_dir)
    live = cases.fold_case_events(inp.raw.case_events)
    return cases.merge_case_records(live, inp.raw.case_status)


def case_throughput(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Case workflow speed."""
    return cases.case_throughput(Inputs(spark, base_dir).raw.case_status, as_of_or_default(as_of))


def evidence_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of case work backed by logged queries and prompts."""
    inp = Inputs(spark, base_dir)
    return cases.evidence_coverage(inp.raw.case_status, inp.raw.query_log, inp.raw.prompt_log)


def risk_mix(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Case count and share per current risk category."""
    inp = Inputs(spark, base_dir)
    return cases.risk_mix(inp.raw.case_status, inp.scores(as_of_or_default(as_of)))


def workflow_summary(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One-row workflow dashboard."""
    as_of = as_of_or_default(as_of)
    inp = Inputs(spark, base_dir)
    r = inp.raw
    return cases.workflow_summary(
        r.case_status, r.queue_cases, r.query_log, r.prompt_log, r.nudge_log, inp.scores(as_of), as_of
    )


def case_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest-first activity per player from notes, prompts and queries."""
    r = Inputs(spark, base_dir).raw
    return cases.case_timeline(r.analyst_notes, r.prompt_log, r.query_log)


def log_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's prompt and query history, numbered newest first."""
    r = Inputs(spark, base_dir).raw
    return cases.log_history(r.prompt_log, r.query_log)


def latest_per_player_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest note, nudge and assessment per player."""
    r = Inputs(spark, base_dir).raw
    return cases.latest_per_player(r.analyst_notes, r.nudge_log, r.assessments)


def case_details(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Case detail records of every scored player."""
    as_of = as_of_or_default(as_of)
    inp = Inputs(spark, base_dir)
    activity = evidence.recent_activity(inp.bets, inp.player_dim, as_of, 7)
    return cases.case_details(inp.scores(as_of), inp.player_dim, activity)


def recommended_actions(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Ordered recommended actions and regulatory note of every scored player."""
    inp = Inputs(spark, base_dir)
    scored = inp.scores(as_of_or_default(as_of)).join(
        inp.player_dim.select("player_id", "state_jurisdiction"), "player_id", "left"
    )
    return cases.recommended_actions(scored)


def _trigger_results(inp: Inputs, as_of: dt.datetime) -> DataFrame:
    return triggers.evaluate_triggers(inp.player_dim, inp.raw.player_accounts, inp.bets, inp.raw.score_history, as_of)


def action_options(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Action options per case; state referrals only where the trigger fired."""
    as_of = as_of_or_default(as_of)
    inp = Inputs(spark, base_dir)
    return cases.action_options(inp.scores(as_of), _trigger_results(inp, as_of))


def case_files(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Case-file entries of every player: detail, latest note, prompts,
    queries, timeline and trigger result."""
    as_of = as_of_or_default(as_of)
    inp = Inputs(spark, base_dir)
    r = inp.raw
    activity = evidence.recent_activity(inp.bets, inp.player_dim, as_of, 7)
    details = cases.case_details(inp.scores(as_of), inp.player_dim, activity)
    return cases.case_files(details, r.analyst_notes, r.prompt_log, r.query_log, _trigger_results(inp, as_of))


def analyst_audit_trail(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None, limit: int | None = None) -> DataFrame:
    """Audit listing of cases with their latest note and nudge."""
    inp = Inputs(spark, base_dir)
    r = inp.raw
    return cases.analyst_audit_trail(
        r.case_status, inp.scores(as_of_or_default(as_of)), inp.player_dim, r.analyst_notes, r.nudge_log, limit
    )


def reconcile_audit(spark: SparkSession, base_dir: str, status: str | None = None) -> DataFrame:
    """Audit entries joined to case status, with placeholders for started cases."""
    r = Inputs(spark, base_dir).raw
    return cases.reconcile_audit(r.score_history, r.case_status, r.queue_cases, status)


def case_manifest(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Manifest of the review sample: one row per sampled case with its
    review status and document path."""
    sample = review_sample(spark, base_dir, as_of)
    return cases.case_manifest(sample)


def export_population(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None, cap: int | None = None) -> DataFrame:
    """Players whose case documents are exported: the review manifest, the
    players named in review documents, and all queued players (or the first ``cap``)."""
    from wager_risk.operators import logs

    inp = Inputs(spark, base_dir)
    as_of = as_of_or_default(as_of)
    manifest = case_manifest(spark, base_dir, as_of)
    named = logs.parse_case_reviews(inp.raw.case_reviews).select("player_id")
    return cases.export_population(manifest, named, inp.raw.queue_cases, cap)


def follow_up_reviews(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Risk of every submitted case at submission and on its follow-up date."""
    inp = Inputs(spark, base_dir)
    return follow_up.follow_up_reviews(
        inp.raw.case_status, inp.player_dim, inp.bets, inp.assessments, as_of_or_default(as_of), run=inp.run
    )


def publish_case_reviews(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Write a review document for every started case and return them with their figures.

    Documents go to the table ``case_reviews`` (``doc_path``, ``body``), which
    the parser of review documents reads.
    """
    as_of = as_of_or_default(as_of)
    inp = Inputs(spark, base_dir)
    logs = {"query": inp.raw.query_log, "prompt": inp.raw.prompt_log, "note": inp.raw.analyst_notes}
    reviews = review_documents.review_documents(
        inp.raw.case_status,
        inp.scores(as_of),
        evidence.behavior_metrics(inp.bets, inp.player_dim, as_of, inp.run),
        review_documents.large_payouts(inp.bets, as_of),
        review_documents.logged_work(logs),
    )
    store = _store(spark, base_dir, "case-reviews")
    written = store.write_version(reviews, "reviews")
    store.write_version(written.select(F.concat("case_id", F.lit(".md")).alias("doc_path"), F.col("document").alias("body")), "case_reviews")
    return written
