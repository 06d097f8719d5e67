"""Case workflow: status folding, record merging, case details and files,
audit trail, timelines, action lists and workflow reporting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wager_risk.config import CATEGORIES
from wager_risk.functions.columns import safe_ratio, ts_lit
from wager_risk.functions.sequence import with_position
from wager_risk.operators.queue import QUEUE_COLUMNS, case_id
from wager_risk.policy import DEFAULT_POLICY, CasePolicy, applicable

STATUS_COLUMNS = ("case_id", "player_id", "analyst_id", "status", "started_at", "submitted_at", "updated_at")


# -- status folding --------------------------------------------------------------

def fold_case_events(events: DataFrame) -> DataFrame:
    """One current status per case from its start and submit events.

    Ordered by (event_at, event_id): the last event decides the status and
    gives analyst and update time; started_at is the latest start (or, with
    no start at all, the first submit); submitted_at is the last event's time
    when it is a submit.  Everything is a per-case aggregate that combines
    map-side, so a case with many clicks is no hot spot; repeated deliveries
    of an event do not change any of the aggregates.
    """
    e = events.withColumn("action", F.lower(F.trim("action"))).where(F.col("action").isin("start", "submit"))
    key = F.struct("event_at", "event_id")
    agg = e.groupBy("case_id").agg(
        F.max(F.struct(key.alias("k"), F.col("action"), F.col("analyst_id"), F.col("player_id"))).alias("last"),
        F.max(F.when(F.col("action") == "start", key)).alias("last_start"),
        F.min(F.when(F.col("action") == "submit", key)).alias("first_submit"),
    )
    is_submit = F.col("last.action") == "submit"
    return agg.select(
        "case_id",
        F.col("last.player_id").alias("player_id"),
        F.col("last.analyst_id").alias("analyst_id"),
        F.when(is_submit, "SUBMITTED").otherwise("IN_PROGRESS").alias("status"),
        F.coalesce(F.col("last_start.event_at"), F.col("first_submit.event_at")).alias("started_at"),
        F.when(is_submit, F.col("last.k.event_at")).alias("submitted_at"),
        F.col("last.k.event_at").alias("updated_at"),
        F.col("last_start.event_at").alias("last_start_at"),
    )


def apply_case_events(
    statuses: DataFrame, queue: DataFrame, events: DataFrame, keep_start: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Fold events into the status table and mark their queue rows REMOVED.

    Returns ``(statuses, queue)``: cases with events get their folded row,
    others keep theirs; one row per case.  With ``keep_start``, a case whose
    start is not among ``events`` keeps the start time of its status row.
    """
    folded = fold_case_events(events)
    if keep_start:
        before = statuses.groupBy("case_id").agg(F.max("started_at").alias("_before"))
        folded = folded.join(before, "case_id", "left").withColumn("started_at", F.coalesce("last_start_at", "_before", "started_at"))
    touched = folded.select("case_id")
    kept = statuses.join(touched, "case_id", "left_anti")
    new_status = folded.select(*STATUS_COLUMNS).unionByName(kept.select(*STATUS_COLUMNS))
    hit = queue.join(touched.withColumn("_hit", F.lit(True)), "case_id", "left")
    new_queue = hit.withColumn(
        "status", F.when(F.col("_hit"), F.lit("REMOVED")).otherwise(F.col("status"))
    ).select(*QUEUE_COLUMNS)
    return new_status, new_queue


def current_cases(statuses: DataFrame, queue: DataFrame) -> DataFrame:
    """One row per case of the status table or the queue: player, status and
    times, and its queue status with the latest assignment under that status.
    A case with any QUEUED row counts as QUEUED, others of the queue as REMOVED."""
    state = F.struct("updated_at", "player_id", "status", "started_at", "submitted_at")
    s = statuses.where(F.col("case_id").isNotNull()).groupBy("case_id").agg(F.max(state).alias("_s"))
    queued = F.coalesce(F.col("status") == "QUEUED", F.lit(False))
    row = F.struct(queued.alias("queued"), "assigned_at")
    q = queue.where(F.col("case_id").isNotNull()).groupBy("case_id").agg(F.max(row).alias("_q"), F.max("player_id").alias("_player"))
    return s.join(q, "case_id", "full").select(
        "case_id",
        F.coalesce("_s.player_id", "_player").alias("player_id"),
        "_s.status",
        "_s.started_at",
        "_s.submitted_at",
        F.when(F.col("_q.queued"), "QUEUED").when(F.col("_q").isNotNull(), "REMOVED").alias("queue_status"),
        "_q.assigned_at",
    )


def merge_case_records(live: DataFrame, imported: DataFrame) -> DataFrame:
    """One row per case: the live row when present, else the imported one."""
    rest = imported.join(live.select("case_id"), "case_id", "left_anti")
    return live.select(*STATUS_COLUMNS).unionByName(rest.select(*STATUS_COLUMNS))


# -- reporting -------------------------------------------------------------------

def _minute(c: str) -> Column:
    return F.date_trunc("minute", F.col(c))


def case_throughput(statuses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Cases started, in progress and submitted; mean hours to submit and mean
    hours open, from whole-minute differences (NULL or negative mean -> 0)."""
    minutes_to_submit = F.timestamp_diff("MINUTE", _minute("started_at"), _minute("submitted_at"))
    minutes_open = F.timestamp_diff("MINUTE", _minute("started_at"), F.date_trunc("minute", ts_lit(as_of)))
    sub = F.col("status") == "SUBMITTED"
    prog = F.col("status") == "IN_PROGRESS"
    agg = statuses.agg(
        F.count(F.lit(1)).alias("started"),
        F.count(F.when(prog, F.lit(1))).alias("in_progress"),
        F.count(F.when(sub, F.lit(1))).alias("submitted"),
        F.avg(F.when(sub & F.col("started_at").isNotNull() & F.col("submitted_at").isNotNull(), minutes_to_submit)).alias("_s"),
        F.avg(F.when(prog & F.col("started_at").isNotNull(), minutes_open)).alias("_o"),
    )

    def hours(c: str) -> Column:
        h = F.col(c) / 60.0
        return F.when(h.isNull() | (h < 0), F.lit(0.0)).otherwise(h)

    return agg.select(
        "started", "in_progress", "submitted", hours("_s").alias("avg_hours_to_submit"), hours("_o").alias("avg_hours_open")
    )


def evidence_coverage(statuses: DataFrame, queries: DataFrame, prompts: DataFrame) -> DataFrame:
    """How much case work is backed by logs: log totals, share of case players
    with any logged query or prompt (capped at 1; the sets are not
    intersected), and logs per case."""
    logged = queries.select("player_id").unionByName(prompts.select("player_id"))
    one = (
        statuses.agg(F.count(F.lit(1)).alias("_cases"), F.countDistinct("player_id").alias("case_players"))
        .withColumn("query_logs", queries.select(F.count(F.lit(1))).scalar())
        .withColumn("prompt_logs", prompts.select(F.count(F.lit(1))).scalar())
        .withColumn("_logged", logged.select(F.countDistinct("player_id")).scalar())
    )
    return one.select(
        "query_logs",
        "prompt_logs",
        "case_players",
        F.when(F.col("case_players") > 0, F.least(F.col("_logged") / F.col("case_players"), F.lit(1.0)))
        .otherwise(F.lit(0.0))
        .alias("coverage"),
        safe_ratio(F.col("query_logs") + F.col("prompt_logs"), F.col("_cases")).alias("logs_per_case"),
    )


def risk_mix(statuses: DataFrame, scores: DataFrame) -> DataFrame:
    """Case count and share per category among cases with a current score,
    zero-filled for all four categories."""
    spark = statuses.sparkSession
    cats = spark.createDataFrame([(c,) for c in CATEGORIES], "risk_category string")
    scored = statuses.select("player_id").join(scores.select("player_id", "risk_category"), "player_id", "inner")
    counts = scored.groupBy("risk_category").agg(F.count(F.lit(1)).alias("cases"))
    total = counts.select(F.sum("cases")).scalar()
    j = F.broadcast(cats).join(counts, "risk_category", "left")
    n = F.coalesce(F.col("cases"), F.lit(0)).cast("long")
    return j.select("risk_category", n.alias("cases"), safe_ratio(n, total).alias("share"))


def workflow_summary(
    statuses: DataFrame,
    queue: DataFrame,
    queries: DataFrame,
    prompts: DataFrame,
    nudges: DataFrame,
    scores: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """One-row dashboard: throughput, coverage, nudge count, queue funnel and
    the risk mix as a map from category to case count."""
    thr = case_throughput(statuses, as_of)
    cov = evidence_coverage(statuses, queries, prompts).select(F.struct("coverage", "logs_per_case")).scalar()
    # risk_mix has one row per category (four), so the map is tiny.
    mix = risk_mix(statuses, scores).select(F.map_from_entries(F.collect_list(F.struct("risk_category", "cases")))).scalar()
    queued = queue.where(F.col("status") == "QUEUED").select(F.countDistinct("case_id")).scalar()
    n = nudges.select(F.count(F.lit(1))).scalar()
    return thr.select(
        "started", "in_progress", "submitted", "avg_hours_to_submit", "avg_hours_open",
        cov.getField("coverage").alias("coverage"),
        cov.getField("logs_per_case").alias("logs_per_case"),
        n.alias("nudges"),
        queued.alias("queued"),
        mix.alias("risk_mix"),
    )


# -- timelines and logs ----------------------------------------------------------

def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def case_timeline(notes: DataFrame, prompts: DataFrame, queries: DataFrame) -> DataFrame:
    """One event per log row: analyst notes, assistant prompts and evidence
    queries, newest first per player (ties by log id)."""
    return timeline_events(notes, prompts, queries).orderBy(
        "player_id", F.col("event_at").desc_nulls_last(), F.col("log_id").asc()
    )


def timeline_events(notes: DataFrame, prompts: DataFrame, queries: DataFrame) -> DataFrame:
    """The unsorted events behind ``case_timeline``."""
    n = notes.select(
        "player_id", "log_id", F.lit("Analyst note").alias("kind"),
        F.concat(_text("analyst_action"), F.lit(": "), _text("analyst_notes")).alias("detail"),
        F.col("created_at").alias("event_at"),
    )
    p = prompts.select(
        "player_id", "log_id", F.lit("AI draft").alias("kind"), _text("prompt_text").alias("detail"),
        F.col("created_at").alias("event_at"),
    )
    q = queries.select(
        "player_id", "log_id", F.lit("SQL query").alias("kind"),
        F.concat(_text("purpose"), F.lit(": "), _text("result_summary")).alias("detail"),
        F.col("created_at").alias("event_at"),
    )
    return n.unionByName(p).unionByName(q)


def log_history(prompts: DataFrame, queries: DataFrame) -> DataFrame:
    """Each player's prompt and query log, numbered newest first per source
    (ties by log id descending)."""
    rows = prompts.select(F.lit("prompt").alias("source"), "player_id", "log_id", "created_at").unionByName(
        queries.select(F.lit("query").alias("source"), "player_id", "log_id", "created_at")
    )
    return with_position(rows, ["source", "player_id"], "created_at", "log_id", "position").select(
        "source", "player_id", "log_id", "created_at", "position"
    )


def latest_per_player(notes: DataFrame, nudges: DataFrame, assessments: DataFrame) -> DataFrame:
    """Latest note, nudge and assessment per player in one aggregation: the
    three logs are stacked and reduced with ``max`` over (time, id) structs."""
    null_pick = F.lit(None).cast("struct<t:timestamp_ntz,id:string>")
    null_assess = F.lit(None).cast("struct<t:date,id:string>")
    stacked = (
        notes.select("player_id", F.struct(F.col("created_at").alias("t"), F.col("log_id").alias("id")).alias("note"),
                     null_pick.alias("nudge"), null_assess.alias("assess"))
        .unionByName(nudges.select("player_id", null_pick.alias("note"),
                                   F.struct(F.col("created_at").alias("t"), F.col("log_id").alias("id")).alias("nudge"),
                                   null_assess.alias("assess")))
        .unionByName(assessments.where(F.col("assessment_id").isNotNull()).select(
            "player_id", null_pick.alias("note"), null_pick.alias("nudge"),
            F.struct(F.col("assessment_date").alias("t"), F.col("assessment_id").alias("id")).alias("assess")))
        .where(F.col("player_id").isNotNull())
    )
    agg = stacked.groupBy("player_id").agg(F.max("note").alias("n"), F.max("nudge").alias("g"), F.max("assess").alias("a"))
    return agg.select(
        "player_id",
        F.col("n.id").alias("note_log_id"), F.col("n.t").alias("note_created_at"),
        F.col("g.id").alias("nudge_log_id"), F.col("g.t").alias("nudge_created_at"),
        F.col("a.id").alias("assessment_id"), F.col("a.t").alias("assessment_date"),
    )


# -- actions ---------------------------------------------------------------------

def regulatory_note(policy: CasePolicy, category: Column, state: Column) -> Column:
    notes = applicable(policy.notes, category, state)
    return F.when(F.size(notes) > 0, F.array_join(notes, "; ")).otherwise(policy.other_note)


def recommended_actions(cases: DataFrame, policy: CasePolicy = DEFAULT_POLICY) -> DataFrame:
    """The policy's recommendations and note for each case, by category and state
    (``risk_category``, ``state_jurisdiction``)."""
    category, state = F.col("risk_category"), F.col("state_jurisdiction")
    return cases.select(
        case_id(F.col("player_id")).alias("case_id"),
        "player_id",
        "risk_category",
        "state_jurisdiction",
        applicable(policy.recommendations, category, state).alias("actions"),
        regulatory_note(policy, category, state).alias("regulatory_note"),
    )


def action_options(cases: DataFrame, trigger_results: DataFrame, policy: CasePolicy = DEFAULT_POLICY) -> DataFrame:
    """What an analyst can choose for each case; a case without a category has the
    options of HIGH, and a state's own options need its trigger to have fired."""
    # At most one trigger per state, so the list holds a few values.
    fired = trigger_results.where("triggered").groupBy("player_id").agg(F.collect_set("state").alias("fired"))
    category = F.coalesce("risk_category", F.lit("HIGH"))
    return cases.join(fired, "player_id", "left").select(
        case_id(F.col("player_id")).alias("case_id"),
        "player_id",
        "risk_category",
        applicable(policy.options, category, F.lit(None).cast("string"), F.col("fired")).alias("action_options"),
    )


# -- case details, files and audit -----------------------------------------------

def case_details(
    scores: DataFrame, player_dim: DataFrame, activity: DataFrame, policy: CasePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Per scored player: case id, score, state, an evidence record (7-day
    count and total stake plus the five components), recommended actions and
    regulatory note."""
    j = scores.join(player_dim.select("player_id", "state_jurisdiction"), "player_id", "left").join(
        activity.select("player_id", "bet_count", "total_stake"), "player_id", "left"
    )
    evidence = F.struct(
        F.coalesce(F.col("bet_count"), F.lit(0)).cast("long").alias("total_bets_7d"),
        F.coalesce(F.col("total_stake"), F.lit(0.0)).alias("total_wagered_7d"),
        "loss_chase_score", "bet_escalation_score", "market_drift_score", "temporal_risk_score", "assessment_risk_score",
    )
    return j.select(
        case_id(F.col("player_id")).alias("case_id"),
        "player_id",
        "risk_category",
        "composite_risk_score",
        F.col("calculated_at").alias("score_calculated_at"),
        "state_jurisdiction",
        evidence.alias("evidence"),
        regulatory_note(policy, F.col("risk_category"), F.col("state_jurisdiction")).alias("regulatory_note"),
        applicable(policy.recommendations, F.col("risk_category"), F.col("state_jurisdiction")).alias("analyst_actions"),
    )


def case_files(
    details: DataFrame,
    notes: DataFrame,
    prompts: DataFrame,
    queries: DataFrame,
    trigger_results: DataFrame,
) -> DataFrame:
    """Case files as entries: one row per (player, section, position).

    Sections: ``detail`` (the case detail record), ``note`` (latest analyst
    note), ``prompt`` and ``query`` (each log, newest first), ``timeline``
    (all three logs, newest first) and ``trigger`` (latest check).  The
    payload is the section's nested record as JSON.  Keeping one row per
    entry, instead of one giant row per player, means an account with a very
    long history never has to fit in a single row or task; one player's case
    file is a filter on ``player_id``.
    """
    det = details.select(
        "player_id", F.lit("detail").alias("section"), F.lit(1).alias("position"),
        F.col("score_calculated_at").alias("event_at"), F.to_json(F.struct(*details.columns)).alias("payload"),
    )
    latest = notes.groupBy("player_id").agg(
        F.max(F.struct("created_at", "log_id", "analyst_id", "analyst_action", "analyst_notes")).alias("n")
    )
    note = latest.select(
        "player_id", F.lit("note").alias("section"), F.lit(1).alias("position"), F.col("n.created_at").alias("event_at"),
        F.to_json(F.col("n")).alias("payload"),
    )
    def numbered(rows: DataFrame, section: str, time: str, *columns: str) -> DataFrame:
        entries = rows.select("player_id", "log_id", F.col(time).alias("event_at"), F.to_json(F.struct(*columns)).alias("payload"))
        return with_position(entries, ["player_id"], "event_at", "log_id", "position").select(
            "player_id", F.lit(section).alias("section"), "position", "event_at", "payload"
        )

    p = numbered(prompts, "prompt", "created_at", "log_id", "prompt_text", "response_text", "route_type", "tool_used", "created_at")
    q = numbered(queries, "query", "created_at", "log_id", "purpose", "final_sql", "result_summary", "row_count", "created_at")
    tl = numbered(timeline_events(notes, prompts, queries), "timeline", "event_at", "log_id", "kind", "detail", "event_at")
    trig = trigger_results.select(
        "player_id", F.lit("trigger").alias("section"), F.lit(1).alias("position"), F.col("created_at").alias("event_at"),
        F.to_json(F.struct("state", "rule", "triggered", "reason", "created_at")).alias("payload"),
    )
    entries = det.unionByName(note).unionByName(p).unionByName(q).unionByName(tl).unionByName(trig)
    return entries.select(case_id(F.col("player_id")).alias("case_id"), "player_id", "section", "position", "event_at", "payload")


def analyst_audit_trail(
    statuses: DataFrame,
    scores: DataFrame,
    player_dim: DataFrame,
    notes: DataFrame,
    nudges: DataFrame,
    limit: int | None = None,
) -> DataFrame:
    """Cases with their latest note and nudge, newest update first.

    An empty action becomes "Decided" or "Opened"
    by status, an empty note "(none)", a missing category
    HIGH; the time is the note's, else the case update time.  All cases are
    listed unless ``limit`` is given.
    """
    top = statuses
    if limit is not None:
        top = statuses.orderBy(F.col("updated_at").desc_nulls_last(), F.col("case_id")).limit(limit)
    ln = notes.groupBy("player_id").agg(
        F.max(F.struct("created_at", "log_id", "analyst_action", "analyst_notes")).alias("n")
    )
    lg = nudges.groupBy("player_id").agg(
        F.max(F.struct("created_at", "log_id", "final_nudge", "validation_status")).alias("g")
    )
    j = (
        top.join(scores.select("player_id", "risk_category"), "player_id", "left")
        .join(player_dim.select("player_id", "state_jurisdiction"), "player_id", "left")
        .join(ln, "player_id", "left")
        .join(lg, "player_id", "left")
    )
    action = F.col("n.analyst_action")
    default_action = F.when(F.col("status") == "SUBMITTED", "Decided").otherwise("Opened")
    note = F.col("n.analyst_notes")
    nudge = F.col("g.final_nudge")
    return j.select(
        F.col("case_id").alias("audit_id"),
        "case_id",
        "player_id",
        "analyst_id",
        F.when(F.coalesce(F.length(action), F.lit(0)) > 0, action).otherwise(default_action).alias("action"),
        F.coalesce(F.col("risk_category"), F.lit("HIGH")).alias("risk_category"),
        "state_jurisdiction",
        F.coalesce(F.col("n.created_at"), F.col("updated_at")).alias("timestamp"),
        F.when(F.coalesce(F.length(note), F.lit(0)) > 0, note).otherwise(F.lit("(none)")).alias("notes"),
        F.col("g.validation_status").alias("nudge_status"),
        F.when(F.length(nudge) > 0, nudge).alias("nudge"),
        "updated_at",
    ).orderBy(F.col("updated_at").desc_nulls_last(), F.col("case_id"))


def reconcile_audit(
    audit: DataFrame, statuses: DataFrame, queue: DataFrame, status: str | None = None
) -> DataFrame:
    """Audit entries with their case status (NOT_STARTED without one), plus
    ``AUTO-<case_id>`` placeholder entries for queue cases that have a status
    but no audit entry (one per case, from its newest assignment); optionally
    only one status.  Only runs that an analyst
    reviewed are audit entries; others are plain scores."""
    audit = audit.where(F.col("analyst_id").isNotNull())
    st = statuses.select("player_id", F.col("status").alias("case_status"), "updated_at")
    entries = audit.select(
        "audit_id", "player_id", "risk_category", "composite_risk_score",
        F.col("score_calculated_at").alias("timestamp"), "analyst_id", "analyst_action",
    ).withColumn("source", F.lit("audit"))
    with_status = entries.join(st.drop("updated_at"), "player_id", "left").withColumn(
        "case_status", F.coalesce(F.col("case_status"), F.lit("NOT_STARTED"))
    )
    latest = F.max(F.struct("assigned_at", "risk_category", "composite_risk_score")).alias("q")
    q = queue.groupBy("case_id", "player_id").agg(latest).select("case_id", "player_id", "q.risk_category", "q.composite_risk_score")
    auto = (
        q.join(st, "player_id", "inner")
        .join(audit.select("player_id").distinct(), "player_id", "left_anti")
        .select(
            F.concat(F.lit("AUTO-"), F.col("case_id")).alias("audit_id"), "player_id", "risk_category",
            "composite_risk_score", F.col("updated_at").alias("timestamp"),
            F.lit(None).cast("string").alias("analyst_id"), F.lit(None).cast("string").alias("analyst_action"),
            F.lit("auto").alias("source"), "case_status",
        )
    )
    out = with_status.unionByName(auto)
    if status is not None:
        out = out.where(F.col("case_status") == status)
    return out


# --- Reference SQL (DuckDB) over the raw tables, as_of 2027-01-01 ---

_FOLDED_SQL = """
WITH e AS (SELECT DISTINCT event_id, case_id, player_id, analyst_id, lower(trim(action)) AS action, event_at
           FROM case_events WHERE lower(trim(action)) IN ('start', 'submit')),
o AS (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY event_at DESC, event_id DESC) AS rn_last FROM e),
f AS (SELECT o.case_id, o.player_id, o.analyst_id,
             CASE WHEN o.action = 'submit' THEN 'SUBMITTED' ELSE 'IN_PROGRESS' END AS status,
             coalesce((SELECT max(x.event_at) FROM e x WHERE x.case_id = o.case_id AND x.action = 'start'
                       AND (x.event_at, x.event_id) = (SELECT max((y.event_at, y.event_id)) FROM e y
                                                      WHERE y.case_id = o.case_id AND y.action = 'start')),
                      (SELECT min(x.event_at) FROM e x WHERE x.case_id = o.case_id AND x.action = 'submit')) AS started_at,
             CASE WHEN o.action = 'submit' THEN o.event_at END AS submitted_at,
             o.event_at AS updated_at
      FROM o WHERE rn_last = 1)
"""

APPLY_CASE_EVENTS_SQL = f"""
{_FOLDED_SQL}
SELECT case_id, player_id, analyst_id, status, started_at, submitted_at, updated_at FROM f
UNION ALL
SELECT case_id, player_id, analyst_id, status, started_at, submitted_at, updated_at FROM case_status
WHERE case_id NOT IN (SELECT case_id FROM f)
"""

MERGE_CASE_RECORDS_SQL = APPLY_CASE_EVENTS_SQL

CASE_THROUGHPUT_SQL = """
SELECT count(*) AS started,
       count(*) FILTER (WHERE status = 'IN_PROGRESS') AS in_progress,
       count(*) FILTER (WHERE status = 'SUBMITTED') AS submitted,
       coalesce(greatest(avg(datediff('minute', date_trunc('minute', started_at), date_trunc('minute', submitted_at)))
                FILTER (WHERE status = 'SUBMITTED' AND started_at IS NOT NULL AND submitted_at IS NOT NULL) / 60.0, 0), 0)
         AS avg_hours_to_submit,
       coalesce(greatest(avg(datediff('minute', date_trunc('minute', started_at), TIMESTAMP '2027-01-01'))
                FILTER (WHERE status = 'IN_PROGRESS' AND started_at IS NOT NULL) / 60.0, 0), 0) AS avg_hours_open
FROM case_status
"""

EVIDENCE_COVERAGE_SQL = """
WITH c AS (SELECT count(*) AS n, count(DISTINCT player_id) AS case_players FROM case_status),
l AS (SELECT count(DISTINCT player_id) AS logged FROM (SELECT player_id FROM query_log UNION ALL SELECT player_id FROM prompt_log))
SELECT (SELECT count(*) FROM query_log) AS query_logs, (SELECT count(*) FROM prompt_log) AS prompt_logs,
       c.case_players,
       CASE WHEN c.case_players = 0 THEN 0.0 ELSE least(l.logged::DOUBLE / c.case_players, 1.0) END AS coverage,
       CASE WHEN c.n = 0 THEN 0.0
            ELSE ((SELECT count(*) FROM query_log) + (SELECT count(*) FROM prompt_log))::DOUBLE / c.n END AS logs_per_case
FROM c, l
"""


def _risk_mix_sql() -> str:
    from wager_risk.operators.scoring import SCORE_PLAYERS_SQL

    return f"""
WITH s AS ({SCORE_PLAYERS_SQL}),
k AS (SELECT s.risk_category FROM case_status c JOIN s USING (player_id)),
cats AS (SELECT * FROM (VALUES ('LOW'), ('MEDIUM'), ('HIGH'), ('CRITICAL')) t(risk_category)),
n AS (SELECT risk_category, count(*) AS cases FROM k GROUP BY 1)
SELECT cats.risk_category, coalesce(n.cases, 0) AS cases,
       CASE WHEN (SELECT count(*) FROM k) = 0 THEN 0.0 ELSE coalesce(n.cases, 0)::DOUBLE / (SELECT count(*) FROM k) END AS share
FROM cats LEFT JOIN n USING (risk_category)
"""


RISK_MIX_SQL = _risk_mix_sql()

CASE_TIMELINE_SQL = """
SELECT player_id, log_id, 'Analyst note' AS kind, coalesce(analyst_action, '') || ': ' || coalesce(analyst_notes, '') AS detail,
       created_at AS event_at FROM analyst_notes
UNION ALL
SELECT player_id, log_id, 'AI draft', coalesce(prompt_text, ''), created_at FROM prompt_log
UNION ALL
SELECT player_id, log_id, 'SQL query', coalesce(purpose, '') || ': ' || coalesce(result_summary, ''), created_at FROM query_log
"""

LOG_HISTORY_SQL = """
WITH r AS (SELECT 'prompt' AS source, player_id, log_id, created_at FROM prompt_log
           UNION ALL SELECT 'query', player_id, log_id, created_at FROM query_log)
SELECT source, player_id, log_id, created_at,
       CAST(row_number() OVER (PARTITION BY source, player_id ORDER BY created_at DESC NULLS LAST, log_id DESC) AS INTEGER) AS position
FROM r
"""

LATEST_PER_PLAYER_LOGS_SQL = """
WITH ids AS (SELECT player_id FROM analyst_notes UNION SELECT player_id FROM nudge_log
             UNION SELECT player_id FROM assessments WHERE assessment_id IS NOT NULL),
n AS (SELECT player_id, log_id, created_at, row_number() OVER (PARTITION BY player_id ORDER BY created_at DESC, log_id DESC) rn FROM analyst_notes),
g AS (SELECT player_id, log_id, created_at, row_number() OVER (PARTITION BY player_id ORDER BY created_at DESC, log_id DESC) rn FROM nudge_log),
a AS (SELECT player_id, assessment_id, assessment_date,
             row_number() OVER (PARTITION BY player_id ORDER BY assessment_date DESC, assessment_id DESC) rn
      FROM assessments WHERE assessment_id IS NOT NULL)
SELECT ids.player_id, n.log_id AS note_log_id, n.created_at AS note_created_at,
       g.log_id AS nudge_log_id, g.created_at AS nudge_created_at, a.assessment_id, a.assessment_date
FROM ids LEFT JOIN n ON n.player_id = ids.player_id AND n.rn = 1
LEFT JOIN g ON g.player_id = ids.player_id AND g.rn = 1
LEFT JOIN a ON a.player_id = ids.player_id AND a.rn = 1
WHERE ids.player_id IS NOT NULL
"""


# -- review manifests and export populations --------------------------------------

def case_manifest(sample: DataFrame, doc_prefix: str = "docs/case_reviews") -> DataFrame:
    """One manifest row per sampled case: id, player, review status, category,
    state, driver, score to four places and the path of its review document."""
    return sample.select(
        case_id(F.col("player_id")).alias("case_id"),
        "player_id",
        F.col("review_status").alias("status"),
        "risk_category",
        F.col("state_jurisdiction").alias("state"),
        F.col("primary_driver").alias("driver"),
        F.round(F.col("composite_risk_score"), 4).alias("composite_risk_score"),
        F.concat(F.lit(f"{doc_prefix.rstrip('/')}/CASE_"), F.col("player_id"), F.lit(".md")).alias("doc_path"),
    )


def manifest_counts(manifest: DataFrame) -> DataFrame:
    """Cases per review status in a manifest."""
    return manifest.groupBy("status").agg(F.count(F.lit(1)).alias("cases"))


def export_population(
    manifest: DataFrame, extra_ids: DataFrame, queue_cases: DataFrame, cap: int | None = None
) -> DataFrame:
    """Players whose case documents are exported: every manifest player, every
    non-blank extra id (trimmed) and every queued case, or with ``cap`` the
    first so many (newest assignment first, then case id)."""
    queued = queue_cases.where(F.col("status") == "QUEUED")
    if cap is not None:
        newest = queued.groupBy("case_id", "player_id").agg(F.max("assigned_at").alias("assigned_at"))
        queued = newest.orderBy(F.col("assigned_at").desc_nulls_last(), F.col("case_id")).limit(cap)
    extra = extra_ids.select(F.trim(F.col("player_id")).alias("player_id")).where(F.length("player_id") > 0)
    return (
        manifest.select("player_id")
        .unionByName(extra)
        .unionByName(queued.select("player_id"))
        .where(F.col("player_id").isNotNull())
        .distinct()
    )

WORKFLOW_SUMMARY_SQL = f"""
WITH t AS ({CASE_THROUGHPUT_SQL}),
e AS ({EVIDENCE_COVERAGE_SQL}),
rm AS ({RISK_MIX_SQL})
SELECT t.started, t.in_progress, t.submitted, t.avg_hours_to_submit, t.avg_hours_open, e.coverage, e.logs_per_case,
       (SELECT count(*) FROM nudge_log) AS nudges,
       (SELECT count(DISTINCT case_id) FROM queue_cases WHERE status = 'QUEUED') AS queued,
       (SELECT map(list(risk_category), list(cases)) FROM rm) AS risk_mix
FROM t, e
"""
