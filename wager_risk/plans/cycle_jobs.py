"""Routines that continue from their own stored state.

The weekly routine scores, applies case events and tops up the queue; the case
routine does the last two from given case tables.

Every weekly run stores its scores, case status, queue and a one-row summary under
its own time, and starts from what the latest earlier run stored.  The summary
is written last, so a run that was stopped midway is done again in full, and a
finished one is never repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_risk.config import QueuePolicy
from wager_risk.functions.columns import category_rank, quantize, ts_lit
from wager_risk.operators import cases, queue
from wager_risk.operators.scoring import risk_scores_sql
from wager_risk.plans.context import Inputs
from wager_risk.sources.schemas import CASE_STATUS, QUEUE_CASES
from wager_risk.sources.store import TableStore, namespace

WEEKLY_RUNS = tuple(dt.datetime(2026, 12, day) for day in (4, 11, 18, 25)) + (dt.datetime(2027, 1, 1),)
CASE_RUNS = (dt.datetime(2026, 12, 15), dt.datetime(2027, 1, 1))
SUMMARY = "summary_"
SUMMARY_SCHEMA = (
    "run_at timestamp_ntz, players long, flagged long, escalated long, removed long, added long, queued long, history_rows long"
)


def _stamp(run_at: dt.datetime) -> str:
    return f"{run_at:%Y%m%dT%H%M%S}"


def _latest_before(store: TableStore, run_at: dt.datetime) -> str | None:
    """Stamp of the latest finished run before ``run_at``."""
    stamps = [name.removeprefix(SUMMARY) for name in store.tables(SUMMARY) if store.versions(name)]
    return max((s for s in stamps if s < _stamp(run_at)), default=None)


def weekly_risk_cycle(
    spark: SparkSession,
    base_dir: str,
    run_times: Sequence[dt.datetime] = WEEKLY_RUNS,
    store: TableStore | None = None,
    policy: QueuePolicy = QueuePolicy(),
) -> DataFrame:
    """Do every run that isn't stored yet, in order of time; one summary row per run."""
    store = store or TableStore(spark, namespace(spark, base_dir, "weekly-cycle"))
    summaries = []
    for run_at in sorted(run_times):
        done = store.read_latest(SUMMARY + _stamp(run_at))
        summaries.append(_run(spark, base_dir, run_at, store, policy) if done is None else done)
    return reduce(DataFrame.unionByName, summaries)


def _run(spark: SparkSession, base_dir: str, run_at: dt.datetime, store: TableStore, policy: QueuePolicy) -> DataFrame:
    now, earlier = _stamp(run_at), _latest_before(store, run_at)
    inp = Inputs(spark, base_dir, loaded_by=run_at)

    def stored(table: str, schema) -> DataFrame:
        return spark.createDataFrame([], schema) if earlier is None else store.read_latest(f"{table}_{earlier}")

    scores = store.write_version(inp.scores(run_at), f"scores_{now}", ["player_id"])
    events = inp.raw.case_events.where(F.col("event_at") <= ts_lit(run_at))
    status, open_queue = cases.apply_case_events(stored("status", CASE_STATUS), stored("queue", QUEUE_CASES), events)
    status = store.write_version(status, f"status_{now}")
    pruned = store.write_version(queue.prune_queue(open_queue, scores), f"queue_before_refill_{now}")
    # Composites that agree to 9 places tie, whatever order their parts were summed in.
    rounded = scores.withColumn("composite_risk_score", quantize(F.col("composite_risk_score")))
    candidates = queue.queue_candidates(rounded, pruned, status)
    added = store.write_version(queue.refill_queue(pruned, candidates, run_at, f"weekly-{now}", policy), f"queue_added_{now}")
    store.write_version(pruned.unionByName(added), f"queue_{now}")

    last = stored("scores", scores.schema).select("player_id", category_rank().alias("last_rank"))
    counts = (
        scores.join(last, "player_id", "left")
        .agg(
            F.count("*").alias("players"),
            F.count_if(F.col("risk_category").isin("HIGH", "CRITICAL")).alias("flagged"),
            F.count_if(category_rank() < F.col("last_rank")).alias("escalated"),
        )
        .first()
    )
    kept, new = (_queued(df) for df in (pruned, added))
    before = None if earlier is None else store.read_latest(SUMMARY + earlier).first()
    row = (
        run_at, counts["players"], counts["flagged"], counts["escalated"],
        (before["queued"] if before else 0) - kept, new, kept + new,
        (before["history_rows"] if before else 0) + counts["players"],
    )
    return store.write_version(spark.createDataFrame([row], SUMMARY_SCHEMA).coalesce(1), SUMMARY + now)


def _queued(rows: DataFrame) -> int:
    return rows.where(F.col("status") == "QUEUED").agg(F.countDistinct("case_id")).first()[0]


def score_history(spark: SparkSession, store: TableStore) -> DataFrame:
    """Scores of all finished runs."""
    runs = [store.read_latest(f"scores_{name.removeprefix(SUMMARY)}") for name in store.tables(SUMMARY) if store.versions(name)]
    return reduce(DataFrame.unionByName, runs)


def case_reviews_scope(
    spark: SparkSession,
    base_dir: str,
    run_times: Sequence[dt.datetime] = CASE_RUNS,
    store: TableStore | None = None,
    policy: QueuePolicy = QueuePolicy(),
) -> DataFrame:
    """Every case after the case routine ran at each of ``run_times``.

    The first run starts from the given status table and queue, each later one
    from what the latest earlier run stored.  A run applies the events up to its
    time that no run has applied, however late they arrived, drops queued players
    without a score, and tops up the queue.  It stores the queue last: a run that
    was stopped midway is done again, and a finished one is never repeated.
    """
    store = store or TableStore(spark, namespace(spark, base_dir, "case-routine"))
    inp = Inputs(spark, base_dir)
    for run_at in sorted(run_times):
        if not store.versions(f"queue_{_stamp(run_at)}"):
            _run_cases(inp, run_at, store, policy)
    last = _stamp(max(run_times))
    return cases.current_cases(store.read_latest(f"status_{last}"), store.read_latest(f"queue_{last}"))


def _run_cases(inp: Inputs, run_at: dt.datetime, store: TableStore, policy: QueuePolicy) -> None:
    now = _stamp(run_at)
    done = [s for name in store.tables("queue_") if (s := name.removeprefix("queue_")) < now and store.versions(name)]
    status, waiting = inp.raw.case_status, inp.raw.queue_cases
    if done:
        status, waiting = (store.read_latest(f"{table}_{max(done)}") for table in ("status", "queue"))
    events = inp.raw.case_events.where(F.col("event_at") <= ts_lit(run_at)).distinct()
    for earlier in done:
        events = events.subtract(store.read_latest(f"events_{earlier}"))
    events = store.write_version(events, f"events_{now}")
    status, waiting = cases.apply_case_events(status, waiting, events, keep_start=True)
    status = store.write_version(status, f"status_{now}")
    scores = inp.scores(run_at).withColumn("composite_risk_score", quantize(F.col("composite_risk_score")))
    scores = store.write_version(scores, f"scores_{now}", ["player_id"])
    pruned = queue.prune_queue(waiting, scores)
    candidates = queue.queue_candidates(scores, pruned, status)
    added = queue.refill_queue(pruned, candidates, run_at, f"cases-{now}", policy)
    store.write_version(pruned.unionByName(added), f"queue_{now}")


# --- Reference SQL (DuckDB) over the raw tables ---

def _case_reviews_scope_sql() -> str:
    parts = [
        "st0 AS (SELECT case_id, player_id, status, started_at, submitted_at FROM case_status)",
        "q0 AS (SELECT case_id, player_id, assigned_at, status FROM queue_cases)",
    ]
    since = "-infinity"
    for i, run_at in enumerate(CASE_RUNS, 1):
        at, p = f"{run_at:%Y-%m-%d}", i - 1
        parts.append(f"""
s{i} AS MATERIALIZED (SELECT player_id, risk_category, round(composite_risk_score, 9) AS score FROM ({risk_scores_sql(at)})),
e{i} AS (SELECT DISTINCT event_id, case_id, player_id, lower(trim(action)) AS act, event_at FROM case_events
  WHERE lower(trim(action)) IN ('start', 'submit') AND event_at > TIMESTAMP '{since}' AND event_at <= TIMESTAMP '{at}'),
l{i} AS (SELECT * FROM e{i} QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY event_at DESC, event_id DESC) = 1),
t{i} AS (SELECT case_id, max(event_at) FILTER (WHERE act = 'start') AS started, min(event_at) AS earliest FROM e{i} GROUP BY case_id),
st{i} AS MATERIALIZED (
  SELECT l.case_id, l.player_id, CASE l.act WHEN 'start' THEN 'IN_PROGRESS' ELSE 'SUBMITTED' END AS status,
         coalesce(t.started, b.started_at, t.earliest) AS started_at, CASE l.act WHEN 'submit' THEN l.event_at END AS submitted_at
  FROM l{i} l JOIN t{i} t USING (case_id)
  LEFT JOIN (SELECT case_id, max(started_at) AS started_at FROM st{p} GROUP BY case_id) b USING (case_id)
  UNION ALL SELECT * FROM st{p} WHERE case_id NOT IN (SELECT case_id FROM t{i})),
k{i} AS MATERIALIZED (
  SELECT * FROM (SELECT case_id, player_id, assigned_at,
                        CASE WHEN case_id IN (SELECT case_id FROM t{i}) THEN 'REMOVED' ELSE status END AS status FROM q{p})
  WHERE status IS DISTINCT FROM 'QUEUED' OR player_id IN (SELECT player_id FROM s{i})),
c{i} AS (SELECT *, row_number() OVER (PARTITION BY risk_category ORDER BY score DESC, player_id)
                   <= CASE risk_category WHEN 'CRITICAL' THEN 6 WHEN 'HIGH' THEN 12 WHEN 'MEDIUM' THEN 20 ELSE 5 END AS in_quota
  FROM s{i} WHERE player_id NOT IN (SELECT player_id FROM k{i} WHERE status = 'QUEUED' AND player_id IS NOT NULL)
              AND player_id NOT IN (SELECT player_id FROM st{i} WHERE player_id IS NOT NULL)),
o{i} AS (SELECT player_id, row_number() OVER (ORDER BY in_quota DESC,
           CASE WHEN in_quota THEN list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], risk_category) END, score DESC, player_id) AS pos FROM c{i}),
q{i} AS MATERIALIZED (
  SELECT * FROM k{i} UNION ALL
  SELECT 'CASE-' || player_id, player_id, TIMESTAMP '{at}', 'QUEUED' FROM o{i}
  WHERE pos <= (SELECT CASE WHEN count(DISTINCT case_id) < 20 THEN 50 - count(DISTINCT case_id) ELSE 0 END FROM k{i} WHERE status = 'QUEUED'))""")
        since = at
    n = len(CASE_RUNS)
    return f"""
WITH {", ".join(parts)},
s AS (SELECT DISTINCT * FROM st{n}),
q AS (SELECT case_id, max(player_id) AS player_id, CASE WHEN bool_or(status = 'QUEUED') THEN 'QUEUED' ELSE 'REMOVED' END AS queue_status,
             coalesce(max(assigned_at) FILTER (WHERE status = 'QUEUED'), max(assigned_at)) AS assigned_at FROM q{n} GROUP BY case_id)
SELECT case_id, coalesce(s.player_id, q.player_id) AS player_id, s.status, s.started_at, s.submitted_at, q.queue_status, q.assigned_at
FROM s FULL JOIN q USING (case_id)
"""


CASE_REVIEWS_SCOPE_SQL = _case_reviews_scope_sql()
