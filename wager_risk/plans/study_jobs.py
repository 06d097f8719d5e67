"""Named jobs that question the risk model and its use: late bets, messages,
weights, stored explanations and bets during self-exclusion."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_risk.functions.columns import ts_lit
from wager_risk.operators import exclusions, explanations, staging, studies
from wager_risk.operators.follow_up import scores_on_dates
from wager_risk.plans.context import Inputs
from wager_risk.plans.cycle_jobs import WEEKLY_RUNS
from wager_risk.plans.scoring_jobs import as_of_or_default
from wager_risk.sources.store import TableStore, namespace

RISKY_COHORTS = ("HIGH_RISK", "CRITICAL")


def audit_explanations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules that stored risk explanations break."""
    return explanations.audit_explanations(Inputs(spark, base_dir).raw.risk_explanations)


def exclusion_breaches(
    spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None, store: TableStore | None = None
) -> DataFrame:
    """Bets that were accepted during each self-exclusion.

    Accounts whose history can't be read are written to the table
    ``unreadable_exclusion_histories``, as they may hide breaches.
    """
    inp = Inputs(spark, base_dir)
    store = store or inp.store()
    store.write_version(exclusions.unreadable_histories(inp.raw.player_accounts), "unreadable_exclusion_histories")
    return exclusions.exclusion_breaches(inp.raw.player_accounts, inp.bets, as_of_or_default(as_of))


def restate_risk_scores(
    spark: SparkSession, base_dir: str, run_times: Sequence[dt.datetime] = WEEKLY_RUNS, store: TableStore | None = None
) -> DataFrame:
    """What each weekly run would have said if all late bets had arrived in time.

    A run's scores are stored as they were known then, once; later calls compare
    with these.  Only players with late bets are scored again, for all runs in
    one pass, into a table of their own.
    """
    inp = Inputs(spark, base_dir)
    store = store or TableStore(spark, namespace(spark, base_dir, "restatement"))
    runs, late = [], []
    for run_at in run_times:
        name = f"scores_{run_at:%Y%m%dT%H%M%S}"
        stored = store.read_latest(name)
        if stored is None:
            stored = store.write_version(Inputs(spark, base_dir, loaded_by=run_at).scores(run_at), name, ["player_id"])
        runs.append(stored.withColumn("run_at", ts_lit(run_at)))
        arrived_later = inp.raw.bet_transactions.where(F.col("loaded_at") > ts_lit(run_at))
        late.append(studies.late_bets(staging.clean_bets(arrived_later), run_at))
    late = store.write_version(reduce(DataFrame.unionByName, late).join(inp.player_dim.select("player_id"), "player_id", "left_semi"), "late_bets")
    requests = late.select("player_id", F.to_date("run_at").alias("scored_on"))
    restated = scores_on_dates(inp.bets, inp.assessments, requests).withColumn("run_at", F.col("scored_on").cast("timestamp_ntz"))
    restated = store.write_version(restated.drop("scored_on"), "restated_scores", ["player_id"])
    return studies.restated_scores(late, reduce(DataFrame.unionByName, runs), restated)


def nudge_effect(
    spark: SparkSession,
    base_dir: str,
    start: dt.datetime = dt.datetime(2026, 11, 20),
    end: dt.datetime = dt.datetime(2026, 12, 18),
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Whether messages help: each messaged player's change in risk against that of a similar one."""
    inp = Inputs(spark, base_dir)
    store = TableStore(spark, namespace(spark, base_dir, "nudge-effect"))
    # The scores before are used five times.
    before = store.write_version(inp.scores(start), "scores_before", ["player_id"])
    return studies.nudge_effect(before, inp.scores(as_of_or_default(as_of)), inp.raw.nudge_log, start, end)


def fit_risk_weights(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Weights that would best separate the risky cohorts, next to those in use."""
    inp = Inputs(spark, base_dir)
    return studies.fit_risk_weights(inp.scores(as_of_or_default(as_of)), inp.players, RISKY_COHORTS)
