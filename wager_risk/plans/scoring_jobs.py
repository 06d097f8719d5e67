"""Named batch jobs over a folder of raw tables: staging, features, scoring.

Each job takes ``(spark, base_dir)`` plus keyword parameters with the
documented defaults and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wager_risk.config import DEFAULT_AS_OF, ScoringConfig
from wager_risk.functions.columns import as_datetime
from wager_risk.operators import features, scoring, staging
from wager_risk.plans.context import Inputs
from wager_risk.sources.store import write_versions


def clean_bets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging view of bets: drops rows without a time or a positive stake."""
    return Inputs(spark, base_dir).bets


def clean_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging view of accounts with normalised state and cohort codes."""
    return Inputs(spark, base_dir).players


def clean_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging view of assessments with markers at two decimals."""
    return Inputs(spark, base_dir).assessments


def classify_bets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market tier, hour and daypart of every clean bet."""
    return staging.classify_bets(Inputs(spark, base_dir).bets)


def bet_payouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit and gross return of each clean bet from its American odds."""
    return staging.bet_payouts(Inputs(spark, base_dir).bets)


def loss_chasing(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Loss-chasing features of the last 7 days."""
    return Inputs(spark, base_dir).loss_chasing(as_of_or_default(as_of))


def market_drift(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Market-drift features: last week against a 90-day baseline."""
    return Inputs(spark, base_dir).market_drift(as_of_or_default(as_of))


def assessment_composite(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Assessment risk score of every player (neutral 0.5 without one)."""
    return Inputs(spark, base_dir).assessment_composite(as_of_or_default(as_of))


def as_of_or_default(as_of) -> dt.datetime:
    return as_datetime(as_of, DEFAULT_AS_OF)


def score_players(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.datetime | None = None,
    cfg: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Flagship batch scoring run.

    Writes the three feature tables (new versions, clustered by player), then
    scores from what was written, so the scores, the invariant checks and any
    later reader share one materialised input instead of recomputing the bet
    windows.  Invariant violations (out-of-range assessment markers can
    cause some) are written next to the scores.  Returns the written scores,
    which later jobs at the same ``as_of`` read instead of scoring again.
    """
    from wager_risk.operators.quality import check_score_invariants

    as_of = as_of_or_default(as_of)
    inp = Inputs(spark, base_dir)
    store = inp.store()
    stamp = _calculated_at(as_of)
    tables = write_versions(
        store,
        {
            "loss_chasing": (inp.loss_chasing(as_of, cfg).withColumn("calculated_at", stamp), ["player_id"]),
            "market_drift": (inp.market_drift(as_of, cfg).withColumn("calculated_at", stamp), ["player_id"]),
            "assessment_composite": (inp.assessment_composite(as_of, cfg).withColumn("calculated_at", stamp), ["player_id"]),
        },
    )
    loss, drift, assess = tables["loss_chasing"], tables["market_drift"], tables["assessment_composite"]
    scores = scoring.risk_scores(inp.player_dim, loss, drift, assess, as_of, cfg)
    written = store.write_version(scores, inp.scores_table(as_of, cfg), ["player_id"])
    violations = check_score_invariants(written, loss, drift, assess, cfg)
    store.write_version(violations, "score_invariant_violations")
    return written


def _calculated_at(as_of: dt.datetime):
    from wager_risk.functions.columns import ts_lit

    return ts_lit(as_of)


def build_intervention_queue(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Publish HIGH and CRITICAL players with their primary driver; the queue
    table is replaced by a new version."""
    as_of = as_of_or_default(as_of)
    inp = Inputs(spark, base_dir)
    queue = scoring.intervention_queue(inp.scores(as_of))
    return inp.store().write_version(queue, "intervention_queue", ["player_id"])


def key_evidence(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Three largest unweighted components of every scored player, as text."""
    return scoring.key_evidence(Inputs(spark, base_dir).scores(as_of_or_default(as_of)))


def top_signals(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Three strongest weighted signals of every scored player."""
    return scoring.top_signals(Inputs(spark, base_dir).scores(as_of_or_default(as_of)))


def scores(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Scores at ``as_of``, stored or computed, without writing anything."""
    return Inputs(spark, base_dir).scores(as_of_or_default(as_of))


__all__ = [
    "assessment_composite",
    "bet_payouts",
    "build_intervention_queue",
    "classify_bets",
    "clean_assessments",
    "clean_bets",
    "clean_players",
    "features",
    "key_evidence",
    "loss_chasing",
    "market_drift",
    "score_players",
    "scores",
    "top_signals",
]
