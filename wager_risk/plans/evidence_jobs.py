"""Named jobs for case evidence: behaviour metrics, stake patterns, findings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wager_risk.operators import evidence, scoring
from wager_risk.plans.context import Inputs
from wager_risk.plans.scoring_jobs import as_of_or_default


def behavior_metrics(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Stake volumes, night share and escalation of every player at 7/30/90 days."""
    inp = Inputs(spark, base_dir)
    return evidence.behavior_metrics(inp.bets, inp.player_dim, as_of_or_default(as_of), inp.run)


def recent_activity(
    spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None, days: int = 7
) -> DataFrame:
    """Count, total, mean and largest stake of every player's last ``days`` days."""
    inp = Inputs(spark, base_dir)
    return evidence.recent_activity(inp.bets, inp.player_dim, as_of_or_default(as_of), days)


def late_night_activity(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Late-night (hours 0-5) bets of the last 30 days per player."""
    return evidence.late_night_activity(Inputs(spark, base_dir).bets, as_of_or_default(as_of))


def stake_after_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-history stake after losses versus after wins per player."""
    inp = Inputs(spark, base_dir)
    return evidence.stake_after_outcome(inp.bets, inp.run)


def player_bet_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-history chase share, escalation, tier and night share per player."""
    inp = Inputs(spark, base_dir)
    return evidence.player_bet_metrics(inp.bets, inp.run)


def chase_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean bet labelled by the losses immediately before it."""
    inp = Inputs(spark, base_dir)
    return evidence.chase_states(inp.bets, inp.run)


def assessment_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted marker score and rating of every complete assessment."""
    return evidence.assessment_rating(Inputs(spark, base_dir).assessments)


def _scores_and_metrics(spark: SparkSession, base_dir: str, as_of) -> tuple[Inputs, DataFrame, DataFrame]:
    inp = Inputs(spark, base_dir)
    as_of = as_of_or_default(as_of)
    scores = inp.scores(as_of)
    metrics = evidence.behavior_metrics(inp.bets, inp.player_dim, as_of, inp.run)
    return inp, scores, metrics


def case_findings(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Corroboration and false-positive/negative flags of every scored player."""
    _, scores, metrics = _scores_and_metrics(spark, base_dir, as_of)
    return evidence.case_findings(scores, metrics)


def case_decisions(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Proposed decision, follow-up and nudge template of every scored player."""
    return evidence.case_decisions(Inputs(spark, base_dir).scores(as_of_or_default(as_of)))


def corroboration_checks(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Two state-specific corroboration checks per scored player."""
    inp, scores, metrics = _scores_and_metrics(spark, base_dir, as_of)
    candidates = scores.join(inp.player_dim.select("player_id", "state_jurisdiction"), "player_id", "left")
    return evidence.corroboration_checks(candidates, metrics)


def case_narratives(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Deterministic case note of every scored player."""
    as_of = as_of_or_default(as_of)
    inp, scores, metrics = _scores_and_metrics(spark, base_dir, as_of)
    return evidence.case_narratives(scores, metrics, inp.assessment_composite(as_of))


def ranked_scores(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return scoring.intervention_queue(Inputs(spark, base_dir).scores(as_of_or_default(as_of)))


def score_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direction of each player's risk score between the two latest scoring
    runs of the score history, for confirming a trend during case review."""
    return evidence.score_trend(Inputs(spark, base_dir).raw.score_history)


def category_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between risk categories from one scoring run to the next, over
    every player's whole score history."""
    inp = Inputs(spark, base_dir)
    return evidence.category_transitions(inp.raw.score_history, inp.run)
