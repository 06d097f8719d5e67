"""Scores at many dates at once, and how risk changed after a case was closed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wager_risk.config import DEFAULT_AS_OF, RunSettings, ScoringConfig
from wager_risk.functions.columns import ts_lit
from wager_risk.operators import features, scoring

#: Days until a case is looked at again, by its category on submission.
FOLLOW_UP_DAYS = {"CRITICAL": 7, "HIGH": 10}
OTHER_FOLLOW_UP_DAYS = 14

CHANGES = {
    "loss_chase_change": "loss_chase_score",
    "bet_escalation_change": "bet_escalation_score",
    "temporal_risk_change": "temporal_risk_score",
    "assessment_risk_change": "assessment_risk_score",
}


def scores_on_dates(
    bets: DataFrame,
    assessments: DataFrame,
    requests: DataFrame,
    cfg: ScoringConfig = ScoringConfig(),
    run: RunSettings = RunSettings(),
) -> DataFrame:
    """Score each (``player_id``, ``scored_on``) of ``requests`` at 00:00 of that date.

    Scoring looks back from one instant.  Here each request gets its own copy
    of the player's recent rows, moved in time by whole days so that all
    requests end at the same instant.  One scoring plan then serves any number
    of dates.
    """
    key = F.concat_ws("@", F.unix_date("scored_on"), "player_id")  # the id can hold any character
    wanted = requests.select("player_id", "scored_on").distinct()
    days = F.datediff(F.lit(DEFAULT_AS_OF.date()), F.col("scored_on"))
    end = F.col("scored_on").cast("timestamp_ntz")
    look_back = max(cfg.baseline_days, cfg.loss_window_days, cfg.recent_days)
    moved_bets = (
        bets.join(wanted, "player_id")
        .where((F.col("bet_timestamp") <= end) & (F.col("bet_timestamp") >= end - F.make_dt_interval(F.lit(look_back))))
        .withColumn("bet_timestamp", F.col("bet_timestamp") + F.make_dt_interval(days))
        .withColumn("player_id", key)
    )
    moved_assessments = (
        assessments.join(wanted, "player_id")
        .withColumn("assessment_date", F.date_add("assessment_date", days))
        .withColumn("player_id", key)
    )
    keys = wanted.select(key.alias("player_id"))
    scores = scoring.risk_scores(
        keys,
        features.loss_chasing(moved_bets, DEFAULT_AS_OF, cfg, run),
        features.market_drift(moved_bets, DEFAULT_AS_OF, cfg),
        features.assessment_composite(keys, moved_assessments, DEFAULT_AS_OF, cfg),
        DEFAULT_AS_OF,
        cfg,
    )
    return scores.drop("calculated_at").select(
        F.expr("substring(player_id, instr(player_id, '@') + 1)").alias("player_id"),
        F.date_from_unix_date(F.substring_index("player_id", "@", 1).cast("int")).alias("scored_on"),
        *[c for c in scores.columns if c not in ("player_id", "calculated_at")],
    )


def follow_up_reviews(
    statuses: DataFrame,
    players: DataFrame,
    bets: DataFrame,
    assessments: DataFrame,
    as_of: dt.datetime,
    cfg: ScoringConfig = ScoringConfig(),
    run: RunSettings = RunSettings(),
) -> DataFrame:
    """Risk on the day a case was submitted and on the day its follow-up is due.

    The due date depends on the category before, so every possible date is
    scored in the same pass and the right one is picked per case.  What lies
    after ``as_of`` is NULL.
    """
    submitted = (
        statuses.where((F.col("status") == "SUBMITTED") & (F.col("submitted_at") <= ts_lit(as_of)))
        .join(players.select("player_id"), "player_id", "left_semi")
        .select("case_id", "player_id", F.to_date("submitted_at").alias("submitted_on"))
    )
    waits = sorted({0, OTHER_FOLLOW_UP_DAYS, *FOLLOW_UP_DAYS.values()})
    dates = submitted.withColumn("wait", F.explode(F.array(*map(F.lit, waits)))).withColumn(
        "scored_on", F.date_add("submitted_on", F.col("wait"))
    )
    dates = dates.where(F.col("scored_on").cast("timestamp_ntz") <= ts_lit(as_of))
    columns = ["composite_risk_score", "risk_category", *CHANGES.values()]
    by_wait = (
        dates.join(scores_on_dates(bets, assessments, dates, cfg, run), ["player_id", "scored_on"])
        .groupBy("case_id", "player_id", "submitted_on")
        .agg(*[F.max(F.when(F.col("wait") == w, F.struct(*columns))).alias(f"after_{w}") for w in waits])
        .withColumnRenamed("after_0", "before")
    )
    days = F.lit(OTHER_FOLLOW_UP_DAYS)
    after = F.col(f"after_{OTHER_FOLLOW_UP_DAYS}")
    for category, n in FOLLOW_UP_DAYS.items():
        is_category = F.col("before.risk_category") == category
        days, after = F.when(is_category, F.lit(n)).otherwise(days), F.when(is_category, F.col(f"after_{n}")).otherwise(after)
    return by_wait.select("*", days.alias("follow_up_days"), after.alias("after")).select(
        "case_id",
        "player_id",
        "follow_up_days",
        F.date_add("submitted_on", F.col("follow_up_days")).alias("due_date"),
        F.col("before.composite_risk_score").alias("score_before"),
        F.col("before.risk_category").alias("category_before"),
        F.col("after.composite_risk_score").alias("score_after"),
        F.col("after.risk_category").alias("category_after"),
        *[F.round(F.col(f"after.{c}") - F.col(f"before.{c}"), 6).alias(name) for name, c in CHANGES.items()],
    )
