"""Behavioural feature tables: loss chasing, market drift, assessment composite.

Each operator takes cleaned tables and an explicit ``as_of`` and returns one
row per player.  Time windows are closed at both ends
(``as_of - n days <= t <= as_of``) and written as literal bounds so the
Parquet scan prunes row groups; rows after ``as_of`` are never seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wager_risk.config import AssessmentWeights, RunSettings, ScoringConfig
from wager_risk.functions.columns import hour_between, in_window, market_tier, safe_ratio, ts_lit
from wager_risk.functions.sequence import sums_after
from wager_risk.operators.staging import MARKERS

LOSS_CHASING_COLUMNS = (
    "player_id",
    "total_bets",
    "bets_after_loss",
    "avg_bet_after_loss",
    "avg_bet_after_win",
    "bet_after_loss_ratio",
    "bet_escalation_ratio",
    "last_bet_timestamp",
)

MARKET_DRIFT_COLUMNS = (
    "player_id",
    "total_bets_7d",
    "abnormal_hours_bets_7d",
    "unique_sports_7d",
    "baseline_unique_sports_90d",
    "current_avg_tier_7d",
    "baseline_avg_tier_90d",
    "sport_diversity_ratio",
    "tier_drop_pct",
    "abnormal_hours_pct",
    "last_bet_timestamp",
)

ASSESSMENT_COMPOSITE_COLUMNS = (
    "player_id",
    "assessment_id",
    "last_assessment_date",
    *MARKERS,
    "assessment_version",
    "assessment_risk_score",
)


def escalation_ratio(after_loss, after_win, cfg: ScoringConfig = ScoringConfig()):
    """``min(after_loss / after_win, cap)``; 0 when nothing follows a win,
    ``cfg.undefined_escalation`` when wins are followed but losses are not.

    A player who only ever wins gets the top ratio; this mirrors the
    published model and is why the value is configurable.
    """
    ratio = F.try_divide(after_loss, after_win)
    return (
        F.when(after_win.isNull(), F.lit(0.0))
        .when(after_loss.isNull(), F.lit(float(cfg.undefined_escalation)))
        .otherwise(F.least(F.coalesce(ratio, F.lit(float(cfg.escalation_cap))), F.lit(float(cfg.escalation_cap))))
    )


def loss_chasing(
    bets: DataFrame,
    as_of: dt.datetime,
    cfg: ScoringConfig = ScoringConfig(),
    run: RunSettings = RunSettings(),
) -> DataFrame:
    """Share of bets placed right after a loss, and stake escalation after
    losses versus after wins, over the last ``cfg.loss_window_days`` days.

    The window filter runs first, so the previous outcome of a player's first
    bet in the window is undefined.  Players need at least two bets.
    """
    window = bets.where(in_window("bet_timestamp", as_of, cfg.loss_window_days)).select(
        "player_id", "bet_id", "bet_timestamp", "bet_amount", "outcome"
    )
    agg = sums_after(
        window, "player_id", "bet_timestamp", "bet_id", "outcome", ["loss", "win"], "bet_amount",
        {"total_bets": ("sum", F.lit(1)), "last_bet_timestamp": ("max", F.col("bet_timestamp"))}, run.segment_seconds,
    ).withColumnsRenamed(
        {"count_after_loss": "bets_after_loss", "mean_after_loss": "avg_bet_after_loss", "mean_after_win": "avg_bet_after_win"}
    )
    return agg.where(F.col("total_bets") >= 2).select(
        "player_id",
        "total_bets",
        "bets_after_loss",
        "avg_bet_after_loss",
        "avg_bet_after_win",
        safe_ratio(F.col("bets_after_loss"), F.col("total_bets")).alias("bet_after_loss_ratio"),
        escalation_ratio(F.col("avg_bet_after_loss"), F.col("avg_bet_after_win"), cfg).alias("bet_escalation_ratio"),
        "last_bet_timestamp",
    )


def market_drift(bets: DataFrame, as_of: dt.datetime, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Last-week behaviour against a 90-day baseline that includes it: sport
    diversity, drop in mean market tier, and share of bets in abnormal hours.

    Aggregates first per (player, sport), which is also how the two distinct
    sport counts are taken, then per player; both stages combine map-side,
    so one very active player costs no more than a few rows per task.
    """
    lo, hi = cfg.abnormal_hours
    recent_from = ts_lit(as_of - dt.timedelta(days=cfg.recent_days))
    base = bets.where(in_window("bet_timestamp", as_of, cfg.baseline_days)).select(
        "player_id",
        "sport_category",
        "bet_timestamp",
        (F.col("bet_timestamp") >= recent_from).alias("recent"),
    )
    per_sport = base.groupBy("player_id", "sport_category").agg(
        F.count(F.lit(1)).alias("n90"),
        F.count(F.when(F.col("recent"), F.lit(1))).alias("n7"),
        F.count(F.when(F.col("recent") & hour_between("bet_timestamp", lo, hi), F.lit(1))).alias("abn7"),
        F.max("bet_timestamp").alias("last_ts"),
    )
    tier = market_tier("sport_category")
    has_sport = F.col("sport_category").isNotNull()
    agg = per_sport.groupBy("player_id").agg(
        F.sum("n7").alias("total_bets_7d"),
        F.sum("abn7").alias("abnormal_hours_bets_7d"),
        F.count(F.when(has_sport & (F.col("n7") > 0), F.lit(1))).alias("unique_sports_7d"),
        F.count(F.when(has_sport, F.lit(1))).alias("baseline_unique_sports_90d"),
        F.sum(tier * F.col("n7")).alias("tier_sum_7d"),
        F.sum(tier * F.col("n90")).alias("tier_sum_90d"),
        F.sum("n90").alias("n90"),
        F.max("last_ts").alias("last_bet_timestamp"),
    )
    current = F.when(F.col("total_bets_7d") > 0, F.col("tier_sum_7d") / F.col("total_bets_7d"))
    baseline = F.col("tier_sum_90d") / F.col("n90")
    return (
        agg.withColumn("current_avg_tier_7d", current)
        .withColumn("baseline_avg_tier_90d", baseline)
        .select(
            "player_id",
            F.col("total_bets_7d").cast("long").alias("total_bets_7d"),
            F.col("abnormal_hours_bets_7d").cast("long").alias("abnormal_hours_bets_7d"),
            "unique_sports_7d",
            "baseline_unique_sports_90d",
            "current_avg_tier_7d",
            "baseline_avg_tier_90d",
            safe_ratio(F.col("unique_sports_7d"), F.col("baseline_unique_sports_90d")).alias("sport_diversity_ratio"),
            F.when(
                F.col("total_bets_7d") > 0,
                F.try_divide(F.col("baseline_avg_tier_90d") - F.col("current_avg_tier_7d"), F.col("baseline_avg_tier_90d")),
            )
            .otherwise(F.lit(0.0))
            .alias("tier_drop_pct"),
            safe_ratio(F.col("abnormal_hours_bets_7d"), F.col("total_bets_7d")).alias("abnormal_hours_pct"),
            "last_bet_timestamp",
        )
    )


def assessment_score(
    loss, reward, tolerance, consistency, w: AssessmentWeights = AssessmentWeights()
):
    return (
        F.lit(w.loss) * loss
        + F.lit(w.reward) * reward
        + F.lit(w.tolerance) * tolerance
        + F.lit(w.inconsistency) * (F.lit(100.0) - consistency)
    ) / F.lit(100.0)


def latest_assessment(assessments: DataFrame, as_of: dt.datetime | None = None, days: int | None = None) -> DataFrame:
    """Latest assessment per player (date desc, id desc), optionally within
    ``days`` of ``as_of``.  A max over a struct combines map-side, so no
    player's history is ever gathered in one place."""
    a = assessments
    if as_of is not None:
        d = F.col("assessment_date").cast("timestamp_ntz")
        a = a.where(d <= ts_lit(as_of))
        if days is not None:
            a = a.where(d >= ts_lit(as_of - dt.timedelta(days=days)))
    pick = F.max(
        F.struct(
            F.col("assessment_date"),
            F.col("assessment_id"),
            *[F.col(m) for m in MARKERS],
            F.col("assessment_version"),
        )
    ).alias("pick")
    return a.groupBy("player_id").agg(pick).select(
        "player_id",
        F.col("pick.assessment_id").alias("assessment_id"),
        F.col("pick.assessment_date").alias("last_assessment_date"),
        *[F.col(f"pick.{m}").alias(m) for m in MARKERS],
        F.col("pick.assessment_version").alias("assessment_version"),
    )


def assessment_composite(
    player_ids: DataFrame,
    assessments: DataFrame,
    as_of: dt.datetime,
    cfg: ScoringConfig = ScoringConfig(),
    w: AssessmentWeights = AssessmentWeights(),
) -> DataFrame:
    """Per player, the latest assessment within the look-back turned into an
    assessment risk score; missing markers (or no assessment) count as the
    neutral 50, so a player without one scores 0.5."""
    pick = latest_assessment(assessments, as_of, cfg.assessment_days)
    joined = player_ids.select("player_id").join(pick, "player_id", "left")
    markers = {m: F.coalesce(F.col(m).cast("double"), F.lit(w.neutral_marker)) for m in MARKERS}
    return joined.select(
        "player_id",
        "assessment_id",
        "last_assessment_date",
        *[markers[m].alias(m) for m in MARKERS],
        "assessment_version",
        assessment_score(*[markers[m] for m in MARKERS], w=w).alias("assessment_risk_score"),
    )


# --- Reference SQL over the raw tables (DuckDB dialect), as_of 2027-01-01 ---

_CLEAN_BETS = """
  SELECT bet_id, player_id, bet_timestamp, upper(trim(sport_category)) AS sport_category,
         CAST(bet_amount AS DECIMAL(10,2)) AS bet_amount, outcome
  FROM bet_transactions WHERE bet_timestamp IS NOT NULL AND bet_amount > 0
"""

LOSS_CHASING_SQL = f"""
WITH b AS ({_CLEAN_BETS}),
w AS (SELECT * FROM b WHERE bet_timestamp >= TIMESTAMP '2027-01-01' - INTERVAL 7 DAY
                         AND bet_timestamp <= TIMESTAMP '2027-01-01'),
l AS (SELECT *, lag(outcome) OVER (PARTITION BY player_id ORDER BY bet_timestamp, bet_id) AS prev FROM w),
a AS (
  SELECT player_id, count(*) AS total_bets,
         count(*) FILTER (WHERE prev = 'loss') AS bets_after_loss,
         avg(bet_amount::DOUBLE) FILTER (WHERE prev = 'loss') AS avg_bet_after_loss,
         avg(bet_amount::DOUBLE) FILTER (WHERE prev = 'win') AS avg_bet_after_win,
         max(bet_timestamp) AS last_bet_timestamp
  FROM l GROUP BY player_id HAVING count(*) >= 2)
SELECT player_id, total_bets, bets_after_loss, avg_bet_after_loss, avg_bet_after_win,
       bets_after_loss::DOUBLE / total_bets AS bet_after_loss_ratio,
       CASE WHEN avg_bet_after_win IS NULL THEN 0.0
            WHEN avg_bet_after_loss IS NULL THEN 10.0
            WHEN avg_bet_after_win = 0 THEN 10.0
            ELSE least(avg_bet_after_loss / avg_bet_after_win, 10.0) END AS bet_escalation_ratio,
       last_bet_timestamp
FROM a
"""

MARKET_DRIFT_SQL = f"""
WITH b AS ({_CLEAN_BETS}),
base AS (
  SELECT *, bet_timestamp >= TIMESTAMP '2027-01-01' - INTERVAL 7 DAY AS recent,
         CASE WHEN sport_category IN ('NFL','NBA','MLB','NHL','SOCCER_EPL') THEN 1.0
              WHEN sport_category IN ('NCAA_BASKETBALL','NCAA_FOOTBALL') THEN 0.7
              WHEN sport_category IN ('TABLE_TENNIS','KOREAN_BASEBALL','ESPORTS','DARTS') THEN 0.2
              ELSE 0.5 END::DOUBLE AS tier
  FROM b WHERE bet_timestamp >= TIMESTAMP '2027-01-01' - INTERVAL 90 DAY
           AND bet_timestamp <= TIMESTAMP '2027-01-01'),
a AS (
  SELECT player_id,
         count(*) FILTER (WHERE recent) AS total_bets_7d,
         count(*) FILTER (WHERE recent AND hour(bet_timestamp) BETWEEN 2 AND 5) AS abnormal_hours_bets_7d,
         count(DISTINCT sport_category) FILTER (WHERE recent) AS unique_sports_7d,
         count(DISTINCT sport_category) AS baseline_unique_sports_90d,
         avg(tier) FILTER (WHERE recent) AS current_avg_tier_7d,
         avg(tier) AS baseline_avg_tier_90d,
         max(bet_timestamp) AS last_bet_timestamp
  FROM base GROUP BY player_id)
SELECT player_id, total_bets_7d, abnormal_hours_bets_7d, unique_sports_7d, baseline_unique_sports_90d,
       current_avg_tier_7d, baseline_avg_tier_90d,
       CASE WHEN baseline_unique_sports_90d = 0 THEN 0.0
            ELSE unique_sports_7d::DOUBLE / baseline_unique_sports_90d END AS sport_diversity_ratio,
       CASE WHEN total_bets_7d = 0 THEN 0.0
            ELSE (baseline_avg_tier_90d - current_avg_tier_7d) / baseline_avg_tier_90d END AS tier_drop_pct,
       CASE WHEN total_bets_7d = 0 THEN 0.0
            ELSE abnormal_hours_bets_7d::DOUBLE / total_bets_7d END AS abnormal_hours_pct,
       last_bet_timestamp
FROM a
"""

ASSESSMENT_COMPOSITE_SQL = """
WITH p AS (SELECT DISTINCT player_id FROM player_accounts WHERE player_id IS NOT NULL),
a AS (
  SELECT assessment_id, player_id, assessment_date, assessment_version,
         CAST(sensitivity_to_loss AS DECIMAL(5,2))::DOUBLE AS l,
         CAST(sensitivity_to_reward AS DECIMAL(5,2))::DOUBLE AS r,
         CAST(risk_tolerance AS DECIMAL(5,2))::DOUBLE AS t,
         CAST(decision_consistency AS DECIMAL(5,2))::DOUBLE AS c
  FROM assessments
  WHERE assessment_id IS NOT NULL AND player_id IS NOT NULL
    AND assessment_date >= TIMESTAMP '2027-01-01' - INTERVAL 90 DAY
    AND assessment_date <= TIMESTAMP '2027-01-01'),
r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY assessment_date DESC, assessment_id DESC) AS rn FROM a),
j AS (SELECT p.player_id, r.assessment_id, r.assessment_date, r.assessment_version,
             coalesce(r.l, 50.0) AS l, coalesce(r.r, 50.0) AS rw, coalesce(r.t, 50.0) AS t, coalesce(r.c, 50.0) AS c
      FROM p LEFT JOIN r ON p.player_id = r.player_id AND r.rn = 1)
SELECT player_id, assessment_id, assessment_date AS last_assessment_date,
       l AS sensitivity_to_loss, rw AS sensitivity_to_reward, t AS risk_tolerance, c AS decision_consistency,
       assessment_version,
       (0.40 * l + 0.25 * rw + 0.25 * t + 0.10 * (100 - c)) / 100 AS assessment_risk_score
FROM j
"""
