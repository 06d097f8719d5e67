"""Risk scoring: five component scores, a weighted composite and a category
for every player, plus the intervention queue and explanation helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wager_risk.config import COMPONENT_LABELS, COMPONENTS, DRIVER_CODES, SIGNAL_WEIGHTS, ScoringConfig
from wager_risk.functions.columns import format_2dp, ramp, risk_category, ts_lit

SCORE_COLUMNS = (
    "player_id",
    *COMPONENTS,
    "composite_risk_score",
    "risk_category",
    "calculated_at",
)


def component_scores(features: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Ramp the joined features into the five components.  A missing feature
    (no recent bets) ramps to 0, so such a player scores on the assessment
    alone."""
    temporal = ramp(F.col("abnormal_hours_pct"), cfg.temporal)
    h, v, t = cfg.drift_blend
    drift = (
        F.lit(h) * ramp(F.col("sport_diversity_ratio"), cfg.horizontal_drift)
        + F.lit(v) * ramp(F.col("tier_drop_pct"), cfg.vertical_drift)
        + F.lit(t) * temporal
    )
    return features.select(
        "player_id",
        ramp(F.col("bet_after_loss_ratio"), cfg.loss_chase).alias("loss_chase_score"),
        ramp(F.col("bet_escalation_ratio"), cfg.bet_escalation).alias("bet_escalation_score"),
        drift.alias("market_drift_score"),
        temporal.alias("temporal_risk_score"),
        F.col("assessment_risk_score").cast("double").alias("assessment_risk_score"),
    )


def composite_score(components: DataFrame, as_of: dt.datetime, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Weighted composite and category; rows whose five components are all
    NULL carry no evidence and are dropped."""
    comp = sum((F.lit(w) * F.col(c) for w, c in zip(cfg.weights, COMPONENTS)), F.lit(0.0))
    return (
        components.dropna(how="all", subset=list(COMPONENTS))
        .withColumn("composite_risk_score", comp)
        .withColumn("risk_category", risk_category(F.col("composite_risk_score"), cfg))
        .withColumn("calculated_at", ts_lit(as_of))
        .select(*SCORE_COLUMNS)
    )


def risk_scores(
    player_ids: DataFrame,
    loss: DataFrame,
    drift: DataFrame,
    assessment: DataFrame,
    as_of: dt.datetime,
    cfg: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Every player joined to the three feature tables, then scored.

    All four inputs are keyed (and, when freshly aggregated, hash-partitioned)
    by ``player_id``, so the three left joins line up without re-shuffling
    the feature tables.
    """
    joined = (
        player_ids.select("player_id")
        .join(loss.select("player_id", "bet_after_loss_ratio", "bet_escalation_ratio"), "player_id", "left")
        .join(
            drift.select("player_id", "sport_diversity_ratio", "tier_drop_pct", "abnormal_hours_pct"),
            "player_id",
            "left",
        )
        .join(assessment.select("player_id", "assessment_risk_score"), "player_id", "left")
    )
    return composite_score(component_scores(joined, cfg), as_of, cfg)


def primary_driver(cols: tuple[str, ...] = COMPONENTS, codes: tuple[str, ...] = DRIVER_CODES) -> Column:
    """Code of the largest unweighted component; ties go to the earlier one."""
    vals = [F.coalesce(F.col(c), F.lit(0.0)) for c in cols]
    top = F.greatest(*vals)
    expr = F.when(vals[0] == top, codes[0])
    for v, code in zip(vals[1:], codes[1:]):
        expr = expr.when(v == top, code)
    return expr.otherwise(codes[0])


def intervention_queue(scores: DataFrame) -> DataFrame:
    """HIGH and CRITICAL players with the component that drives their score."""
    return scores.where(F.col("risk_category").isin("HIGH", "CRITICAL")).select(
        "player_id",
        "composite_risk_score",
        "risk_category",
        primary_driver().alias("primary_driver"),
        *COMPONENTS,
        "calculated_at",
    )


def _ranked_entries(weighted: list[tuple[Column, Column]]) -> Column:
    """Array of (neg_value, position, payload) structs sorted ascending, so the
    largest value comes first and ties keep list order."""
    entries = [
        F.struct((-value).alias("k"), F.lit(i).alias("p"), payload.alias("v"))
        for i, (value, payload) in enumerate(weighted)
    ]
    return F.array_sort(F.array(*entries))


def key_evidence_column(labels: tuple[str, ...] = COMPONENT_LABELS, cols: tuple[str, ...] = COMPONENTS) -> Column:
    """Top three components as ``'<label> 0.00'`` strings (NULL counts as 0)."""
    vals = [F.coalesce(F.col(c), F.lit(0.0)) for c in cols]
    ranked = _ranked_entries([(v, F.concat(F.lit(f"{lab} "), format_2dp(v))) for v, lab in zip(vals, labels)])
    return F.transform(F.slice(ranked, 1, 3), lambda e: e["v"])


def key_evidence(scores: DataFrame) -> DataFrame:
    return scores.select("player_id", key_evidence_column().alias("key_evidence"))


def top_signals_column(weights: tuple[tuple[str, str, float], ...] = SIGNAL_WEIGHTS) -> Column:
    """Three strongest signals after weighting; ties keep the weight-table order."""
    ranked = _ranked_entries(
        [(F.coalesce(F.col(c), F.lit(0.0)) * F.lit(w), F.lit(code)) for code, c, w in weights]
    )
    return F.transform(F.slice(ranked, 1, 3), lambda e: e["v"])


def top_signals(scores: DataFrame) -> DataFrame:
    return scores.select("player_id", top_signals_column().alias("signals"))


def risk_scores_sql(as_of: str = "2027-01-01") -> str:
    """Reference SQL (DuckDB) for the full scoring run at ``as_of``."""
    from wager_risk.operators.features import ASSESSMENT_COMPOSITE_SQL, LOSS_CHASING_SQL, MARKET_DRIFT_SQL

    def at(sql: str) -> str:
        return sql.replace("TIMESTAMP '2027-01-01'", f"TIMESTAMP '{as_of}'")

    return f"""
WITH p AS (SELECT DISTINCT player_id FROM player_accounts WHERE player_id IS NOT NULL),
lc AS ({at(LOSS_CHASING_SQL)}),
md AS ({at(MARKET_DRIFT_SQL)}),
ac AS ({at(ASSESSMENT_COMPOSITE_SQL)}),
j AS (
  SELECT p.player_id,
    CASE WHEN lc.bet_after_loss_ratio IS NULL OR lc.bet_after_loss_ratio <= 0.40 THEN 0.0
         WHEN lc.bet_after_loss_ratio >= 0.75 THEN 1.0
         ELSE (lc.bet_after_loss_ratio - 0.40) / (0.75 - 0.40) END AS loss_chase_score,
    CASE WHEN lc.bet_escalation_ratio IS NULL OR lc.bet_escalation_ratio <= 1.2 THEN 0.0
         WHEN lc.bet_escalation_ratio >= 2.0 THEN 1.0
         ELSE (lc.bet_escalation_ratio - 1.2) / (2.0 - 1.2) END AS bet_escalation_score,
    CASE WHEN md.sport_diversity_ratio IS NULL OR md.sport_diversity_ratio <= 1.5 THEN 0.0
         WHEN md.sport_diversity_ratio >= 3.0 THEN 1.0
         ELSE (md.sport_diversity_ratio - 1.5) / (3.0 - 1.5) END AS hd,
    CASE WHEN md.tier_drop_pct IS NULL OR md.tier_drop_pct <= 0.30 THEN 0.0
         WHEN md.tier_drop_pct >= 0.60 THEN 1.0
         ELSE (md.tier_drop_pct - 0.30) / (0.60 - 0.30) END AS vd,
    CASE WHEN md.abnormal_hours_pct IS NULL OR md.abnormal_hours_pct <= 0.20 THEN 0.0
         WHEN md.abnormal_hours_pct >= 0.50 THEN 1.0
         ELSE (md.abnormal_hours_pct - 0.20) / (0.50 - 0.20) END AS temporal_risk_score,
    ac.assessment_risk_score
  FROM p LEFT JOIN lc USING (player_id) LEFT JOIN md USING (player_id) LEFT JOIN ac USING (player_id)),
s AS (
  SELECT player_id, loss_chase_score, bet_escalation_score,
         0.33 * hd + 0.33 * vd + 0.33 * temporal_risk_score AS market_drift_score,
         temporal_risk_score, assessment_risk_score
  FROM j),
c AS (
  SELECT *, 0.30 * loss_chase_score + 0.25 * bet_escalation_score + 0.15 * market_drift_score
            + 0.10 * temporal_risk_score + 0.20 * assessment_risk_score AS composite_risk_score
  FROM s)
SELECT player_id, loss_chase_score, bet_escalation_score, market_drift_score, temporal_risk_score,
       assessment_risk_score, composite_risk_score,
       CASE WHEN round(composite_risk_score, 9) >= 0.80 THEN 'CRITICAL'
            WHEN round(composite_risk_score, 9) >= 0.60 THEN 'HIGH'
            WHEN round(composite_risk_score, 9) >= 0.40 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_category,
       TIMESTAMP '{as_of}' AS calculated_at
FROM c
"""


SCORE_PLAYERS_SQL = risk_scores_sql()

BUILD_INTERVENTION_QUEUE_SQL = f"""
WITH s AS ({SCORE_PLAYERS_SQL}),
g AS (SELECT *, greatest(loss_chase_score, bet_escalation_score, market_drift_score,
                         temporal_risk_score, assessment_risk_score) AS top FROM s)
SELECT player_id, composite_risk_score, risk_category,
       CASE WHEN loss_chase_score = top THEN 'LOSS_CHASE'
            WHEN bet_escalation_score = top THEN 'BET_ESCALATION'
            WHEN market_drift_score = top THEN 'MARKET_DRIFT'
            WHEN temporal_risk_score = top THEN 'TEMPORAL_RISK'
            ELSE 'ASSESSMENT' END AS primary_driver,
       loss_chase_score, bet_escalation_score, market_drift_score, temporal_risk_score,
       assessment_risk_score, calculated_at
FROM g WHERE risk_category IN ('HIGH', 'CRITICAL')
"""
