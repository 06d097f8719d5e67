"""Staging: clean the raw account, bet and assessment tables.

Cleaning never deduplicates: a bet delivered twice stays twice, exactly as the
feature definitions expect.  Downstream operators that need one row per key
say so themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wager_risk.functions.columns import daypart, market_tier, normalized_sport

MARKERS = ("sensitivity_to_loss", "sensitivity_to_reward", "risk_tolerance", "decision_consistency")

CLEAN_BET_COLUMNS = (
    "bet_id",
    "player_id",
    "bet_timestamp",
    "sport_category",
    "market_type",
    "bet_amount",
    "odds_american",
    "outcome",
)


def clean_bets(raw: DataFrame) -> DataFrame:
    """Keep bets with a timestamp and a positive raw stake (tested before the
    cast, so 0.004 stays and becomes 0.00); stake to DECIMAL(10,2), sport
    trimmed and upper-cased.  Outcome is left as delivered."""
    return raw.where(F.col("bet_timestamp").isNotNull() & (F.col("bet_amount") > 0)).select(
        "bet_id",
        "player_id",
        "bet_timestamp",
        normalized_sport("sport_category").alias("sport_category"),
        "market_type",
        F.col("bet_amount").try_cast("decimal(10,2)").alias("bet_amount"),
        "odds_american",
        "outcome",
    )


def clean_players(raw: DataFrame) -> DataFrame:
    """Accounts with an id; state (as ``state_jurisdiction``) and cohort codes
    trimmed and upper-cased."""
    return raw.where(F.col("player_id").isNotNull()).select(
        "player_id",
        "first_name",
        "last_name",
        "email",
        F.col("age").cast("int").alias("age"),
        F.upper(F.trim("state")).alias("state_jurisdiction"),
        F.upper(F.trim("risk_cohort")).alias("risk_cohort"),
    )


def distinct_players(players: DataFrame) -> DataFrame:
    """One row per player id of the cleaned accounts (repeated exports collapse).

    Repeated account rows are identical, so any representative will do; the
    aggregate keeps the first seen state and cohort without a sort.
    """
    return players.groupBy("player_id").agg(
        F.first("state_jurisdiction", ignorenulls=True).alias("state_jurisdiction"),
        F.first("risk_cohort", ignorenulls=True).alias("risk_cohort"),
        F.first("age", ignorenulls=True).alias("age"),
    )


def clean_assessments(raw: DataFrame) -> DataFrame:
    """Assessments with both ids; markers to DECIMAL(5,2), out-of-range kept."""
    return raw.where(F.col("assessment_id").isNotNull() & F.col("player_id").isNotNull()).select(
        "assessment_id",
        "player_id",
        "assessment_date",
        *[F.col(m).try_cast("decimal(5,2)").alias(m) for m in MARKERS],
        "assessment_version",
    )


def classify_bets(bets: DataFrame) -> DataFrame:
    """Market tier, hour of day and daypart of each clean bet."""
    return bets.select(
        "bet_id",
        "player_id",
        "bet_timestamp",
        "sport_category",
        market_tier("sport_category").alias("market_tier"),
        F.hour("bet_timestamp").alias("bet_hour"),
        daypart("bet_timestamp").alias("daypart"),
    )


def bet_payouts(bets: DataFrame) -> DataFrame:
    """Profit and gross return from American odds for bets whose outcome is
    exactly ``win``; any other outcome pays 0.  A win without usable odds has
    no defined payout (NULL)."""
    stake = F.col("bet_amount").cast("double")
    odds = F.col("odds_american")
    win_profit = (
        F.when(odds > 0, stake * odds.cast("double") / 100.0)
        .when(odds < 0, stake * 100.0 / F.abs(odds).cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
    is_win = F.coalesce(F.col("outcome") == "win", F.lit(False))
    profit = F.when(is_win, win_profit).otherwise(F.lit(0.0))
    gross = F.when(is_win, win_profit + stake).otherwise(F.lit(0.0))
    return bets.select(
        "bet_id",
        "player_id",
        "bet_amount",
        "odds_american",
        "outcome",
        profit.alias("profit"),
        gross.alias("gross_return"),
    )


CLEAN_BETS_SQL = """
SELECT bet_id, player_id, bet_timestamp, upper(trim(sport_category)) AS sport_category,
       market_type, CAST(bet_amount AS DECIMAL(10,2)) AS bet_amount, odds_american, outcome
FROM bet_transactions
WHERE bet_timestamp IS NOT NULL AND bet_amount > 0
"""

CLEAN_PLAYERS_SQL = """
SELECT player_id, first_name, last_name, email, CAST(age AS INTEGER) AS age,
       upper(trim(state)) AS state_jurisdiction, upper(trim(risk_cohort)) AS risk_cohort
FROM player_accounts
WHERE player_id IS NOT NULL
"""

CLEAN_ASSESSMENTS_SQL = """
SELECT assessment_id, player_id, assessment_date,
       CAST(sensitivity_to_loss AS DECIMAL(5,2)) AS sensitivity_to_loss,
       CAST(sensitivity_to_reward AS DECIMAL(5,2)) AS sensitivity_to_reward,
       CAST(risk_tolerance AS DECIMAL(5,2)) AS risk_tolerance,
       CAST(decision_consistency AS DECIMAL(5,2)) AS decision_consistency,
       assessment_version
FROM assessments
WHERE assessment_id IS NOT NULL AND player_id IS NOT NULL
"""

CLASSIFY_BETS_SQL = f"""
WITH b AS ({CLEAN_BETS_SQL})
SELECT bet_id, player_id, bet_timestamp, sport_category,
       CASE WHEN sport_category IN ('NFL','NBA','MLB','NHL','SOCCER_EPL') THEN 1.0
            WHEN sport_category IN ('NCAA_BASKETBALL','NCAA_FOOTBALL') THEN 0.7
            WHEN sport_category IN ('TABLE_TENNIS','KOREAN_BASEBALL','ESPORTS','DARTS') THEN 0.2
            ELSE 0.5 END::DOUBLE AS market_tier,
       CAST(hour(bet_timestamp) AS INTEGER) AS bet_hour,
       CASE WHEN hour(bet_timestamp) BETWEEN 2 AND 5 THEN 'late_night'
            WHEN hour(bet_timestamp) BETWEEN 10 AND 17 THEN 'daytime'
            WHEN hour(bet_timestamp) BETWEEN 18 AND 23 THEN 'primetime'
            ELSE 'other' END AS daypart
FROM b
"""

BET_PAYOUTS_SQL = f"""
WITH b AS ({CLEAN_BETS_SQL}),
p AS (
  SELECT *, CASE WHEN outcome = 'win' THEN
              CASE WHEN odds_american > 0 THEN bet_amount::DOUBLE * odds_american / 100.0
                   WHEN odds_american < 0 THEN bet_amount::DOUBLE * 100.0 / abs(odds_american)
                   ELSE NULL END
            END AS win_profit
  FROM b)
SELECT bet_id, player_id, bet_amount, odds_american, outcome,
       CASE WHEN outcome = 'win' THEN win_profit ELSE 0.0 END AS profit,
       CASE WHEN outcome = 'win' THEN win_profit + bet_amount::DOUBLE ELSE 0.0 END AS gross_return
FROM p
"""
