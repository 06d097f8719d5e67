"""Bets that were accepted while a player was self-excluded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wager_risk.functions.columns import ts_lit
from wager_risk.operators.triggers import parse_reversals

#: Stands for the end of a period that has none.
NEVER = dt.datetime(9999, 12, 31)


def unreadable_histories(accounts: DataFrame) -> DataFrame:
    """Accounts whose exclusion history is no JSON list, or has an entry without readable times."""
    entries = parse_reversals(F.col("self_exclusion_history"))

    def unreadable(entry):
        start, end = (entry[name].try_cast("timestamp_ntz") for name in ("excluded_at", "reversed_at"))
        return entry.isNull() | start.isNull() | (entry["reversed_at"].isNotNull() & end.isNull())

    history = F.col("self_exclusion_history")
    bad = accounts.where(history.isNotNull() & (entries.isNull() | F.exists(entries, unreadable)))
    return bad.select("player_id", "self_exclusion_history").distinct()


def exclusion_periods(accounts: DataFrame) -> DataFrame:
    """``player_id``, ``excluded_at`` and ``reversed_at`` (NULL without end) of each
    time a player was excluded; periods that overlap or touch are one."""
    entry = accounts.where(F.col("player_id").isNotNull()).select(
        "player_id", F.explode(parse_reversals(F.col("self_exclusion_history"))).alias("e")
    )
    end = F.when(F.col("e.reversed_at").isNull(), ts_lit(NEVER)).otherwise(F.col("e.reversed_at").try_cast("timestamp_ntz"))
    periods = entry.select("player_id", F.col("e.excluded_at").try_cast("timestamp_ntz").alias("start"), end.alias("end"))
    periods = periods.where(F.col("start") < F.col("end")).distinct()
    order = Window.partitionBy("player_id").orderBy("start", "end")
    earlier = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= F.col("earlier"), 0).otherwise(1)
    joined = periods.withColumn("earlier", earlier).withColumn("number", F.sum(begins).over(order))
    return joined.groupBy("player_id", "number").agg(F.min("start").alias("excluded_at"), F.max("end").alias("end")).select(
        "player_id", "excluded_at", F.when(F.col("end") < ts_lit(NEVER), F.col("end")).alias("reversed_at")
    )


def exclusion_breaches(accounts: DataFrame, bets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Number, stake and first and last time of the bets in each exclusion period that has any.

    Bets are matched to periods before copies are removed, so only breaches are
    shuffled by bet.
    """
    periods = exclusion_periods(accounts).withColumnRenamed("player_id", "excluded_player")
    time = F.col("bet_timestamp")
    placed = bets.where(time <= ts_lit(as_of)).select("bet_id", "player_id", "bet_timestamp", "bet_amount")
    inside = (F.col("player_id") == F.col("excluded_player")) & (time >= F.col("excluded_at"))
    inside &= F.col("reversed_at").isNull() | (time < F.col("reversed_at"))
    return (
        placed.join(periods, inside)
        .dropDuplicates(["bet_id"])
        .groupBy("player_id", "excluded_at", "reversed_at")
        .agg(
            F.count("*").alias("bets"),
            F.sum("bet_amount").cast("double").alias("stake"),
            F.min(time).alias("first_bet_at"),
            F.max(time).alias("last_bet_at"),
        )
    )


EXCLUSION_BREACHES_SQL = """
WITH e AS (SELECT player_id, unnest(json_extract(self_exclusion_history, '$[*]')) AS e FROM player_accounts
           WHERE player_id IS NOT NULL AND json_valid(self_exclusion_history) AND json_type(self_exclusion_history) = 'ARRAY'),
p AS (SELECT DISTINCT player_id, try_cast(e->>'excluded_at' AS TIMESTAMP) AS a,
             CASE WHEN e->>'reversed_at' IS NULL THEN TIMESTAMP '9999-12-31' ELSE try_cast(e->>'reversed_at' AS TIMESTAMP) END AS b FROM e),
o AS (SELECT *, max(b) OVER (PARTITION BY player_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM p WHERE a < b),
n AS (SELECT *, sum(CASE WHEN a <= before THEN 0 ELSE 1 END) OVER (PARTITION BY player_id ORDER BY a, b) AS g FROM o),
j AS (SELECT player_id, min(a) AS a, max(b) AS b FROM n GROUP BY player_id, g),
bets AS (SELECT DISTINCT ON (bet_id) bet_id, player_id, bet_timestamp AS t, CAST(bet_amount AS DECIMAL(10,2)) AS amount FROM bet_transactions
         WHERE bet_amount > 0 AND bet_timestamp <= TIMESTAMP '2027-01-01')
SELECT player_id, a AS excluded_at, nullif(b, TIMESTAMP '9999-12-31') AS reversed_at, count(*) AS bets, sum(amount)::DOUBLE AS stake,
       min(t) AS first_bet_at, max(t) AS last_bet_at
FROM bets JOIN j USING (player_id) WHERE t >= a AND t < b GROUP BY player_id, a, b
"""
