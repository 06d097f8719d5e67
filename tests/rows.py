"""Builders of small, made-up input tables for unit tests."""

from __future__ import annotations

import datetime as dt

from wager_risk.sources.schemas import ASSESSMENTS, BET_TRANSACTIONS, PLAYER_ACCOUNTS

AS_OF = dt.datetime(2027, 1, 1)


def bets(spark, rows):
    """rows: (bet_id, player_id, ts, sport, amount, outcome[, odds])"""
    full = []
    for r in rows:
        bet_id, player, ts, sport, amount, outcome = r[:6]
        odds = r[6] if len(r) > 6 else 150
        full.append((bet_id, player, ts, sport, "Moneyline", amount, odds, outcome, ts))
    return spark.createDataFrame(full, BET_TRANSACTIONS)


def players(spark, rows):
    """rows: (player_id, state[, cohort[, age]])"""
    full = []
    for r in rows:
        pid, state = r[0], r[1]
        cohort = r[2] if len(r) > 2 else "low_risk"
        age = r[3] if len(r) > 3 else 30
        full.append((pid, "Ann", "Lee", "a@b.example", age, state, cohort, dt.date(2024, 1, 1), False, None, "ACTIVE", AS_OF))
    return spark.createDataFrame(full, PLAYER_ACCOUNTS)


def assessments(spark, rows):
    """rows: (assessment_id, player_id, date, loss, reward, tolerance, consistency)"""
    return spark.createDataFrame([(*r, "v1") for r in rows], ASSESSMENTS)


def recent(day_offset: float, hour: int = 14, minute: int = 0) -> dt.datetime:
    """A time ``day_offset`` days before the default as_of at the given hour."""
    base = AS_OF - dt.timedelta(days=day_offset)
    return base.replace(hour=hour, minute=minute)
