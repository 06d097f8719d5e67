"""Studies of the risk model: what late bets change, what messages change, and which weights would fit best."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wager_risk.config import COMPONENTS, DRIVER_CODES, ScoringConfig
from wager_risk.functions.columns import in_window, quantize, ts_lit

#: Cells into which scores from 0 to 1 are cut, to look for the nearest one.
CELLS = 4096


# -- late bets -------------------------------------------------------------------

def late_bets(arrived_later: DataFrame, run_at: dt.datetime, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Players with clean bets that a run should have seen but that arrived after it, and how many."""
    late = arrived_later.where(in_window("bet_timestamp", run_at, cfg.baseline_days))
    return late.groupBy("player_id").agg(F.count("*").alias("late_bets")).withColumn("run_at", ts_lit(run_at))


def restated_scores(late: DataFrame, stored: DataFrame, restated: DataFrame) -> DataFrame:
    """Stored and restated score of every (``run_at``, ``player_id``) with late bets."""
    flagged = {side: F.col(f"category_{side}").isin("HIGH", "CRITICAL") for side in ("stored", "restated")}

    def named(scores: DataFrame, side: str) -> DataFrame:
        return scores.select(
            "run_at", "player_id", F.col("composite_risk_score").alias(f"score_{side}"), F.col("risk_category").alias(f"category_{side}")
        )

    both = late.join(named(stored, "stored"), ["run_at", "player_id"]).join(named(restated, "restated"), ["run_at", "player_id"])
    return both.select(
        "run_at", "player_id", "late_bets", "score_stored", "score_restated", "category_stored", "category_restated",
        (flagged["restated"] & ~flagged["stored"]).alias("missed"),
    )


# -- messages --------------------------------------------------------------------

def nearest_partners(players: DataFrame, partners: DataFrame) -> DataFrame:
    """For each of ``players``, the one of ``partners`` in the same ``risk_category`` with the nearest score.

    Both have ``player_id``, ``risk_category`` and ``score`` from 0 to 1.  Adds
    ``partner_id``, NULL without any; the smaller id wins a tie.  Scores are cut
    into cells.  The nearest score is in the player's own cell, or it is the last
    or first one of the next cells that have any, which few rows tell.  Each
    distinct score is looked up once, however many players have it.
    """
    group = ["risk_category", "cell"]
    cell = F.floor(F.col("score") * CELLS).alias("cell")
    # Of partners with one score only the smallest id can be chosen.
    offers = partners.groupBy("risk_category", quantize(F.col("score")).alias("score")).agg(F.min("player_id").alias("id"))
    offers = offers.select("risk_category", cell, F.struct("score", "id").alias("offer"))
    cells = offers.groupBy(*group).agg(F.min("offer").alias("lowest"), F.max("offer").alias("highest"))
    seekers = players.select("player_id", "risk_category", quantize(F.col("score")).alias("score"))
    wanted = seekers.select("risk_category", "score").distinct().select("*", cell)
    every = wanted.select(*group).distinct().join(cells, group, "full")
    by_cell = Window.partitionBy("risk_category").orderBy("cell")
    every = every.select(
        *group,
        F.last("highest", True).over(by_cell.rowsBetween(Window.unboundedPreceding, -1)).alias("below"),
        F.first("lowest", True).over(by_cell.rowsBetween(1, Window.unboundedFollowing)).alias("above"),
    )
    # Inside a cell, wanted and offered scores are sorted together.
    mixed = wanted.withColumn("offer", F.lit(None).cast("struct<score:double,id:string>")).unionByName(
        offers.withColumn("score", F.col("offer.score"))
    )
    inside = Window.partitionBy(*group).orderBy("score")
    mixed = mixed.select(
        "*",
        F.last("offer", True).over(inside.rangeBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.first("offer", True).over(inside.rangeBetween(0, Window.unboundedFollowing)).alias("after"),
    )
    found = mixed.where("offer IS NULL").join(every, group)

    def distance(offer: Column) -> Column:
        return F.when(offer.isNotNull(), F.struct(quantize(F.abs(offer["score"] - F.col("score"))).alias("far"), offer["id"].alias("id")))

    nearest = F.array_min(F.array_compact(F.array(*(distance(F.col(c)) for c in ("before", "after", "below", "above")))))
    return seekers.join(found.select("risk_category", "score", nearest["id"].alias("partner_id")), ["risk_category", "score"]).select(
        "player_id", "partner_id"
    )


def nudge_effect(before: DataFrame, after: DataFrame, nudges: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Change in risk of each player first messaged from ``start`` to ``end``, less that of the most similar player without a message."""
    first = nudges.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(F.min("created_at").alias("first_at"))
    scored = before.select("player_id", "risk_category", F.col("composite_risk_score").alias("score"))
    in_time = (F.col("first_at") >= ts_lit(start)) & (F.col("first_at") < ts_lit(end))
    messaged = scored.join(first.where(in_time).select("player_id"), "player_id", "left_semi")
    pairs = nearest_partners(messaged, scored.join(first, "player_id", "left_anti"))
    change = scored.join(after.select("player_id", F.col("composite_risk_score").alias("later")), "player_id")
    own = change.select("player_id", "risk_category", F.col("score").alias("score_before"), F.col("later").alias("score_after"))
    other = change.select(F.col("player_id").alias("partner_id"), F.col("score").alias("partner_before"), F.col("later").alias("partner_after"))
    effect = (F.col("score_after") - F.col("score_before")) - (F.col("partner_after") - F.col("partner_before"))
    return own.join(pairs, "player_id").join(other, "partner_id", "left").select(
        "player_id", "risk_category", "partner_id", "score_before", "score_after", "partner_before", "partner_after",
        F.round(effect, 6).alias("effect"),
    )


# -- weights ---------------------------------------------------------------------

def fit_weights(products: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Weights of at least 0 with sum 1 that minimise ``w @ products @ w - 2 * w @ means``.

    The solution is the best of those with a given set of weights above 0, each
    of which solves a linear system.
    """
    size, best = len(means), None
    for count in range(1, size + 1):
        for chosen in map(list, combinations(range(size), count)):
            system = np.ones((count + 1, count + 1))
            system[:count, :count], system[count, count] = products[np.ix_(chosen, chosen)], 0
            weights = np.zeros(size)
            weights[chosen] = np.linalg.lstsq(system, np.append(means[chosen], 1), rcond=None)[0][:count]
            if weights.min() < -1e-12 or abs(weights.sum() - 1) > 1e-9:
                continue
            weights = np.maximum(weights, 0) / np.maximum(weights, 0).sum()
            error = weights @ products @ weights - 2 * weights @ means
            if best is None or error < best[0]:
                best = error, weights
    return best[1]


def fit_risk_weights(scores: DataFrame, players: DataFrame, risky_cohorts: tuple[str, ...], cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Component weights that bring risky players closest to 1 and others to 0, next to the weights in use.

    The squared error depends on the players only through the mean products of
    two components in each group, which one aggregation gives.
    """
    spark, size = scores.sparkSession, len(COMPONENTS)
    cohorts = players.where(F.col("risk_cohort").isNotNull()).groupBy("player_id").agg(
        F.max(F.col("risk_cohort").isin(*risky_cohorts)).alias("risky")
    )
    value = [F.coalesce(F.col(c), F.lit(0.0)) for c in COMPONENTS]
    groups = scores.join(cohorts, "player_id").groupBy("risky").agg(
        F.array(*(F.avg(a * b) for a in value for b in value)).alias("products"), F.array(*map(F.avg, value)).alias("means")
    )
    found = {r.risky: (np.array(r.products).reshape(size, size), np.array(r.means)) for r in groups.collect()}
    fitted, errors = [None] * size, (None, None)
    if len(found) == 2:
        products, means = (found[True][0] + found[False][0]) / 2, found[True][1] / 2
        weights = fit_weights(products, means)
        fitted = [float(w) for w in weights]
        errors = tuple(float(w @ products @ w - 2 * w @ means + 0.5) for w in (np.array(cfg.weights), weights))
    rows = [(signal, float(now), new, *errors) for signal, now, new in zip(DRIVER_CODES, cfg.weights, fitted)]
    return spark.createDataFrame(rows, "signal string, weight_now double, weight_fitted double, error_now double, error_fitted double")
