"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wager_risk.functions.ranking import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``member`` and ``centre`` (the smallest id it is connected with) for the columns ``a``, ``b`` of ``links``.

    Centres themselves aren't listed.  Two steps alternate until nothing
    changes: each node links its larger neighbours, then its smaller ones, to
    the smallest of its neighbourhood.  The number of rounds grows with the
    logarithm of the longest path.  All minima are combined before the shuffle,
    so a node with very many links is no hot spot.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    stars = materialize(links.where("a <> b").select(high, low).distinct())
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.selectExpr("high AS node", "low AS other").unionAll(stars.selectExpr("low AS node", "high AS other"))
        least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
        larger = both.where("other > node").join(least, "node").selectExpr("other AS high", "least AS low")
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low > least").selectExpr("low AS high", "least AS low")
        stars = materialize(least.selectExpr("high", "least AS low").unionAll(smaller).distinct())
    return stars.selectExpr("high AS member", "low AS centre")


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())
