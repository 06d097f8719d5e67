"""Shared inputs of the named jobs: cleaned tables and scoring at an as_of."""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_risk.config import DEFAULT_AS_OF, RunSettings, ScoringConfig
from wager_risk.functions.columns import ts_lit
from wager_risk.operators import features, scoring, staging
from wager_risk.sources.store import TableStore, namespace
from wager_risk.sources.tables import Tables, table_path


class Inputs:
    """Lazily built, cleaned views of one folder of raw tables.

    Nothing is cached in memory: each property is a lazy plan, and Catalyst
    prunes columns and pushes filters into the scans of whatever uses it.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, run: RunSettings = RunSettings(), loaded_by: dt.datetime | None = None
    ):
        self.spark = spark
        self.base_dir = base_dir
        self.raw = Tables(spark, base_dir)
        self.run = run
        self.loaded_by = loaded_by

    @cached_property
    def bets(self) -> DataFrame:
        """Clean bets; with ``loaded_by``, only those that had arrived by then."""
        raw = self.raw.bet_transactions
        return staging.clean_bets(raw if self.loaded_by is None else raw.where(F.col("loaded_at") <= ts_lit(self.loaded_by)))

    @cached_property
    def players(self) -> DataFrame:
        return staging.clean_players(self.raw.player_accounts)

    @cached_property
    def player_dim(self) -> DataFrame:
        """One row per distinct clean player id, with state and cohort."""
        return staging.distinct_players(self.players)

    @cached_property
    def assessments(self) -> DataFrame:
        return staging.clean_assessments(self.raw.assessments)

    def store(self) -> TableStore:
        return TableStore(self.spark, namespace(self.spark, self.base_dir))

    # -- features and scores at an as_of --------------------------------
    def loss_chasing(self, as_of: dt.datetime, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
        return features.loss_chasing(self.bets, as_of, cfg, self.run)

    def market_drift(self, as_of: dt.datetime, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
        return features.market_drift(self.bets, as_of, cfg)

    def assessment_composite(self, as_of: dt.datetime, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
        return features.assessment_composite(self.player_dim, self.assessments, as_of, cfg)

    def scores_table(self, as_of: dt.datetime, cfg: ScoringConfig = ScoringConfig()) -> str:
        """Name under which a scoring run of these very inputs stores its scores."""
        inputs = [self.store().fingerprint(table_path(self.base_dir, name)) for name in ("player_accounts", "bet_transactions", "assessments")]
        digest = hashlib.sha1(repr((inputs, cfg)).encode()).hexdigest()[:12]
        return f"risk_scores_{as_of:%Y%m%dT%H%M%S}_{digest}"

    def scores(self, as_of: dt.datetime = DEFAULT_AS_OF, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
        """Scores at ``as_of``: those that a scoring run stored, or else computed here."""
        stored = None if self.loaded_by else self.store().read_latest(self.scores_table(as_of, cfg))
        return self.computed_scores(as_of, cfg) if stored is None else stored

    def computed_scores(self, as_of: dt.datetime = DEFAULT_AS_OF, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
        return scoring.risk_scores(
            self.player_dim,
            self.loss_chasing(as_of, cfg),
            self.market_drift(as_of, cfg),
            self.assessment_composite(as_of, cfg),
            as_of,
            cfg,
        )
