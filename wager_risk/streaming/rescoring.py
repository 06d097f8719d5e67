"""Keep risk scores current as bets stream in.

Each micro-batch (``foreachBatch``):

1. stores those of its accepted bets that no other micro-batch has under
   ``bets/batch_id=<id>``, partitioned by a hash bucket of the player
   (overwriting that batch's folder, so a replayed batch writes the same rows);
2. recomputes the loss-chasing and market-drift features and the scores of
   the players it touched, from the stored bets of those players (only the
   touched buckets are read; stored bets are distinct, so what the features'
   time windows leave out is never shuffled);
3. appends these rows to the log of each state table, as one new version.

A player's current row is the one of the latest version.  Versions that a stop
left unfinished don't count, and the stream replays their micro-batch.  After
``MERGE_AFTER`` versions the current rows are written as one, so neither the
rows nor the files of a table grow with the number of micro-batches.

The state starts from an initial scoring of every player with no bets, so
after the stream is drained the score table equals a batch scoring run over
all bets, each counted once however often it was delivered.  Late bets simply
re-touch their player.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wager_risk.config import RunSettings, ScoringConfig
from wager_risk.functions.columns import ts_lit
from wager_risk.operators import features, scoring
from wager_risk.operators.staging import CLEAN_BET_COLUMNS, clean_bets
from wager_risk.sources.store import TableStore
from wager_risk.streaming.ingest import bet_stream

BUCKET = "bucket"
MERGE_AFTER = 20


class PlayerTable:
    """One current row per player, kept as a log of changes."""

    def __init__(self, store: TableStore, name: str, merge_after: int = MERGE_AFTER):
        self.store, self.name, self.merge_after = store, name, merge_after
        self.merged = f"{name}_merged"

    def _paths(self) -> list[str]:
        """The latest merged version and the changes since, which it is numbered after."""
        merged = self.store.versions(self.merged)[-1:]
        changes = [v for v in self.store.versions(self.name) if not merged or v > merged[0]]
        return [self.store.version_path(self.merged, v) for v in merged] + [self.store.version_path(self.name, v) for v in changes]

    def exists(self) -> bool:
        return bool(self._paths())

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the current ones of their players and return them read back."""
        version = (self.store.versions(self.name) or [0])[-1] + 1
        written = self.store.write_version(rows.withColumn("version", F.lit(version)), self.name)
        if len(self._paths()) > self.merge_after:
            latest = self.store.versions(self.name)[-1]
            self.read(keep_version=True).write.mode("errorifexists").parquet(self.store.version_path(self.merged, latest))
        return written.drop("version")

    def read(self, keep_version: bool = False) -> DataFrame:
        rows = self.store.spark.read.parquet(*self._paths())
        columns = [c for c in rows.columns if c not in ("player_id", "version")]
        current = rows.groupBy("player_id").agg(F.max_by(F.struct("version", *columns), "version").alias("row"))
        return current.select("player_id", *(["row.version"] if keep_version else []), *(f"row.{c}" for c in columns))


def bucket_of(player: str = "player_id", buckets: int = 64):
    return F.pmod(F.xxhash64(F.col(player)), F.lit(buckets)).cast("int")


class ScoreState:
    """Bucket-partitioned state tables of the rescoring stream."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        player_dim: DataFrame,
        assessment: DataFrame,
        as_of: dt.datetime,
        buckets: int = 64,
        cfg: ScoringConfig = ScoringConfig(),
        run: RunSettings = RunSettings(),
    ):
        self.spark = spark
        self.dir = state_dir.rstrip("/")
        self.player_dim = player_dim.withColumn(BUCKET, bucket_of(buckets=buckets))
        self.assessment = assessment
        self.as_of = as_of
        self.buckets = buckets
        self.cfg = cfg
        self.run = run

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def table(self, name: str) -> PlayerTable:
        return PlayerTable(TableStore(self.spark, self.dir), name)

    def initialize(self) -> None:
        """Score every player as if no bets had arrived (once per state folder)."""
        if self.table("scores").exists():
            return
        empty = self.spark.createDataFrame([], "player_id string, bet_after_loss_ratio double, bet_escalation_ratio double")
        empty_drift = self.spark.createDataFrame(
            [], "player_id string, sport_diversity_ratio double, tier_drop_pct double, abnormal_hours_pct double"
        )
        scores = scoring.risk_scores(self.player_dim, empty, empty_drift, self.assessment, self.as_of, self.cfg)
        self.table("scores").upsert(scores)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of accepted bets and rescore the players it touched."""
        bets = batch.select(*CLEAN_BET_COLUMNS).withColumn(BUCKET, bucket_of(buckets=self.buckets))
        self._new_bets(bets, batch_id).hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(
            self.path(f"bets/batch_id={batch_id}")
        )
        # Copies touch their player too: a stop may have come after their first delivery was stored.
        touched = bets.select("player_id", BUCKET).where(F.col("player_id").isNotNull()).distinct().persist()
        touched_buckets = touched.select(BUCKET).distinct()
        history = (
            self._stored_bets(bets.schema)
            .join(F.broadcast(touched_buckets), BUCKET, "left_semi")
            .join(touched.select("player_id"), "player_id", "left_semi")
        )
        loss = self.table("loss_chasing").upsert(features.loss_chasing(history, self.as_of, self.cfg, self.run))
        drift = self.table("market_drift").upsert(features.market_drift(history, self.as_of, self.cfg))
        players = self.player_dim.join(touched.select("player_id"), "player_id", "left_semi")
        self.table("scores").upsert(scoring.risk_scores(players, loss, drift, self.assessment, self.as_of, self.cfg))
        touched.unpersist()

    def _stored_bets(self, schema: T.StructType, but: int | None = None) -> DataFrame:
        """Stored bets of all micro-batches ``but`` one."""
        root = self.path("bets")
        folders = [f for f in TableStore(self.spark, root).tables("batch_id=") if f != f"batch_id={but}"]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.option("basePath", root).schema(schema).parquet(*[f"{root}/{f}" for f in folders])

    def _new_bets(self, bets: DataFrame, batch_id: int) -> DataFrame:
        """The bets of a micro-batch, each once, that no other micro-batch has stored.

        Copies have the same time, so only stored bets of the batch's span of time are compared.
        """
        first, last = bets.agg(F.min("bet_timestamp"), F.max("bet_timestamp")).first()
        new = bets.repartition("player_id", "bet_id").dropDuplicates(["player_id", "bet_id"])
        if first is None:
            return new
        stored = self._stored_bets(bets.schema, but=batch_id).where(F.col("bet_timestamp").between(ts_lit(first), ts_lit(last)))
        known = stored.select(F.col("player_id").alias("known_player"), F.col("bet_id").alias("known_bet"))
        same = F.col("player_id").eqNullSafe(F.col("known_player")) & F.col("bet_id").eqNullSafe(F.col("known_bet"))
        return new.join(known, same, "left_anti")

    def scores(self) -> DataFrame:
        return self.table("scores").read()


def run_rescoring(
    spark: SparkSession,
    landing_dir: str,
    state: ScoreState,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Drain the landing folder through the rescoring micro-batches, then stop.

    A bet counts once, however often and in whichever micro-batches it is
    delivered.  A replayed micro-batch rewrites its own bet folder.
    """
    state.initialize()
    accepted = clean_bets(bet_stream(spark, landing_dir, max_files_per_trigger))
    query = (
        accepted.writeStream.foreachBatch(state.apply_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
