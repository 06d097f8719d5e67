"""Streaming ingestion of delivered bets into the clean bet table.

Files land in a folder as bets arrive, in any order and some more than once.
Each micro-batch is cleaned and compared with the stored bets of the dates it
touches: copies of a bet have the same date, however late they come.  Only the
folders of these dates are listed and read, however long the stream has run.
New bets are appended.  A batch that is run again after a failure finds what it
had already stored and adds the rest, so no state is kept outside the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wager_risk.operators.staging import CLEAN_BET_COLUMNS, clean_bets
from wager_risk.sources.schemas import BET_TRANSACTIONS
from wager_risk.sources.store import TableStore

DATE = "bet_date"


def bet_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw delivered bets as a stream over the landing folder (oldest files first)."""
    reader = spark.readStream.schema(BET_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_bet_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Process everything that has landed so far, then stop.

    Run it again with the same ``checkpoint_dir`` to pick up files that
    landed since; nothing is lost or written twice.
    """

    def add_new(batch: DataFrame, batch_id: int) -> None:
        bets = clean_bets(batch).withColumn(DATE, F.to_date("bet_timestamp"))
        dates = {r[0] for r in bets.select(DATE).distinct().collect()}
        known = _stored(spark, table_dir, dates).select("bet_id")
        # Shuffled and sorted by id once, for both the copies within the batch and the stored ones.
        new = bets.repartition("bet_id").dropDuplicates(["bet_id"]).join(known, "bet_id", "left_anti")
        # A date's new bets come together, so that its folder gets one file from a batch, not one per task.
        new.hint("rebalance", DATE).write.mode("append").partitionBy(DATE).parquet(table_dir)

    query = (
        bet_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(add_new)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _stored(spark: SparkSession, table_dir: str, dates: set[dt.date] | None = None) -> DataFrame:
    """The ingested bets (of ``dates`` only) with the date that their folders are split by."""
    fields = {f.name: f for f in BET_TRANSACTIONS.fields}
    schema = T.StructType(
        [T.StructField(c, T.DecimalType(10, 2)) if c == "bet_amount" else fields[c] for c in CLEAN_BET_COLUMNS]
        + [T.StructField(DATE, T.DateType())]
    )
    folders = TableStore(spark, table_dir).tables(f"{DATE}=")
    if dates is not None:
        folders = [f for f in folders if dt.date.fromisoformat(f.removeprefix(f"{DATE}=")) in dates]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", table_dir).schema(schema).parquet(*[f"{table_dir}/{f}" for f in folders])


def read_clean_bets(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested clean bet table."""
    return _stored(spark, table_dir).select(*CLEAN_BET_COLUMNS)
