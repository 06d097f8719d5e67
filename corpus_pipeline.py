"""From raw documents to sharded training data, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on everything the stage
before kept.  ``folder`` holds the tables that documents are compared with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wager_risk.llm import decontamination, jaccard_join, language, mixing, sharding
from wager_risk.llm.tables import read_table
from wager_risk.sources.store import TableStore, namespace

SHARDS = 40


def clear_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a clear language; the model learns from the documents that name theirs."""
    return language.keep_identified(docs, language.train_with_limits(docs))


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Two documents are near copies if they share four fifths of their five-word
    n-grams.  A group holds all that are linked, directly or over others, so it
    can hold documents that differ more from the one that stays.
    """
    return jaccard_join.keep_one_of_each(docs, TableStore(spark, namespace(spark, folder, "pipeline")))


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item of five words or more."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order in which every stretch has the target mix of sources."""
    return mixing.mix(docs, mixing.tempered_parts(docs))


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its shard, all of near-equal bytes, and its place in the mix.

    Files aren't read back in the order in which they were written, so the order
    of the mix is kept in columns: read each shard by ``turn`` and ``start``.
    """
    return sharding.assign_shards(mixing.with_turns(docs, mixing.tempered_parts(docs)), SHARDS)


STAGES = [
    ("language", clear_language),
    ("near copies", no_near_copies),
    ("benchmark", no_benchmark),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    store = TableStore(spark, namespace(spark, folder, "pipeline"))
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store.write_version(stage(spark, docs, folder), f"after {name}".replace(" ", "_"))
    return docs
