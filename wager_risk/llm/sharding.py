"""Shards of near-equal bytes by way of a fixed number of virtual slots.

A record's id hashes to one of a few thousand slots, for good.  Which shard
holds a slot is written in a small map, balanced by the bytes each slot holds.
When the corpus or the number of shards changes, the map is edited: as few
slots as needed move, and records in all others stay where they are.  Each
edit is stored as a new version.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wager_risk.llm.tables import read_table
from wager_risk.sources.store import TableStore, namespace

VIRTUAL_SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


@dataclass(frozen=True)
class SlotSizes:
    """Bytes and records in each virtual slot."""

    bytes: list[int]
    records: list[int]


def record_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def virtual_slot(slots: int = VIRTUAL_SLOTS) -> Column:
    """The slot of a record; records without an id are spread by their text."""
    spread = F.when(F.col("doc_id").isNull(), F.col("text"))
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long"), spread), F.lit(slots)).cast("int")


def measure_slots(docs: DataFrame, slots: int = VIRTUAL_SLOTS) -> SlotSizes:
    """Add up the slots' bytes and records; the driver gets one row per slot."""
    rows = (
        docs.select(virtual_slot(slots).alias("slot"), record_size(F.col("text")).alias("size"))
        .groupBy("slot")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
        .collect()
    )
    found = {r["slot"]: r for r in rows}
    return SlotSizes(*([found[s][k] if s in found else 0 for s in range(slots)] for k in ("bytes", "records")))


def edit_map(sizes: SlotSizes, shards: int, current: list[int] | None = None, tolerance: float = 0.01) -> list[int]:
    """The shard of every slot, changed no further than balance needs.

    Without a current map every slot is dealt out, largest first, to the shard
    with the fewest bytes.  With one, slots leave shards that no longer exist
    and shards that are over the mean by more than ``tolerance``, and are dealt
    out in the same way.
    """
    shard_of = [s if s < shards else -1 for s in (current or [-1] * len(sizes.bytes))]
    load = [0] * shards
    members: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        if shard >= 0:
            load[shard] += sizes.bytes[slot]
            members[shard].append(slot)
    mean = sum(sizes.bytes) / shards
    for shard in range(shards):
        largest_first = sorted(members[shard], key=lambda s: (-sizes.bytes[s], s))
        # Few large slots that fit into the excess, then small ones for the rest.
        for slot, least in [(s, mean) for s in largest_first] + [(s, 0) for s in reversed(largest_first)]:
            if load[shard] <= mean * (1 + tolerance):
                break
            if shard_of[slot] >= 0 and load[shard] - sizes.bytes[slot] >= least:
                shard_of[slot] = -1
                load[shard] -= sizes.bytes[slot]
    lightest = [(load[shard], shard) for shard in range(shards)]
    heapq.heapify(lightest)
    for slot in sorted((s for s, shard in enumerate(shard_of) if shard < 0), key=lambda s: (-sizes.bytes[s], s)):
        total, shard_of[slot] = lightest[0]
        heapq.heapreplace(lightest, (total + sizes.bytes[slot], shard_of[slot]))
    return shard_of


def stored_map(store: TableStore, sizes: SlotSizes, shards: int, name: str = "slot_map") -> list[int]:
    """Read the latest map, edit it for these sizes, and store it if it changed."""
    latest = store.read_latest(name)
    current = None
    if latest is not None:
        rows = {r["slot"]: r["shard"] for r in latest.collect()}
        current = [rows[s] for s in range(len(sizes.bytes))] if len(rows) == len(sizes.bytes) else None
    edited = edit_map(sizes, shards, current)
    if edited != current:
        store.write_version(
            store.spark.createDataFrame(list(enumerate(edited)), "slot int, shard int").coalesce(1), name
        )
    return edited


def place_records(docs: DataFrame, sizes: SlotSizes, shard_of: list[int]) -> DataFrame:
    """Shard and position of every row of ``docs``.

    Columns: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``position``
    (0, 1, ... within the shard, without a gap) and ``virtual_slot``.  Rows are
    numbered within their virtual slot, and slots follow each other within a
    shard.  A NULL text has the size and checksum of an empty one; repeated
    rows each get a position.
    """
    after = [0] * (max(shard_of, default=0) + 1)
    rows = []
    for slot, shard in enumerate(shard_of):
        rows.append((slot, shard, after[shard]))
        after[shard] += sizes.records[slot]
    slots = docs.sparkSession.createDataFrame(rows, "virtual_slot int, shard int, records_before long")
    text = F.coalesce(F.col("text"), F.lit(""))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            record_size(F.col("text")).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            virtual_slot(len(shard_of)).alias("virtual_slot"),
        )
        .withColumn("position", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(slots), "virtual_slot")
        .select(
            "doc_id", "size", "text_crc32", "shard",
            (F.col("records_before") + F.col("position")).alias("position"), "virtual_slot",
        )
    )


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with its columns and a column ``shard``, replacing one of that name."""
    shard_of = edit_map(measure_slots(docs), shards)
    return docs.withColumn("shard", F.element_at(F.lit(shard_of), virtual_slot(len(shard_of)) + 1))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    The slot map is kept in the shared store, so a later run over the same
    folder edits it instead of dealing everything out anew.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sizes = measure_slots(docs)
    shard_of = stored_map(TableStore(spark, namespace(spark, folder, f"{shards} shards")), sizes, shards)
    return place_records(docs, sizes, shard_of).select(
        "doc_id", "size", "text_crc32",
        F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
