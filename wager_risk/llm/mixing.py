"""Interleave sources so that every stretch of the corpus has the target mix.

Each source's documents are cut into blocks of equal bytes, and blocks take
turns by a Pfair schedule.  A source with weight w (a share of the total) must
have received its k-th block between two turns:

    release  = floor(k / w)        deadline = ceil((k + 1) / w)

At each turn the released block with the earliest deadline goes.  That keeps
every source within one block of its exact share at all times, as long as it
has documents left; when one runs out, its turns stay empty.

Weights are whole parts of a total, so the schedule repeats after that many
turns.  One period is planned from the weights alone; everything that touches
documents is a DataFrame operation.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wager_risk.llm.tables import read_table

BLOCK_BYTES = 1 << 20
#: A source's documents are shuffled into so many cells, each ordered on its own.
CELLS = 1024


def plan_period(parts: Mapping[str | None, int]) -> list[tuple[str | None, int, int, int, int]]:
    """One period of the schedule: (source, block, turn, release, deadline) rows."""
    total = sum(parts.values())
    rank = {source: k for k, source in enumerate(sorted(parts, key=lambda s: (s is None, s or "")))}
    waiting = [(0, rank[source], source, 0) for source in parts]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, str | None, int, int]] = []
    rows = []
    for turn in range(total):
        while waiting and waiting[0][0] <= turn:
            release, order, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // parts[source]), order, source, block, release))
        deadline, order, source, block, release = heapq.heappop(ready)
        rows.append((source, block, turn, release, deadline))
        if block + 1 < parts[source]:
            heapq.heappush(waiting, ((block + 1) * total // parts[source], order, source, block + 1))
    return rows


def tempered_parts(docs: DataFrame, exponent: float = 0.5, total: int = 10_000) -> dict[str | None, int]:
    """Target weights between natural (exponent 1) and equal (0), in whole parts.

    Every source gets at least one part.  The driver receives one row per source.
    """
    rows = docs.groupBy("source").agg(F.sum(text_size(F.col("text")) + 1).alias("bytes")).collect()
    raised = {r["source"]: r["bytes"] ** exponent for r in rows}
    return {source: max(1, round(total * x / sum(raised.values()))) for source, x in raised.items()}


def text_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def schedule(docs: DataFrame, parts: Mapping[str | None, int], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Give every row of ``docs`` its turn.

    Columns: ``row`` (the whole input row), ``block`` (of its source), ``turn``,
    ``release``, ``deadline`` and ``start`` (bytes of its source before it).
    Reading rows by turn and start gives the mix.

    A source keeps its documents in the order of their hashed ids.  They are
    summed up in cells, so that one large source is many tasks' work.  A
    document longer than a block takes the turns it covers.  NULL is a source
    like others; a source without a weight counts as one part.  NULL texts have
    no bytes, and repeated rows each have their turn.
    """
    spark = docs.sparkSession
    if missing := [r[0] for r in docs.select("source").distinct().collect() if r[0] not in parts]:
        parts = {**parts, **dict.fromkeys(missing, 1)}
    total = sum(parts.values())
    period = spark.createDataFrame(
        [(s, parts[s], *rest) for s, *rest in plan_period(parts)],
        "of string, parts long, nth long, first_turn long, first_release long, first_deadline long",
    )
    mixed = F.xxhash64(F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text")))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("source"),
        text_size(F.col("text")).alias("size"),
        mixed.alias("mixed"),
        F.pmod(mixed, F.lit(CELLS)).alias("cell"),
    )
    sizes = (
        docs.select("source", F.pmod(mixed, F.lit(CELLS)).alias("cell"), text_size(F.col("text")).alias("size"))
        .groupBy("source", "cell")
        .agg(F.sum("size").alias("bytes"))
    )
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = sizes.select(
        F.col("source").alias("of"), F.col("cell").alias("nth"), F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("source", "cell").orderBy("mixed", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    # At most CELLS short rows for each source, whose names the plan of a period holds too.
    rows = rows.join(F.broadcast(cells), F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("nth"))).select(
        "row", "source", (F.col("before") + F.col("inside")).alias("start")
    )
    weights = F.broadcast(spark.createDataFrame(list(parts.items()), "of string, parts long"))
    rows = rows.join(weights, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "source", "start", F.floor(F.col("start") / block_bytes).alias("block"), "parts"
    )
    periods = F.floor(F.col("block") / F.col("parts"))
    return (
        rows.select("*", periods.alias("periods"), (F.col("block") - periods * F.col("parts")).alias("k"))
        .join(F.broadcast(period.drop("parts")), F.col("source").eqNullSafe(F.col("of")) & (F.col("k") == F.col("nth")))
        .select(
            "row",
            "block",
            *((F.col(f"first_{x}") + F.col("periods") * total).alias(x) for x in ("turn", "release", "deadline")),
            "start",
        )
    )


def mix(docs: DataFrame, parts: Mapping[str | None, int], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs``, with its columns, in the order of the schedule."""
    return schedule(docs, parts, block_bytes).orderBy("turn", "start").select("row.*")


def with_turns(docs: DataFrame, parts: Mapping[str | None, int], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with columns ``turn`` and ``start``, which sort it like ``mix``; they replace any of those names."""
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("turn", "start")]
    return schedule(docs, parts, block_bytes).select(*kept, "turn", "start")


def mixing_schedule(spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The turn of every document, with targets that follow the root of each source's bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    parts = tempered_parts(docs)
    weights = F.create_map(*(F.lit(x) for s, n in parts.items() if s is not None for x in (s, n / sum(parts.values()))))
    return schedule(docs, parts, block_bytes).select(
        "row.doc_id", "row.source", F.try_element_at(weights, F.col("row.source")).alias("weight"),
        "block", "turn", "release", "deadline", "start",
    )
