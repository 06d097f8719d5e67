"""Distributed global ranking and exact quantiles.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one
task.  ``global_rank`` instead range-partitions the rows on the sort key,
numbers them inside each partition, and adds the row count of all earlier
partitions (a table with one row per partition, broadcast).

The numbered rows are materialised once (``checkpoint`` into the shared
checkpoint folder, or a written table), so the per-partition counts and the
final numbering see exactly the same partitioning even if a stage is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to reliable storage."""
    spark = df.sparkSession
    has_dir = False
    try:
        has_dir = bool(spark.sparkContext.getCheckpointDir())
    except Exception:
        has_dir = False
    if has_dir:
        return df.checkpoint(eager=True)
    from wager_risk.sources.store import TableStore, storage_root

    store = TableStore(spark, f"{storage_root(spark)}/wager_risk/_materialized")
    return store.write_version(df, "rows")


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Add ``out`` = 1, 2, ... in ``order`` over the whole DataFrame.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.
    """
    order = list(order)
    numbered = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = numbered.join(F.broadcast(offsets), "_pid", "inner")
    return ranked.withColumn(out, (F.col("_off") + F.col("_local") + 1).cast("int")).drop(
        "_mid", "_pid", "_local", "_off"
    )


def exact_median(df: DataFrame, column: str) -> DataFrame:
    """One-row DataFrame with the exact, interpolated median of ``column``
    (mean of the two middle values for an even count; NULLs ignored).

    Values are first counted per distinct value (combined map-side, so heavy
    ties cost nothing), then the distinct values are ranked with
    ``global_rank`` and the one or two middle values are picked by their
    cumulative counts.  No task ever holds more than one partition of
    distinct values.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    ranked = global_rank(counts, [F.col("v")], "_r")
    # Cumulative counts per rank, computed with the same partition-offset trick
    # on a far smaller table: distinct values only.
    cum = _cumulative(ranked, "_r", "c", "_cum")
    n = counts.select(F.sum("c")).scalar()
    j = cum
    lo_k = F.floor((n + 1) / 2)
    hi_k = F.floor(n / 2) + 1
    start = F.col("_cum") - F.col("c") + 1

    def covers(k: Column) -> Column:
        return (start <= k) & (F.col("_cum") >= k)

    picks = j.where(covers(lo_k) | covers(hi_k)).select(
        F.when(covers(lo_k), F.col("v")).alias("lo"), F.when(covers(hi_k), F.col("v")).alias("hi")
    )
    return picks.agg(((F.max("lo") + F.max("hi")) / 2.0).alias("median"))


def _cumulative(df: DataFrame, rank_col: str, value_col: str, out: str) -> DataFrame:
    """Running sum of ``value_col`` in ``rank_col`` order, without a global window.

    Rows are bucketed into blocks of consecutive ranks; each block sums its own
    rows with a window over the block, and adds the totals of all earlier
    blocks.  The broadcast table has one row per 65,536 ranks, so even ten
    billion distinct values give about 150,000 small rows.
    """
    block = F.floor((F.col(rank_col) - 1) / F.lit(1 << 16)).cast("long")
    b = df.withColumn("_blk", block)
    w_in = Window.partitionBy("_blk").orderBy(rank_col).rowsBetween(Window.unboundedPreceding, 0)
    inside = b.withColumn("_in", F.sum(value_col).over(w_in))
    totals = b.groupBy("_blk").agg(F.sum(value_col).alias("_t"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_o"))
    return inside.join(F.broadcast(offsets), "_blk").withColumn(out, F.col("_in") + F.col("_o")).drop(
        "_blk", "_in", "_o"
    )
