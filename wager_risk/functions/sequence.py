"""Skew-tolerant ordered-sequence operations per key.

A plain ``lag(...).over(Window.partitionBy(player))`` sends every row of a
player to one task.  When one account holds a large share of all bets that
task becomes the whole job.  The helpers here cut every key's rows into fixed
time segments:

1. the window runs per ``(key, segment)``;
2. a small per-segment summary carries the state across segment
   boundaries with a second window, and is joined back on ``(key, segment)``.

``sums_after`` gives totals instead of rows, so it needs no join: the rows are
read and shuffled once.

Results equal the single-window version exactly: segments are a
non-decreasing function of the timestamp, whatever the session's time zone, so
the order ``(timestamp, tie)`` never crosses a segment boundary backwards.  Rows
without a time are the first segment, and NULL is a key like any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY, SEG = "_key", "_seg"


def with_segments(df: DataFrame, keys: Sequence[str], ts: str, segment_seconds: int) -> DataFrame:
    """Add the segment number of each row's time, read as it stands, without a
    zone, and the keys as one struct.  Structs of NULL are equal to each other, so
    NULL keys can be joined like others."""
    day = F.unix_date(F.to_date(ts)).cast("long")
    second = day * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    segment = F.coalesce(F.floor(second / segment_seconds).cast("long"), F.lit(-(1 << 62)))
    return df.select("*", F.struct(*keys).alias(KEY), segment.alias(SEG))


def sums_after(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    previous: str,
    values: Sequence[str],
    amount: str,
    totals: Mapping[str, tuple[str, Column]],
    segment_seconds: int = 6 * 3600,
) -> DataFrame:
    """Per key, ``count_after_<v>`` and ``mean_after_<v>`` of ``amount`` over the
    rows whose preceding row, in ``(ts, tie)`` order, has the value ``v`` in
    column ``previous``.

    ``totals`` adds plain ones by name: ``("sum", column)`` or ``("max", column)``.
    Each segment gives one row with its own sums, its first amount and its last
    value; the first amount is counted once the value before it is known.
    """
    order = Window.partitionBy(KEY, SEG).orderBy(ts, tie)
    rows = with_segments(df, [key], ts, segment_seconds).select(
        "*",
        F.lag(previous).over(order).alias("_before"),
        F.lag(F.lit(1)).over(order).isNull().alias("_first"),
        F.lead(F.lit(1)).over(order).isNull().alias("_last"),
    )
    merge = {"sum": F.sum, "max": F.max}
    inner = [merge[how](column).alias(name) for name, (how, column) in totals.items()]
    for n, value in enumerate(values):
        after = F.col("_before") == value
        inner += [F.sum(F.when(after, F.col(amount))).alias(f"_sum_{n}"), F.count(F.when(after, 1)).alias(f"_count_{n}")]
    segments = rows.groupBy(KEY, SEG).agg(
        *inner,
        F.max(F.when(F.col("_first"), F.col(amount))).alias("_first_amount"),
        F.max(F.when(F.col("_last"), F.col(previous))).alias("_last_value"),
    )
    segments = segments.withColumn("_before", F.lag("_last_value").over(Window.partitionBy(KEY).orderBy(SEG)))
    outer = [merge[how](name).alias(name) for name, (how, _) in totals.items()]
    for n, value in enumerate(values):
        after = F.col("_before") == value
        count = F.sum(F.col(f"_count_{n}") + F.when(after, 1).otherwise(0))
        total = F.coalesce(F.sum(f"_sum_{n}"), F.lit(0)) + F.coalesce(F.sum(F.when(after, F.col("_first_amount"))), F.lit(0))
        outer += [count.alias(f"count_after_{value}"), F.try_divide(total.cast("double"), count.cast("double")).alias(f"mean_after_{value}")]
    sums = segments.groupBy(KEY).agg(*outer)
    return sums.select(F.col(KEY)[key].alias(key), *(c for c in sums.columns if c != KEY))


def with_previous(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    values: Sequence[str],
    segment_seconds: int = 6 * 3600,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` (value of the preceding row of the same key in
    ``(ts, tie)`` order) and ``has_prev`` (False for the key's first row)."""
    w_seg = Window.partitionBy(KEY, SEG).orderBy(ts, tie)
    w_all = Window.partitionBy(KEY, SEG)
    x = (
        with_segments(df, [key], ts, segment_seconds)
        .withColumn("_rn", F.row_number().over(w_seg))
        .withColumn("_n", F.count(F.lit(1)).over(w_all))
    )
    for v in values:
        x = x.withColumn(f"_in_{v}", F.lag(v).over(w_seg))

    # The last row of every segment, taken from the windowed rows themselves
    # (same exchange, no second scan), carried to the next segment.
    last = x.where(F.col("_rn") == F.col("_n")).select(KEY, SEG, F.struct(*values).alias("_last"))
    carry = last.select(KEY, SEG, F.lag("_last").over(Window.partitionBy(KEY).orderBy(SEG)).alias("_carry"))
    x = x.join(carry, [KEY, SEG])
    first = F.col("_rn") == 1
    for v in values:
        x = x.withColumn(f"{prefix}{v}", F.when(first, F.col("_carry").getField(v)).otherwise(F.col(f"_in_{v}")))
    x = x.withColumn("has_prev", ~first | F.col("_carry").isNotNull())
    return x.drop("_rn", "_n", "_carry", KEY, SEG, *[f"_in_{v}" for v in values])


def with_run_length(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    flag: str,
    segment_seconds: int = 6 * 3600,
    out: str = "run_before",
) -> DataFrame:
    """Add ``out``: how many rows immediately before this one (same key,
    ``(ts, tie)`` order) have ``flag`` true without interruption."""
    w_seg = Window.partitionBy(KEY, SEG).orderBy(ts, tie)
    w_before = w_seg.rowsBetween(Window.unboundedPreceding, -1)
    f = F.coalesce(F.col(flag), F.lit(False))
    w_all = Window.partitionBy(KEY, SEG)
    x = (
        with_segments(df, [key], ts, segment_seconds)
        .withColumn("_f", f)
        .withColumn("_rn", F.row_number().over(w_seg))
        # position of the latest non-flag row before this one in the segment
        .withColumn("_brk", F.max(F.when(~F.col("_f"), F.col("_rn"))).over(w_before))
        .withColumn("_n", F.count(F.lit(1)).over(w_all))
        .withColumn("_last_brk", F.max(F.when(~F.col("_f"), F.col("_rn"))).over(w_all))
    )
    # Per segment (its last row): size, trailing flag run, whether all rows are flagged.
    seg = x.where(F.col("_rn") == F.col("_n")).select(KEY, SEG, "_n", "_last_brk")
    seg = seg.withColumn("_all", F.col("_last_brk").isNull()).withColumn(
        "_trail", F.col("_n") - F.coalesce(F.col("_last_brk"), F.lit(0))
    )
    w_key = Window.partitionBy(KEY).orderBy(SEG)
    w_prev = w_key.rowsBetween(Window.unboundedPreceding, -1)
    seg = (
        seg.withColumn("_cum", F.sum("_n").over(w_key))
        # cumulative size at the end of the latest earlier segment that is not all-flag
        .withColumn("_cum_brk", F.max(F.when(~F.col("_all"), F.col("_cum"))).over(w_prev))
        .withColumn("_trail_brk", F.last(F.when(~F.col("_all"), F.col("_trail")), ignorenulls=True).over(w_prev))
        .withColumn("_cum_before", F.coalesce(F.sum("_n").over(w_prev), F.lit(0)))
    )
    # Run entering the segment: all-flag segments since the last break, plus
    # the trailing run of that break segment (or everything if none).
    seg = seg.withColumn(
        "_carry",
        F.when(
            F.col("_cum_brk").isNull(),
            F.col("_cum_before"),
        ).otherwise(F.col("_cum_before") - F.col("_cum_brk") + F.col("_trail_brk")),
    ).select(KEY, SEG, "_carry")
    x = x.join(seg, [KEY, SEG])
    run = F.when(F.col("_brk").isNull(), F.col("_rn") - 1 + F.col("_carry")).otherwise(F.col("_rn") - 1 - F.col("_brk"))
    return x.withColumn(out, run.cast("int")).drop("_f", "_rn", "_brk", "_n", "_last_brk", "_carry", KEY, SEG)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie: str,
    out: str = "position",
    segment_seconds: int = 86400,
) -> DataFrame:
    """Add ``out``: 1 for the newest row per ``keys`` by ``(ts desc, tie desc)``,
    counting up, computed per time segment plus a carried offset."""
    w_seg = Window.partitionBy(KEY, SEG).orderBy(F.col(ts).desc(), F.col(tie).desc())
    x = (
        with_segments(df, keys, ts, segment_seconds)
        .withColumn("_rn", F.row_number().over(w_seg))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(KEY, SEG)))
    )
    seg = x.where(F.col("_rn") == F.col("_n")).select(KEY, SEG, "_n")
    w_newer = Window.partitionBy(KEY).orderBy(F.col(SEG).desc()).rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_off", F.coalesce(F.sum("_n").over(w_newer), F.lit(0))).select(KEY, SEG, "_off")
    x = x.join(seg, [KEY, SEG])
    return x.withColumn(out, (F.col("_rn") + F.col("_off")).cast("int")).drop("_rn", "_n", "_off", KEY, SEG)
