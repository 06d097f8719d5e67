"""Column-level helpers: literals, ramps, tiers, dayparts, rounding, categories.

Everything here returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wager_risk.config import CATEGORIES, DEFAULT_TIER, MARKET_TIERS, Ramp, ScoringConfig


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | dt.datetime) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def as_datetime(value: dt.datetime | dt.date | str | None, default: dt.datetime) -> dt.datetime:
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def in_window(ts: str | Column, as_of: dt.datetime, days: int) -> Column:
    """``as_of - days <= ts <= as_of``, both ends closed, as plain literal bounds.

    Literal bounds let Catalyst push the range into the Parquet scan.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ts_lit(as_of - dt.timedelta(days=days))) & (col <= ts_lit(as_of))


def ramp(x: Column, r: Ramp) -> Column:
    """0 for NULL or at/below ``lo``, 1 at/above ``hi``, linear in between."""
    return (
        F.when(x.isNull(), F.lit(0.0))
        .when(x >= F.lit(r.hi), F.lit(1.0))
        .when(x <= F.lit(r.lo), F.lit(0.0))
        .otherwise((x - F.lit(r.lo)) / F.lit(r.hi - r.lo))
    )


def normalized_sport(col: str | Column = "sport_category") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def market_tier(sport: str | Column = "sport_category", tiers: dict[str, float] | None = None) -> Column:
    """Market tier of a sport name (normalised here); unknown and NULL give 0.5."""
    tiers = MARKET_TIERS if tiers is None else tiers
    s = normalized_sport(sport)
    expr = None
    for value in sorted(set(tiers.values()), reverse=True):
        names = [k for k, v in tiers.items() if v == value]
        cond = s.isin(names)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(DEFAULT_TIER)) if expr is not None else F.lit(DEFAULT_TIER)


def hour_between(ts: str | Column, lo: int, hi: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    h = F.hour(c)
    return (h >= lo) & (h <= hi)


def daypart(ts: str | Column = "bet_timestamp") -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    h = F.hour(c)
    return (
        F.when((h >= 2) & (h <= 5), "late_night")
        .when((h >= 10) & (h <= 17), "daytime")
        .when((h >= 18) & (h <= 23), "primetime")
        .otherwise("other")
    )


def quantize(x: Column, places: int = 9) -> Column:
    return F.round(x, places)


def risk_category(score: Column, cfg: ScoringConfig = ScoringConfig()) -> Column:
    """Category of a composite score, quantised to 9 places so that values a
    floating-point hair below a threshold land on it."""
    q = quantize(score)
    return (
        F.when(q >= cfg.critical, "CRITICAL")
        .when(q >= cfg.high, "HIGH")
        .when(q >= cfg.medium, "MEDIUM")
        .otherwise("LOW")
    )


def category_rank(col: str | Column = "risk_category") -> Column:
    """0 for CRITICAL ... 3 for LOW, 4 for anything else."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c == "CRITICAL", 0)
    for i, name in enumerate(reversed(CATEGORIES[:-1]), start=1):
        expr = expr.when(c == name, i)
    return expr.otherwise(len(CATEGORIES))


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return r if default is None else F.coalesce(r, F.lit(default))


def format_2dp(x: Column) -> Column:
    """Two decimals, half-up, without thousands separators."""
    return F.regexp_replace(F.format_number(F.round(x, 2), 2), ",", "")


def struct_array(cols: Sequence[Column]) -> Column:
    return F.array(*cols)


def coalesce0(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def exact_outcome(value: str) -> Column:
    return F.col("outcome") == F.lit(value)


def all_of(conds: Iterable[Column]) -> Column:
    out = None
    for c in conds:
        out = c if out is None else (out & c)
    return out if out is not None else F.lit(True)
