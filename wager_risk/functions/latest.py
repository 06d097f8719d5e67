"""Latest row per key without a window.

``max`` over a struct whose first fields are the ordering columns picks the
latest row per key; the aggregate combines map-side, so a key with very many
rows never has to be gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` values (compared left to right,
    NULL lowest) per ``keys``, with its ``order`` and ``payload`` columns."""
    cols = [c for c in list(order) + list(payload) if c not in keys]
    pick = F.max(F.struct(*[F.col(c) for c in dict.fromkeys(cols)])).alias("_p")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_p.{c}").alias(c) for c in dict.fromkeys(cols)])
