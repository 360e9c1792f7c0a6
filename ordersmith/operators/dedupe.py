"""Keep one row per key.

Both operators are aggregations, so Spark combines map-side before the
shuffle and a key repeated many times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _one_per_key(df: DataFrame, key: str, order: str, pick) -> DataFrame:
    """Picks column by column, so that columns nobody uses later are neither read nor shuffled.

    All picks see the same rows in the same order, so they agree on the row even among ties.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[pick(F.col(c), F.col(order)).alias(c) for c in others]).select(*df.columns)


def latest_per_key(df: DataFrame, key: str = "submission_id", order: str = "landed_at") -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (rows tied on both are copies)."""
    return _one_per_key(df, key, order, F.max_by)


def earliest_per_key(df: DataFrame, key: str = "submission_id", order: str = "landed_at") -> DataFrame:
    """The row with the smallest ``order`` per ``key``."""
    return _one_per_key(df, key, order, F.min_by)
