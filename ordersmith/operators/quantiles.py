"""Exact order statistics without collecting a group.

A median needs the middle values of a sorted group.  Instead of gathering a
group's values into one list, values are first counted per (group, value)
with map-side combine, then a running sum over the distinct values of each
group locates the middle positions.  Work per group is bounded by its number
of distinct values, not its number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str, min_count: int = 1) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and the exact ``median`` of ``value``.

    The median of an even count is the mean of the two middle values.  Groups
    with fewer than ``min_count`` values are left out.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("__c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("__cum", F.sum("__c").over(w))
    totals = counts.groupBy(*keys).agg(F.sum("__c").alias("n")).where(F.col("n") >= min_count)
    located = cum.join(totals, keys)
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    start = F.col("__cum") - F.col("__c")
    located = located.withColumns({
        "__is_lo": (start < lo) & (F.col("__cum") >= lo),
        "__is_hi": (start < hi) & (F.col("__cum") >= hi),
    })
    picked = located.where(F.col("__is_lo") | F.col("__is_hi")).groupBy(*keys, "n").agg(
        F.max(F.when(F.col("__is_lo"), F.col(value))).alias("__lo"),
        F.max(F.when(F.col("__is_hi"), F.col(value))).alias("__hi"))
    return picked.select(*keys, "n", ((F.col("__lo") + F.col("__hi")) / 2).alias("median"))
