"""A dense global row number without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the frame is range-partitioned and sorted once; each row's position in
its partition comes from ``monotonically_increasing_id`` (whose low bits count
rows within a partition), and each partition's offset is a running sum over
the per-partition counts, a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order_cols, name: str = "seq") -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row in ``order_cols`` order.

    The sorted, tagged frame is checkpointed so the partition layout the ids
    were computed on is the one the offsets are joined to, even after a lost
    executor.  Order columns should form a unique key for a deterministic result.
    """
    tagged = (df.orderBy(*order_cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id())
              .checkpoint())
    counts = tagged.groupBy("__pid").agg(F.count("*").alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), _LOCAL_BITS)
    out = tagged.join(F.broadcast(offsets), "__pid")
    return out.withColumn(name, (F.col("__off") + local + 1).cast("bigint")).drop("__pid", "__mid", "__off")
