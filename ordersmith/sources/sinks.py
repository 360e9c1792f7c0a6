"""Batch sinks for PO lines, quarantine tables and archives."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: What became of a form row: lines for the importer, or the quarantine.
LINES, REJECTS = "lines", "rejects"


def write_outcomes(df: DataFrame, path: str) -> DataFrame:
    """Write good and rejected rows in one job and return the lines as written, or none.

    ``outcome`` deals the rows to ``<path>/outcome=lines`` and ``<path>/outcome=rejects``.  A run without lines leaves
    the last batch in place; the quarantine is always this run's.  Rows are counted while they are written, so
    ``df`` is evaluated once.
    """
    spark = df.sparkSession
    counts = Observation()
    (df.observe(counts, *[F.count_if(F.col("outcome") == o).alias(o) for o in (LINES, REJECTS)])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("outcome").parquet(path))
    schema = df.drop("outcome").schema
    if not counts.get.get(REJECTS):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/outcome={REJECTS}")
    if not counts.get.get(LINES):
        return spark.createDataFrame([], schema)
    return read_outcome(spark, path, LINES, schema)


def read_outcome(spark: SparkSession, path: str, outcome: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows that :func:`write_outcomes` wrote under one outcome."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/outcome={outcome}")


def write_flat_file(df: DataFrame, path: str) -> bool:
    """One CSV file with a header row and no index column, replacing the last; nothing when empty.

    Text is written as it is: outer blanks stay, and line breaks and quotes are quoted the usual way.
    """
    if df.isEmpty():
        return False
    (df.coalesce(1).write.mode("overwrite").option("header", "true")
     .option("emptyValue", "").option("nullValue", "").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return True


def archive_batch(df: DataFrame, path: str, run_date) -> None:
    """Store a batch under its run date, replacing only that date's folder; an empty batch empties it."""
    df.write.mode("overwrite").parquet(f"{path}/run_date={run_date}")


def archive_range(df: DataFrame, path: str, first: dt.date, last: dt.date, dated: Sequence[str] = ()) -> None:
    """Store each row under every run date from its ``__from`` to its ``__until``, with that date in columns ``dated``.

    Every date from ``first`` to ``last`` is replaced, and no other; dates without rows end up empty.  Rows are
    repeated only while a date is written, so nothing is shuffled or sorted.  ``df`` is read for each date, so it
    should be a written table.
    """
    for day in (first + dt.timedelta(n) for n in range((last - first).days + 1)):
        due = df.where(F.lit(day).between(F.col("__from"), F.col("__until"))).drop("__from", "__until")
        archive_batch(due.withColumns({c: F.lit(day) for c in dated if c in df.columns}), path, day)


def read_range(spark: SparkSession, path: str, schema: T.StructType, first: dt.date, last: dt.date) -> DataFrame:
    """Read the archived run dates from ``first`` to ``last``, with their ``run_date``."""
    dated = T.StructType([*schema.fields, T.StructField("run_date", T.DateType())])
    return spark.read.schema(dated).parquet(path).where(F.col("run_date").between(F.lit(first), F.lit(last)))


def read_batch(spark: SparkSession, path: str, run_date) -> DataFrame:
    """Read one run date back, without listing any other date's folder."""
    return spark.read.parquet(f"{path}/run_date={run_date}").withColumn("run_date", F.lit(run_date).cast("date"))
